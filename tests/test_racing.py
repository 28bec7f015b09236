"""Race, season and driver analyses on a few made-up rows with worked-out values."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators.effects import two_way_effects
from paddock.plans import racing
from paddock.plans.seasons import championship_progress


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


LAPS = "race_id long, driver_id long, lap int, position int, milliseconds int"


def test_stints_end_with_the_lap_of_a_stop(spark):
    laps = [(1, 1, lap, 1, 1000 + 10 * lap) for lap in range(1, 7)] + [(1, 2, 4, 1, None), (1, None, 1, 1, 5)]
    stops = [(1, 1, "1", 2, 20), (1, 1, "2", 2, 30), (1, 1, "3", 5, None), (1, 2, "1", 9, 7), (1, 1, "4", None, 1)]
    found = racing.stint_pace(frame(spark, laps, LAPS), frame(
        spark, stops, "race_id long, driver_id long, stop string, lap int, milliseconds int"))
    assert [tuple(r)[1:] for r in found.orderBy("driver_id", "stint").collect()] == [
        (1, 1, 1, 2, 2, 1010, 1015.0, pytest.approx(10), 50), (1, 2, 3, 5, 3, 1030, 1040.0, pytest.approx(10), None),
        (1, 3, 6, 6, 1, 1060, 1060.0, None, None), (2, 1, 4, 4, 1, None, None, None, 7)]


def test_trace_needs_every_lap(spark):
    rows = [(1, 1, 1, 1, 100), (1, 1, 2, 1, 100), (1, 2, 1, 2, 100), (1, 2, 2, 2, 130), (1, 3, 1, 3, 150),
            (1, 3, 3, 3, 90), (1, 4, 2, 4, 50), (1, 4, 0, 4, 50)]
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in racing.race_trace(frame(spark, rows, LAPS)).collect()}
    assert found == {
        (1, 1): (100, 1, 0, None), (2, 1): (100, 1, 0, None), (3, 1): (150, 3, 50, 50), (1, 2): (200, 1, 0, None),
        (2, 2): (230, 2, 30, 30), (3, 3): (None, None, None, None), (4, 2): (None, None, None, None)}


def test_overtakes_tell_pit_stops_from_passes_on_the_track(spark):
    order = {1: "abc", 2: "bac", 3: "bca", 5: "cba"}  # a stops on lap 2
    rows = [(1, ord(car), lap, place + 1, 1) for lap, cars in order.items() for place, car in enumerate(cars)]
    stops = frame(spark, [(1, ord("a"), 3)], "race_id long, driver_id long, lap int")
    found = {chr(r.driver_id): tuple(r)[2:] for r in racing.overtakes(frame(spark, rows, LAPS), stops).collect()}
    assert found == {"a": (0, 0, 1, 1), "b": (1, 0, 0, 0), "c": (0, 1, 0, 0)}


def test_stints_and_overtakes_deal_the_laps_once(spark):
    laps = frame(spark, [(1, 1, 1, 1, 100)], LAPS)
    stops = frame(spark, [(1, 1, 1, 7)], "race_id long, driver_id long, lap int, milliseconds int")
    for plan in (racing.stint_pace, racing.overtakes):
        found = plan(laps, stops, 64)
        assert found.count() == 1 and found.rdd.getNumPartitions() == 64


def test_times_of_other_forms_are_no_times(spark):
    texts = ["1:23.456", "0:59.999", "12:00.000", "1:60.000", "1:2.345", "\\N", "", None, "1:23.456\n", "9" * 30 + ":00.000"]
    found = [r[0] for r in frame(spark, [(t,) for t in texts], "t string").select(racing.lap_ms(F.col("t"))).collect()]
    assert found == [83456, 59999, 720000] + [None] * 7


def test_progress_keeps_totals_of_absent_drivers(spark):
    day = lambda d: datetime.date(2020, 3, d)
    races = frame(spark, [(1, day(1)), (2, day(8)), (3, None)], "race_id long, date date")
    mart = frame(spark, [(1, 2020, "A", "x", 10.0, 1), (2, 2020, "B", "x", 25.0, 1), (3, 2020, "A", "x", 18.0, 2),
                         (3, 2020, "C", None, None, 9)],
                 "race_id long, race_year int, driver_name string, driver_nationality string, points float, position int")
    found = {(r.race_day, r.driver_name): tuple(r)[4:] for r in championship_progress(mart, races).collect()}
    assert found == {(day(1), "A"): (10.0, 1, 1, 0.0), (day(8), "A"): (10.0, 1, 2, 15.0), (day(8), "B"): (25.0, 1, 1, 0.0),
                     (None, "A"): (28.0, 1, 1, 0.0), (None, "B"): (25.0, 1, 2, 3.0), (None, "C"): (None, 0, 3, None)}


def test_effects_equal_the_exact_solution(spark):
    rng = np.random.default_rng(3)
    driver, car = rng.integers(0, 25, 600), rng.integers(0, 12, 600)
    score = 5 + rng.normal(0, 2, 25)[driver] + rng.normal(0, 2, 12)[car] + rng.normal(0, 1, 600)
    x = np.zeros((600, 38))
    x[np.arange(600), driver] = x[np.arange(600), 25 + car] = x[:, 37] = 1
    exact = np.linalg.solve(x.T @ x + np.diag([1.0] * 37 + [0.0]), x.T @ score)
    rows = frame(spark, [(int(d), int(c), float(s)) for d, c, s in zip(driver, car, score)], "d long, c long, s double")
    mean, found = two_way_effects(rows, "d", "c", "s")
    assert mean == pytest.approx(exact[37], abs=1e-3)
    assert {r.d: r.effect for r in found.collect()} == pytest.approx(dict(enumerate(exact[:25])), abs=1e-3)
    none, empty = two_way_effects(rows.limit(0), "d", "c", "s")
    assert none is None and empty.count() == 0


@pytest.fixture(scope="module")
def seasons():
    """Results of made-up seasons in which good drivers start at the front."""
    rng = np.random.default_rng(5)
    races = [(10 * y + r, 2000 + y, datetime.date(2000 + y, 1 + r, 5) if r else None) for y in range(4) for r in range(8)]
    rows = []
    for race, _, _ in races:
        grid = np.argsort(np.arange(12) + rng.normal(0, 2, 12)).argsort()
        finish = np.argsort(grid + rng.normal(0, 2, 12)).argsort()
        rows += [(100 * race + d, race, d, d // 2, int(grid[d]) + 1, int(finish[d]) + 1) for d in range(12)]
    return rows, races
