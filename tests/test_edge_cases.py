"""Edge cases on a tiny invented landing, checked against hand-worked values.

All rows are made up for the tests. Batch 2020-01-05 holds the dimension
snapshots and the results of three races; batch 2020-01-12 corrects one
result from tenth to eleventh and delivers a third race.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paddock.operators import dominance as dom
from paddock.plans.marts import calculated_full
from paddock.sources.feeds import FEEDS
from paddock.sources.landing import TableLanding, typed_schema

D1, D2, D3 = "2020-01-05", "2020-01-12", "2020-01-19"
S = "\\N"  # the feeds' missing-value sentinel


def result(rid, race, driver, team, pos, pts, fd):
    text = str(pos) if pos is not None else "R"
    return (rid, race, driver, team, 1, 1, pos, text, pos or 20, pts, 50, S, None, None,
            None, S, S, 1, fd)


ROWS = {
    "circuits": [(1, "one", "Circuit One", "Town", "Land", -1.5, 2.5, 10, "u", D1)],
    "races": [
        (1, 2020, 1, 1, "First GP", datetime.date(2020, 3, 1), "14:00:00", "u", D1),
        (2, 2020, 2, 99, "Second GP", datetime.date(2020, 3, 8), S, "u", D1),
        (3, 2021, 1, 1, "Third GP", datetime.date(2021, 3, 7), "25:00:00", "u", D1),
    ],
    "drivers": [
        (1, "lee", 7, "LEE", ("Ann", "Lee"), datetime.date(1990, 1, 1), "British", "u", D1),
        (2, "kim", 8, "KIM", ("Bo", "Kim"), None, "Korean", "u", D1),
        (3, "lee2", None, S, ("Ann", "Lee"), None, "Canadian", "u", D1),
        (4, "solo", None, S, (None, "Solo"), None, "Swiss", "u", D1),
    ],
    "constructors": [(1, "a", "Team A", "British", "u", D1), (2, "b", "Team B", S, "u", D1)],
    "results": [
        result(1, 1, 1, 1, 1, 25.0, D1),
        result(2, 1, 2, 2, 2, 18.5, D1),
        result(9, 1, 2, 2, 5, 10.0, D1),   # second row for race 1, driver 2
        result(2, 1, 2, 2, 2, 18.5, D1),   # exact repeat
        result(3, 1, 3, 1, 10, 1.0, D1),
        result(4, 1, 4, 2, None, 0.0, D1),
        result(5, 1, 77, 1, 3, 15.0, D1),  # unknown driver
        result(7, 2, 1, 1, 1, 25.0, D1),   # race at an unknown circuit
        result(8, 2, 2, 2, 2, 18.0, D1),
        result(3, 1, 3, 1, 11, 0.0, D2),   # correction: tenth becomes eleventh
        result(10, 3, 2, 2, 1, 25.0, D2),
    ],
    "pit_stops": [(1, 1, "1", 10, "14:20:00", "22.1", 22100, D1)],
    "lap_times": [(1, 1, 1, 1, "1:30.000", 90000, D1), (3, 2, 1, 1, "1:31.000", 91000, D2)],
    "qualifying": [(100, 1, 1, 1, 7, 1, "1:29.0", "", S, D1)],
}


@pytest.fixture(scope="module")
def landing_dir(spark):
    root = tempfile.mkdtemp(prefix="paddock-edge-")
    for feed, rows in ROWS.items():
        spark.createDataFrame(rows, typed_schema(FEEDS[feed])).coalesce(1).write.parquet(
            os.path.join(root, f"{feed}.parquet"))
    return root


def test_full_rebuild_keeps_float_points(spark, landing_dir):
    rows = calculated_full(TableLanding(spark, landing_dir), D2, "test", None).collect()
    assert sorted((r.driver_name, r.points) for r in rows if r.position == 2) == [
        ("Bo Kim", 18.0), ("Bo Kim", 18.5)]


def test_dominance_threshold_era_bounds_and_ties(spark):
    rows = ([(2001, "T", "A", 10)] * 50 + [(2011, "T", "B", 10)] * 49
            + [(2010, "T", "C", 9)] * 50 + [(2012, "T", "D", 9)] * 50)
    calc = spark.createDataFrame(
        rows, "race_year int, team_name string, driver_name string, calculated_points int")
    assert {r.driver_name for r in dom.dominant(calc, "driver_name", 50).collect()} == {
        "A", "C", "D"}
    early = dom.dominant(calc, "driver_name", 50, (2001, 2010)).collect()
    assert [r.driver_name for r in early] == ["A", "C"]
    ranked = {r.driver_name: r.driver_rank
              for r in dom.ranked(calc, "driver_name", 50, "driver_rank").collect()}
    assert ranked == {"A": 1, "C": 2, "D": 2}
    stats = dom.yearly_stats(calc, "driver_name", 50, 2, "driver_rank").collect()
    assert {r.driver_name for r in stats} == {"A", "C", "D"}
    assert [(r.race_year, r.driver_name) for r in stats] == [
        (2001, "A"), (2010, "C"), (2012, "D")]
