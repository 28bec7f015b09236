"""Operators against brute-force Python on random inputs with ties and NULLs."""

from __future__ import annotations

import random

from paddock.operators.keys import key_report
from paddock.operators.merge import upsert_columns, upsert_rows
from paddock.operators.ranking import global_rank


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1.0, 2.5, 2.5, 3.0, 7.25, 9.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r.id: r.rk for r in global_rank(df, "v", "rk", partitions=5).collect()}
    vals = [v for _, v in rows]
    for i, v in rows:
        if v is None:
            expected = 1 + sum(1 for w in vals if w is not None)
        else:
            expected = 1 + sum(1 for w in vals if w is not None and w > v)
        assert got[i] == expected


def test_upsert_rows_newest_wins(spark):
    target = spark.createDataFrame(
        [(1, "a", "d1"), (2, "b", "d3"), (3, "c", "d1")], "k int, v string, fd string")
    source = spark.createDataFrame(
        [(2, "B", "d2"), (3, "C", "d2"), (4, "D", "d2")], "k int, v string, fd string")
    plain = {r.k: r.v for r in upsert_rows(target, source, ["k"]).collect()}
    assert plain == {1: "a", 2: "B", 3: "C", 4: "D"}
    newest = {r.k: r.v for r in upsert_rows(target, source, ["k"], newer="fd").collect()}
    assert newest == {1: "a", 2: "b", 3: "C", 4: "D"}


def test_upsert_columns_updates_only_listed(spark):
    target = spark.createDataFrame(
        [(1, 1, "old name", 3, None, None)],
        "race_id int, driver_id int, name string, position int, created_date timestamp, "
        "updated_date timestamp")
    source = spark.createDataFrame(
        [(1, 1, "new name", 2), (1, 2, "other", 5)],
        "race_id int, driver_id int, name string, position int")
    out = {(r.race_id, r.driver_id): r for r in upsert_columns(
        target, source, ["race_id", "driver_id"], ["position"], "updated_date",
        "created_date", "2024-01-01 00:00:00").collect()}
    assert out[(1, 1)].name == "old name" and out[(1, 1)].position == 2
    assert out[(1, 1)].updated_date is not None and out[(1, 1)].created_date is None
    assert out[(1, 2)].name == "other" and out[(1, 2)].updated_date is None
    assert out[(1, 2)].created_date is not None


def test_key_report_counts_nulls_and_conflicts(spark):
    rows = [("d1", 1, "x"), ("d1", 1, "x"), ("d1", 2, "y"), ("d1", 2, "z"),
            ("d1", None, "n"), ("d2", 1, "x")]
    df = spark.createDataFrame(rows, "file_date string, k int, v string")
    rep = {r.file_date: (r.rows, r.null_keys, r.conflicting_keys)
           for r in key_report(df, df, ["k"], "f").collect()}
    assert rep == {"d1": (5, 1, 1), "d2": (1, 0, 0)}
