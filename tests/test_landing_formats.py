"""Landing readers on invented dated folders in every native format.

All rows below are made up for the tests. They carry the dirty shapes the
feeds deliver: the two-character missing-value sentinel in numeric and text
fields, JSON numbers in text fields, quoted non-ASCII text, negative
coordinates, a headerless CSV split and multi-line JSON arrays.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from paddock.sources.feeds import PIT_STOPS
from paddock.sources.landing import FolderLanding, array_pieces, array_rows, native_reader, with_folder_date

SENTINEL = "\\N"


@pytest.fixture(scope="module")
def landing_root():
    # The landing root itself lies in a dated folder.
    root = os.path.join(tempfile.mkdtemp(prefix="paddock-landing-"), "2030-01-01", "feeds")
    d1 = os.path.join(root, "2031-02-02")
    d2 = os.path.join(root, "2031-02-09")
    os.makedirs(os.path.join(d2, "lap_times"))
    os.makedirs(os.path.join(d2, "qualifying"))
    os.makedirs(d1)
    with open(os.path.join(d1, "circuits.csv"), "w", encoding="utf-8") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n")
        f.write('1,"dunes","Circuito Ñandú","Pérouville","Atlantis",-12.5,77.25,3,'
                '"http://example.invalid/a"\n')
        f.write(f'2,"fjord","Fjord Ring","Nordby","Arcadia",61.75,8.5,{SENTINEL},'
                '"http://example.invalid/b"\n')
    with open(os.path.join(d2, "results.json"), "w", encoding="utf-8") as f:
        rows = [
            {"resultId": 1, "raceId": 10, "driverId": 5, "constructorId": 3, "number": 71,
             "grid": 0, "position": 1, "positionText": 1, "positionOrder": 1, "points": 25,
             "laps": 50, "time": "2:00:00.500", "milliseconds": 7200500, "fastestLap": 7,
             "rank": 1, "fastestLapTime": "2:11.111", "fastestLapSpeed": 150.0, "statusId": 1},
            {"resultId": 2, "raceId": 10, "driverId": 6, "constructorId": 4, "number": 82,
             "grid": 2, "position": SENTINEL, "positionText": "R", "positionOrder": 2,
             "points": 0, "laps": 30, "time": SENTINEL, "milliseconds": SENTINEL,
             "fastestLap": SENTINEL, "rank": SENTINEL, "fastestLapTime": SENTINEL,
             "fastestLapSpeed": SENTINEL, "statusId": 4},
        ]
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    with open(os.path.join(d2, "pit_stops.json"), "w", encoding="utf-8") as f:
        json.dump([
            {"raceId": 10, "driverId": 5, "stop": 1, "lap": 12, "time": "12:00:01",
             "duration": "30.500", "milliseconds": 30500},
            {"raceId": 10, "driverId": 6, "stop": "2", "lap": 40, "time": "12:30:02",
             "duration": "1:10.250", "milliseconds": 70250},
        ], f, indent=2)
    with open(os.path.join(d2, "lap_times", "lap_times_split_1.csv"), "w") as f:
        f.write('10,5,1,1,"2:22.222",142222\n10,6,1,2,"2:23.333",143333\n')
    with open(os.path.join(d2, "qualifying", "qualifying_split_1.json"), "w") as f:
        json.dump([
            {"qualifyId": 100, "raceId": 10, "driverId": 5, "constructorId": 3, "number": 71,
             "position": 1, "q1": "2:20.3", "q2": "2:20.2", "q3": "2:20.1"},
            {"qualifyId": 101, "raceId": 10, "driverId": 6, "constructorId": 4, "number": 82,
             "position": 20, "q1": "", "q2": SENTINEL, "q3": SENTINEL},
        ], f, indent=2)
    return root


def test_dates_per_feed(spark, landing_root):
    landing = FolderLanding(spark, landing_root)
    assert landing.dates("circuits") == ["2031-02-02"]
    assert landing.dates("results") == ["2031-02-09"]
    assert landing.batch("results", "2031-02-02") is None
    assert landing.all_dates() == ["2031-02-02", "2031-02-09"]


def test_csv_header_sentinel_becomes_null_and_text_kept(spark, landing_root):
    rows = {r.circuitId: r for r in FolderLanding(spark, landing_root)
            .batch("circuits", "2031-02-02").collect()}
    assert rows[1].location == "Pérouville" and rows[1].lat == -12.5
    assert rows[2].alt is None and rows[2].name == "Fjord Ring"
    assert rows[1].file_date == "2031-02-02"


def test_json_lines_permissive(spark, landing_root):
    rows = {r.resultId: r for r in FolderLanding(spark, landing_root)
            .batch("results", "2031-02-09").collect()}
    assert rows[1].positionText == "1" and rows[1].fastestLapSpeed == "150.0"
    assert rows[2].position is None and rows[2].milliseconds is None
    assert rows[2].time == SENTINEL and rows[2].positionText == "R"
    assert rows[1].points == 25.0


def test_multiline_arrays_and_headerless_splits(spark, landing_root):
    landing = FolderLanding(spark, landing_root)
    stops = sorted(landing.batch("pit_stops", "2031-02-09").collect(), key=lambda r: r.driverId)
    assert [s.stop for s in stops] == ["1", "2"]
    assert stops[1].duration == "1:10.250"
    laps = landing.read("lap_times").collect()
    assert {(r.driverId, r.time, r.file_date) for r in laps} == {
        (5, "2:22.222", "2031-02-09"), (6, "2:23.333", "2031-02-09")}
    q = {r.qualifyId: r for r in landing.read("qualifying").collect()}
    assert q[101].q1 == "" and q[101].q2 == SENTINEL and q[100].q3 == "2:20.1"


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("duration", ["30.5", 'a "quoted\\" } {', "}", "\\"])
def test_one_array_is_read_by_many_tasks(spark, tmp_path, indent, duration):
    # Made-up stops; braces, quotes and backslashes in a text must not cut a row.
    folder = tmp_path / "a folder" / "2031-02-09"
    folder.mkdir(parents=True)
    stops = [{"raceId": 10, "driverId": n, "stop": n % 3, "lap": SENTINEL, "time": SENTINEL, "milliseconds": n}
             for n in range(200)]
    stops[70]["duration"] = duration
    (folder / PIT_STOPS.path).write_text(json.dumps(stops, indent=indent), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = array_rows(array_pieces(spark.read, str(folder)), PIT_STOPS)
        assert "}" in duration or rows.rdd.getNumPartitions() > 5
        whole = with_folder_date(native_reader(spark.read, PIT_STOPS).load(str(folder)), PIT_STOPS)
        assert sorted(map(str, rows.collect())) == sorted(map(str, whole.collect()))
        assert rows.where("file_date = '2031-02-09' and lap is null").count() == 200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
