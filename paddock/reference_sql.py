"""Reference SQL (DuckDB dialect) for the jobs and reports in ``queries``.

Each constant states, over the raw landing tables registered as views under
their feed names, what a query returns at the latest landed batch. The tests
run these in DuckDB and compare them with the Spark jobs. Columns holding a
load instant are left out, since an instant can only be compared for being
set.

Building blocks, as common table expressions:

* ``last_batch``: the latest batch date over all feeds;
* ``result_batches``: raw results up to that date, lowest result id per race
  and driver within each batch;
* ``result_versions``: those rows with the next batch re-delivering the same
  result id; ``current_results``: the rows no later batch supersedes;
* ``calendar``: for each batch date, the snapshot date of every dimension;
* ``*_now``: each dimension's latest snapshot, driver names flattened.
"""

from __future__ import annotations

_ALL_DATES = " UNION ALL ".join(
    f"SELECT file_date FROM {t}"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying")
)

_BASE = f"""
last_batch AS (SELECT max(file_date) AS d FROM ({_ALL_DATES})),
batch_dates AS (
  SELECT DISTINCT file_date AS bd FROM ({_ALL_DATES})
  WHERE file_date <= (SELECT d FROM last_batch)
),
result_batches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results WHERE file_date <= (SELECT d FROM last_batch)
  ) WHERE rn = 1
),
result_versions AS (
  SELECT *, lead(file_date) OVER (PARTITION BY resultId ORDER BY file_date) AS next_date
  FROM result_batches
),
current_results AS (SELECT * EXCLUDE (next_date) FROM result_versions WHERE next_date IS NULL),
calendar AS (
  SELECT bd,
    (SELECT max(file_date) FROM circuits c WHERE c.file_date <= bd) AS s_circuits,
    (SELECT max(file_date) FROM races r WHERE r.file_date <= bd) AS s_races,
    (SELECT max(file_date) FROM drivers d WHERE d.file_date <= bd) AS s_drivers,
    (SELECT max(file_date) FROM constructors k WHERE k.file_date <= bd) AS s_constructors
  FROM batch_dates
),
drivers_all AS (
  SELECT driverId, number, struct_extract(name, 'forename') || ' ' ||
         struct_extract(name, 'surname') AS full_name, nationality, file_date
  FROM drivers
),
races_now AS (SELECT * FROM races WHERE file_date =
  (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM last_batch))),
circuits_now AS (SELECT * FROM circuits WHERE file_date =
  (SELECT max(file_date) FROM circuits WHERE file_date <= (SELECT d FROM last_batch))),
drivers_now AS (SELECT * FROM drivers_all WHERE file_date =
  (SELECT max(file_date) FROM drivers WHERE file_date <= (SELECT d FROM last_batch))),
constructors_now AS (SELECT * FROM constructors WHERE file_date =
  (SELECT max(file_date) FROM constructors WHERE file_date <= (SELECT d FROM last_batch)))
"""

# The race results mart after every batch: each race holds its current
# results at the last batch delivering it, joined to that batch's snapshots.
_MART = """
last_touch AS (SELECT raceId, max(file_date) AS touch FROM result_versions GROUP BY raceId),
touched_current AS (
  SELECT v.*, t.touch FROM result_versions v JOIN last_touch t USING (raceId)
  WHERE v.next_date IS NULL OR v.next_date > t.touch
),
mart AS (
  SELECT c.raceId AS race_id, r.name AS race_name, r.year AS race_year,
         ci.location AS circuit_location, dr.number AS driver_number,
         dr.full_name AS driver_name, dr.nationality AS driver_nationality, co.name AS team,
         c.grid, c.fastestLap AS fastest_lap, c.time AS race_time, c.points, c.position,
         c.file_date
  FROM touched_current c
  JOIN calendar cal ON cal.bd = c.touch
  JOIN races r ON r.raceId = c.raceId AND r.file_date = cal.s_races
  JOIN circuits ci ON ci.circuitId = r.circuitId AND ci.file_date = cal.s_circuits
  JOIN drivers_all dr ON dr.driverId = c.driverId AND dr.file_date = cal.s_drivers
  JOIN constructors co ON co.constructorId = c.constructorId
       AND co.file_date = cal.s_constructors
)
"""

# Calculated race results after merging every batch: per race and driver,
# the run of top-ten source rows after the last batch that removed the pair.
_CALC = """
touches AS (SELECT DISTINCT raceId, file_date AS d FROM result_versions),
pairs AS (
  SELECT k.raceId, k.driverId, t.d
  FROM (SELECT DISTINCT raceId, driverId FROM result_versions) k JOIN touches t USING (raceId)
),
pair_status AS (
  SELECT p.raceId, p.driverId, p.d, bool_or(coalesce(v.position <= 10, false)) AS top
  FROM pairs p JOIN result_versions v
    ON v.raceId = p.raceId AND v.driverId = p.driverId AND v.file_date <= p.d
   AND (v.next_date IS NULL OR v.next_date > p.d)
  GROUP BY ALL
),
removals AS (
  SELECT p.raceId, p.driverId, max(p.d) AS removed_at
  FROM pairs p LEFT JOIN pair_status s USING (raceId, driverId, d)
  WHERE NOT coalesce(s.top, false) GROUP BY ALL
),
calc_source AS (
  SELECT v.raceId, v.driverId, v.file_date, r.year AS race_year, co.name AS team_name,
         dr.full_name AS driver_name, v.position, CAST(trunc(v.points) AS INTEGER) AS points,
         CAST(11 - v.position AS INTEGER) AS calculated_points
  FROM result_versions v
  JOIN calendar cal ON cal.bd = v.file_date
  JOIN drivers_all dr ON dr.driverId = v.driverId AND dr.file_date = cal.s_drivers
  JOIN constructors co ON co.constructorId = v.constructorId
       AND co.file_date = cal.s_constructors
  JOIN races r ON r.raceId = v.raceId AND r.file_date = cal.s_races
  WHERE v.position <= 10
),
calc_life AS (
  SELECT s.* FROM calc_source s LEFT JOIN removals m USING (raceId, driverId)
  WHERE m.removed_at IS NULL OR s.file_date > m.removed_at
),
calc_agg AS (
  SELECT raceId, driverId,
         arg_min({'y': race_year, 't': team_name, 'n': driver_name}, file_date) AS f,
         arg_max({'p': position, 'pts': points, 'c': calculated_points}, file_date) AS l,
         count(*) AS n
  FROM calc_life GROUP BY raceId, driverId
),
calc AS (
  SELECT f.y AS race_year, f.t AS team_name, driverId AS driver_id, f.n AS driver_name,
         raceId AS race_id, l.p AS position, l.pts AS points, l.c AS calculated_points,
         n > 1 AS updated
  FROM calc_agg
)
"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks)


def _dominant(entity: str, min_count: int, years: tuple[int, int] | None) -> str:
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else ""
    return f"""{_with(_BASE, _CALC)}
SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(avg(calculated_points) AS DOUBLE) AS avg_points
FROM calc {where} GROUP BY {entity} HAVING count(*) >= {min_count}
ORDER BY avg_points DESC"""


def _ranked(entity: str, min_count: int, rank_col: str) -> str:
    return f"""{_with(_BASE, _CALC)}
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_col} FROM (
  SELECT {entity}, count(*) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points,
         CAST(avg(calculated_points) AS DOUBLE) AS avg_points
  FROM calc GROUP BY {entity} HAVING count(*) >= {min_count})
ORDER BY avg_points DESC"""


def _stats(entity: str, min_count: int, top: int) -> str:
    return f"""{_with(_BASE, _CALC)},
chosen AS (
  SELECT {entity} FROM (
    SELECT {entity}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rk
    FROM calc GROUP BY {entity} HAVING count(*) >= {min_count})
  WHERE rk <= {top}
)
SELECT race_year, {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       CAST(avg(calculated_points) AS DOUBLE) AS avg_points
FROM calc WHERE {entity} IN (SELECT {entity} FROM chosen)
GROUP BY race_year, {entity} ORDER BY race_year, avg_points DESC"""


def _standings(source: str, entity: list[str]) -> str:
    ent = ", ".join(entity)
    return f"""
standings AS (
  SELECT race_year, {ent}, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM {source} GROUP BY race_year, {ent}
),
ranked_standings AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year
                 ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
  FROM standings
)"""


_REBUILT_MART = """
rebuilt_mart AS (
  SELECT c.raceId AS race_id, r.name AS race_name, r.year AS race_year,
         ci.location AS circuit_location, dr.number AS driver_number,
         dr.full_name AS driver_name, dr.nationality AS driver_nationality, co.name AS team,
         c.grid, c.fastestLap AS fastest_lap, c.time AS race_time, c.points, c.position,
         c.file_date
  FROM current_results c
  JOIN races_now r ON r.raceId = c.raceId
  JOIN circuits_now ci ON ci.circuitId = r.circuitId
  JOIN drivers_now dr ON dr.driverId = c.driverId
  JOIN constructors_now co ON co.constructorId = c.constructorId
)"""

DOMINANT_DRIVERS_SQL = _dominant("driver_name", 50, None)
DOMINANT_DRIVERS_LATE_ERA_SQL = _dominant("driver_name", 50, (2011, 2020))
DOMINANT_DRIVERS_EARLY_ERA_SQL = _dominant("driver_name", 50, (2001, 2010))
DOMINANT_TEAMS_SQL = _dominant("team_name", 100, None)
DOMINANT_TEAMS_LATE_ERA_SQL = _dominant("team_name", 100, (2011, 2020))
DOMINANT_TEAMS_EARLY_ERA_SQL = _dominant("team_name", 100, (2001, 2011))
RANKED_DRIVERS_SQL = _ranked("driver_name", 50, "driver_rank")
RANKED_TEAMS_SQL = _ranked("team_name", 100, "team_rank")
DOMINANT_DRIVER_STATS_SQL = _stats("driver_name", 50, 10)
DOMINANT_TEAM_STATS_SQL = _stats("team_name", 100, 5)

CALCULATED_RESULTS_SQL = f"""{_with(_BASE, _CALC)}
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points,
       calculated_points, updated FROM calc"""

CALCULATED_RESULTS_FULL_SQL = f"""{_with(_BASE)}
SELECT r.year AS race_year, co.name AS team_name, dr.full_name AS driver_name, c.position,
       c.points, CAST(11 - c.position AS INTEGER) AS calculated_points
FROM current_results c
JOIN drivers_now dr ON dr.driverId = c.driverId
JOIN constructors_now co ON co.constructorId = c.constructorId
JOIN races_now r ON r.raceId = c.raceId
WHERE c.position <= 10"""

RACE_RESULTS_REBUILD_SQL = f"""{_with(_BASE, _REBUILT_MART)}
SELECT * FROM rebuilt_mart"""

DRIVER_STANDINGS_REBUILD_SQL = f"""{_with(_BASE, _REBUILT_MART,
    _standings('rebuilt_mart', ['driver_name', 'driver_nationality']))}
SELECT race_year, driver_name, driver_nationality, total_points, wins, rank
FROM ranked_standings"""

CONSTRUCTOR_STANDINGS_REBUILD_SQL = f"""{_with(_BASE, _REBUILT_MART,
    _standings('rebuilt_mart', ['team']))}
SELECT race_year, team, total_points, wins, rank FROM ranked_standings"""

RACE_RESULTS_SQL = f"""{_with(_BASE, _MART)}
SELECT * FROM mart"""

DRIVER_STANDINGS_SQL = f"""{_with(_BASE, _MART,
    _standings('mart', ['driver_name', 'driver_nationality']))}
SELECT race_year, driver_name, driver_nationality, total_points, wins, rank
FROM ranked_standings"""

CONSTRUCTOR_STANDINGS_SQL = f"""{_with(_BASE, _MART, _standings('mart', ['team']))}
SELECT race_year, team, total_points, wins, rank FROM ranked_standings"""

SEASON_RACE_RESULTS_SQL = f"""{_with(_BASE, _MART)}
SELECT * FROM mart WHERE race_year = 2021"""

SEASON_DRIVER_STANDINGS_SQL = f"""{DRIVER_STANDINGS_SQL} WHERE race_year = 2020 ORDER BY rank"""

SEASON_CONSTRUCTOR_STANDINGS_SQL = (
    f"""{CONSTRUCTOR_STANDINGS_SQL} WHERE race_year = 2020 ORDER BY rank""")

RACE_CLASSIFICATION_SQL = f"""{_with(_BASE, _MART)},
last_race AS (
  SELECT m.race_name FROM mart m JOIN races_now r ON r.raceId = m.race_id
  WHERE m.race_year = 2020 AND m.race_name IS NOT NULL
  ORDER BY try_strptime(CAST(r.date AS VARCHAR) || ' ' || r.time, '%Y-%m-%d %H:%M:%S')
           DESC NULLS LAST, m.race_id DESC
  LIMIT 1
)
SELECT * FROM mart WHERE race_year = 2020 AND race_name = (SELECT race_name FROM last_race)
ORDER BY points DESC NULLS LAST"""

ROWS_PER_RACE_SQL = f"""{_with(_BASE)}
SELECT raceId AS race_id, count(*) AS result_rows FROM current_results
GROUP BY raceId ORDER BY race_id DESC"""

MERGE_COUNTS_SQL = f"""{_with(_BASE, _CALC)}
SELECT (SELECT count(*) FROM current_results c
        JOIN drivers_now dr ON dr.driverId = c.driverId
        JOIN constructors_now co ON co.constructorId = c.constructorId
        JOIN races_now r ON r.raceId = c.raceId
        WHERE c.position <= 10 AND c.file_date = (SELECT d FROM last_batch)) AS source_rows,
       (SELECT count(*) FROM calc) AS target_rows"""


def _profile_block(table: str, source: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for raw, name in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count({raw}) AS n, "
            f"CAST(avg({raw}) AS DOUBLE) AS mean, CAST(stddev_samp({raw}) AS DOUBLE) AS stddev, "
            f"CAST(min({raw}) AS DOUBLE) AS min, CAST(max({raw}) AS DOUBLE) AS max FROM {source}"
        )
    return " UNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = f"""{_with(_BASE)}
{_profile_block('circuits', 'circuits_now', [('circuitId', 'circuit_id'), ('lat', 'latitude'),
                                             ('lng', 'longitude'), ('alt', 'altitude')])}
UNION ALL
{_profile_block('races', 'races_now', [('raceId', 'race_id'), ('year', 'race_year'),
                                       ('round', 'round'), ('circuitId', 'circuit_id')])}"""

RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, file_date, count(*) AS raw_rows FROM {t} GROUP BY file_date"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying")
)


def _key_check(feed: str, keys: list[str], source: str) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    kc = ", ".join(keys)
    return f"""
SELECT '{feed}' AS feed, r.file_date, r.rows,
       coalesce(n.null_keys, 0) AS null_keys, coalesce(c.conflicting_keys, 0) AS conflicting_keys
FROM (SELECT file_date, count(*) AS rows FROM {feed} GROUP BY file_date) r
LEFT JOIN (SELECT file_date, count(*) FILTER (WHERE {null}) AS null_keys
           FROM {source} GROUP BY file_date) n USING (file_date)
LEFT JOIN (SELECT file_date, count(*) AS conflicting_keys FROM (
             SELECT file_date, {kc} FROM (SELECT DISTINCT * FROM {source})
             WHERE NOT ({null}) GROUP BY file_date, {kc} HAVING count(*) > 1)
           GROUP BY file_date) c USING (file_date)"""


VALIDATE_MERGE_KEYS_SQL = " UNION ALL ".join([
    _key_check("results", ["resultId", "raceId"],
               "(SELECT * EXCLUDE (rn) FROM (SELECT *, rank() OVER (PARTITION BY "
               "file_date, raceId, driverId ORDER BY resultId) AS rn FROM results) WHERE rn = 1)"),
    _key_check("pit_stops", ["raceId", "driverId", "stop"], "pit_stops"),
    _key_check("lap_times", ["raceId", "driverId", "lap"], "lap_times"),
    _key_check("qualifying", ["qualifyId", "raceId"], "qualifying"),
])

# Silver results before the latest batch, with the batch's races replaced by
# exactly the batch's rows (what both partition-replacing loads produce).
REPLACED_RACES_SQL = f"""{_with(_BASE)},
prev AS (SELECT max(bd) AS p FROM batch_dates WHERE bd < (SELECT d FROM last_batch)),
before AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) AS rn2
    FROM result_batches WHERE file_date <= (SELECT p FROM prev)
  ) WHERE rn2 = 1
),
batch AS (SELECT * FROM result_batches WHERE file_date = (SELECT d FROM last_batch))
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points,
       file_date
FROM before WHERE raceId NOT IN (SELECT raceId FROM batch)
UNION ALL
SELECT resultId, raceId, driverId, position, points, file_date FROM batch"""


def _silver_fact(feed: str, keys: list[str], cols: str) -> str:
    kc = ", ".join(keys)
    return f"""{_with(_BASE)}
SELECT {cols}, file_date FROM (
  SELECT *, row_number() OVER (PARTITION BY {kc} ORDER BY file_date DESC) AS rn
  FROM {feed} WHERE file_date <= (SELECT d FROM last_batch)
) WHERE rn = 1"""


INGEST_RESULTS_SQL = f"""{_with(_BASE)}
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM current_results"""

INGEST_PIT_STOPS_SQL = _silver_fact(
    "pit_stops", ["raceId", "driverId", "stop"],
    "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds")
INGEST_LAP_TIMES_SQL = _silver_fact(
    "lap_times", ["raceId", "driverId", "lap"],
    "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds")
INGEST_QUALIFYING_SQL = _silver_fact(
    "qualifying", ["qualifyId", "raceId"],
    "qualifyId AS qualifying_id, raceId AS race_id, driverId AS driver_id, "
    "constructorId AS constructor_id, number, position, q1, q2, q3")

INGEST_CIRCUITS_SQL = f"""{_with(_BASE)}
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude, file_date FROM circuits_now"""
INGEST_CONSTRUCTORS_SQL = f"""{_with(_BASE)}
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       file_date FROM constructors_now"""
INGEST_DRIVERS_SQL = f"""{_with(_BASE)}
SELECT d.driverId AS driver_id, d.driverRef AS driver_ref, d.number, d.code,
       struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS name,
       d.dob, d.nationality, d.file_date
FROM drivers d WHERE d.file_date = (SELECT max(file_date) FROM drivers_now)"""
INGEST_RACES_SQL = f"""{_with(_BASE)}
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time,
       file_date FROM races_now"""


def _count(label: str, sql: str) -> str:
    return f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


_SILVER_SQL = {
    "silver.circuits": INGEST_CIRCUITS_SQL,
    "silver.races": INGEST_RACES_SQL,
    "silver.constructors": INGEST_CONSTRUCTORS_SQL,
    "silver.drivers": INGEST_DRIVERS_SQL,
    "silver.results": INGEST_RESULTS_SQL,
    "silver.pit_stops": INGEST_PIT_STOPS_SQL,
    "silver.lap_times": INGEST_LAP_TIMES_SQL,
    "silver.qualifying": INGEST_QUALIFYING_SQL,
}
_GOLD_SQL = {
    "calculated_race_results": CALCULATED_RESULTS_SQL,
}

# Row count of every stored table after loading every batch.
TABLE_COUNTS_SQL = " UNION ALL ".join(
    [_count(t, q) for t, q in _SILVER_SQL.items()]
    + [_count(f"gold.{t}", q) for t, q in _GOLD_SQL.items()]
)

# Row count of the four gold tables after the latest batch's refresh.
GOLD_COUNTS_SQL = " UNION ALL ".join(_count(t, q) for t, q in _GOLD_SQL.items())

# Per race and driver pace from the current lap times and pit stops.
RACE_PACE_SQL = f"""WITH laps AS ({INGEST_LAP_TIMES_SQL}), stops AS ({INGEST_PIT_STOPS_SQL}),
lap_agg AS (
  SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_lap_ms,
         CAST(avg(milliseconds) AS DOUBLE) AS mean_lap_ms
  FROM laps GROUP BY race_id, driver_id
),
stop_agg AS (
  SELECT race_id, driver_id, count(*) AS pit_stops, CAST(sum(milliseconds) AS BIGINT) AS pit_ms
  FROM stops GROUP BY race_id, driver_id
)
SELECT coalesce(l.race_id, s.race_id) AS race_id, coalesce(l.driver_id, s.driver_id) AS driver_id,
       CAST(coalesce(l.laps, 0) AS BIGINT) AS laps, l.best_lap_ms, l.mean_lap_ms,
       CAST(coalesce(s.pit_stops, 0) AS BIGINT) AS pit_stops, s.pit_ms
FROM lap_agg l FULL OUTER JOIN stop_agg s
  ON l.race_id = s.race_id AND l.driver_id IS NOT DISTINCT FROM s.driver_id"""
