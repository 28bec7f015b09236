"""Reference SQL (DuckDB dialect) for the analyses in ``analysis``.

Like ``reference_sql``: each constant states what an analysis returns over the
raw landing tables at the latest batch, in a plain form that the tests compare
with the Spark jobs.
"""

from __future__ import annotations

from paddock.reference_sql import (
    _BASE, _SILVER_SQL, _with, INGEST_LAP_TIMES_SQL, INGEST_PIT_STOPS_SQL, INGEST_QUALIFYING_SQL,
    INGEST_RACES_SQL, INGEST_RESULTS_SQL, RACE_RESULTS_SQL)

STINT_PACE_SQL = f"""WITH laps AS ({INGEST_LAP_TIMES_SQL}), stops AS ({INGEST_PIT_STOPS_SQL}),
ends AS (
  SELECT race_id, driver_id, lap, sum(milliseconds) AS ms,
         row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS stint
  FROM stops WHERE driver_id IS NOT NULL AND lap IS NOT NULL GROUP BY race_id, driver_id, lap
),
driven AS (
  SELECT l.*, 1 + (SELECT count(*) FROM ends e WHERE e.race_id = l.race_id AND e.driver_id = l.driver_id
                   AND e.lap < l.lap) AS stint
  FROM laps l WHERE driver_id IS NOT NULL AND lap IS NOT NULL
)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, min(d.lap) AS first_lap, max(d.lap) AS last_lap, count(*) AS laps,
       min(milliseconds) AS best_ms, avg(milliseconds) AS avg_ms,
       CASE WHEN count(milliseconds) > 1 THEN regr_slope(milliseconds, d.lap) END AS drift_ms,
       CAST(any_value(e.ms) AS BIGINT) AS stop_ms
FROM driven d LEFT JOIN ends e USING (race_id, driver_id, stint) GROUP BY race_id, driver_id, stint"""

RACE_TRACE_SQL = f"""WITH laps AS ({INGEST_LAP_TIMES_SQL}),
summed AS (
  SELECT race_id, driver_id, lap,
         sum(milliseconds) OVER w AS total, count(milliseconds) OVER w AS n
  FROM laps WHERE driver_id IS NOT NULL AND lap >= 1 WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)
),
cars AS (SELECT race_id, driver_id, lap, CASE WHEN n = lap THEN CAST(total AS BIGINT) END AS elapsed_ms FROM summed)
SELECT a.race_id, a.driver_id, a.lap, a.elapsed_ms,
       CASE WHEN a.elapsed_ms IS NOT NULL THEN CAST(1 + count(b.driver_id) AS INTEGER) END AS place,
       a.elapsed_ms - least(min(b.elapsed_ms), a.elapsed_ms) AS gap_ms, a.elapsed_ms - max(b.elapsed_ms) AS interval_ms
FROM cars a LEFT JOIN cars b ON a.race_id = b.race_id AND a.lap = b.lap AND b.elapsed_ms < a.elapsed_ms
GROUP BY a.race_id, a.driver_id, a.lap, a.elapsed_ms"""

OVERTAKES_SQL = f"""WITH laps AS (
  SELECT * FROM ({INGEST_LAP_TIMES_SQL}) WHERE driver_id IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL
),
stops AS ({INGEST_PIT_STOPS_SQL}),
moves AS (
  SELECT n.race_id, n.driver_id, n.lap, p.position AS was, n.position AS now,
         EXISTS (FROM stops s WHERE s.race_id = n.race_id AND s.driver_id = n.driver_id
                 AND s.lap IN (n.lap - 1, n.lap)) AS pit
  FROM laps n JOIN laps p ON p.race_id = n.race_id AND p.driver_id = n.driver_id AND p.lap = n.lap - 1
),
passes AS (
  SELECT a.race_id, a.driver_id AS winner, b.driver_id AS loser, b.pit
  FROM moves a JOIN moves b USING (race_id, lap) WHERE a.was > b.was AND a.now < b.now
)
SELECT race_id, driver_id,
       (SELECT count(*) FROM passes p WHERE p.race_id = c.race_id AND winner = driver_id AND NOT pit) AS track_passes,
       (SELECT count(*) FROM passes p WHERE p.race_id = c.race_id AND winner = driver_id AND pit) AS pit_passes,
       (SELECT count(*) FROM passes p WHERE p.race_id = c.race_id AND loser = driver_id AND NOT pit) AS track_losses,
       (SELECT count(*) FROM passes p WHERE p.race_id = c.race_id AND loser = driver_id AND pit) AS pit_losses
FROM (SELECT DISTINCT race_id, driver_id FROM laps) c"""


def _ms(column: str) -> str:
    form = r"^\d+:[0-5]\d\.\d{3}$"
    return (f"CASE WHEN regexp_matches({column}, '{form}') THEN CAST(split_part({column}, ':', 1) AS BIGINT) * 60000 "
            f"+ CAST(replace(split_part({column}, ':', 2), '.', '') AS BIGINT) END")


QUALIFYING_GAPS_SQL = f"""WITH q AS (
  SELECT *, least({_ms('q1')}, {_ms('q2')}, {_ms('q3')}) AS best_ms FROM ({INGEST_QUALIFYING_SQL})
),
finish AS (
  SELECT race_id, driver_id, position AS finish_position FROM ({INGEST_RESULTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
)
SELECT qualifying_id, q.race_id, q.driver_id, best_ms,
       CASE WHEN q.race_id IS NOT NULL THEN best_ms - min(best_ms) OVER (PARTITION BY q.race_id) END AS gap_ms,
       position, finish_position, position - finish_position AS places_gained
FROM q LEFT JOIN finish f ON f.race_id = q.race_id AND f.driver_id = q.driver_id"""

TEAMMATE_DUELS_SQL = f"""WITH r AS (
  SELECT r.*, s.race_year, q.position AS qualified FROM (
    SELECT * FROM ({INGEST_RESULTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1) r
  JOIN ({INGEST_RACES_SQL}) s ON s.race_id = r.race_id
  LEFT JOIN (SELECT * FROM ({INGEST_QUALIFYING_SQL})
             QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualifying_id) = 1) q
    ON q.race_id = r.race_id AND q.driver_id = r.driver_id
  WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
)
SELECT a.race_year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id, count(*) AS shared_races,
       count(*) FILTER (coalesce(a.position, 999999) < coalesce(b.position, 999999)) AS driver_ahead,
       count(*) FILTER (coalesce(b.position, 999999) < coalesce(a.position, 999999)) AS teammate_ahead,
       count(*) FILTER (a.qualified < b.qualified) AS driver_faster, count(*) FILTER (b.qualified < a.qualified) AS teammate_faster
FROM r a JOIN r b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL"""

CHAMPIONSHIP_PROGRESS_SQL = f"""WITH rows AS (
  SELECT m.*, r.date AS day FROM ({RACE_RESULTS_SQL}) m LEFT JOIN ({INGEST_RACES_SQL}) r ON r.race_id = m.race_id
),
days AS (SELECT DISTINCT race_year, day, coalesce(day, DATE '9999-12-31') AS nth FROM rows),
totals AS (
  SELECT d.race_year, d.day AS race_day, m.driver_name, m.driver_nationality,
         CAST(sum(m.points) AS DOUBLE) AS total_points, count(*) FILTER (m.position = 1) AS wins
  FROM days d JOIN rows m ON m.race_year IS NOT DISTINCT FROM d.race_year
       AND coalesce(m.day, DATE '9999-12-31') <= d.nth
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year, race_day ORDER BY total_points DESC NULLS LAST, wins DESC)
               AS INTEGER) AS rank,
       max(total_points) OVER (PARTITION BY race_year, race_day) - total_points AS points_behind
FROM totals"""

RESULTS_RECONCILIATION_SQL = f"""{_with(_BASE)},
touch AS (SELECT raceId, max(file_date) AS d FROM result_versions GROUP BY raceId),
fates AS (
  SELECT v.file_date, CASE
    WHEN next_date IS NOT NULL THEN 'superseded'
    WHEN r.raceId IS NULL THEN 'race' WHEN c.circuitId IS NULL THEN 'circuit'
    WHEN d.driverId IS NULL THEN 'driver' WHEN k.constructorId IS NULL THEN 'team' ELSE 'mart' END AS fate
  FROM result_versions v LEFT JOIN touch t ON t.raceId = v.raceId LEFT JOIN calendar ON bd = t.d
  LEFT JOIN races r ON r.raceId = v.raceId AND r.file_date = s_races
  LEFT JOIN circuits c ON c.circuitId = r.circuitId AND c.file_date = s_circuits
  LEFT JOIN drivers d ON d.driverId = v.driverId AND d.file_date = s_drivers
  LEFT JOIN constructors k ON k.constructorId = v.constructorId AND k.file_date = s_constructors
),
counts AS (
  SELECT file_date, count(*) AS kept, {', '.join(f"count(*) FILTER (fate = '{f}') AS {c}" for f, c in (
      ('superseded', 'superseded_rows'), ('race', 'no_race'), ('circuit', 'no_circuit'), ('driver', 'no_driver'),
      ('team', 'no_team'), ('mart', 'mart_rows')))}
  FROM fates GROUP BY file_date
)
SELECT file_date, n AS raw_rows, n - different AS repeated_rows, different - kept AS duplicate_rows, superseded_rows,
       no_race, no_circuit, no_driver, no_team, mart_rows
FROM counts JOIN (SELECT file_date, count(*) AS n FROM results GROUP BY ALL) USING (file_date)
JOIN (SELECT file_date, count(*) AS different FROM (SELECT DISTINCT * FROM results) GROUP BY ALL) USING (file_date)"""

_FEED_DRIVERS = {name: f"(SELECT DISTINCT race_id, driver_id FROM ({_SILVER_SQL[f'silver.{feed}']}))"
                 for name, feed in (("result", "results"), ("lap", "lap_times"), ("stop", "pit_stops"),
                                    ("qualifying", "qualifying"))}
RACE_FEED_CHECK_SQL = f"""WITH
{', '.join(f'{name}s_of AS {sql}' for name, sql in _FEED_DRIVERS.items())},
known AS ({INGEST_RACES_SQL}), who AS ({_SILVER_SQL['silver.drivers']}),
ids AS (SELECT race_id FROM known {' '.join(f'UNION SELECT race_id FROM {n}s_of' for n in _FEED_DRIVERS)}),
others AS (FROM laps_of UNION FROM stops_of UNION FROM qualifyings_of),
told AS (SELECT race_id, driver_id, coalesce(laps, 0) AS laps FROM ({INGEST_RESULTS_SQL})
         QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1),
driven AS (SELECT race_id, driver_id, count(DISTINCT lap) AS laps FROM ({INGEST_LAP_TIMES_SQL}) GROUP BY ALL),
wrong AS (
  SELECT t.race_id, count(*) AS n FROM told t LEFT JOIN driven d
    ON d.race_id IS NOT DISTINCT FROM t.race_id AND d.driver_id = t.driver_id
  WHERE t.driver_id IS NOT NULL AND t.laps <> coalesce(d.laps, 0) GROUP BY t.race_id
)
SELECT i.race_id, i.race_id IS NOT NULL AND i.race_id IN (SELECT race_id FROM known WHERE race_id IS NOT NULL) AS known_race,
  {' '.join(f'(SELECT count(driver_id) FROM {n}s_of f WHERE f.race_id IS NOT DISTINCT FROM i.race_id) AS {n}_drivers,'
            for n in _FEED_DRIVERS)}
  (SELECT count(driver_id) FROM (FROM others EXCEPT FROM results_of) f WHERE f.race_id IS NOT DISTINCT FROM i.race_id) AS no_result,
  (SELECT count(driver_id) FROM (FROM others UNION FROM results_of) f WHERE f.race_id IS NOT DISTINCT FROM i.race_id
     AND driver_id NOT IN (SELECT driver_id FROM who WHERE driver_id IS NOT NULL)) AS unknown_drivers,
  CASE WHEN EXISTS (FROM laps_of f WHERE f.race_id IS NOT DISTINCT FROM i.race_id) THEN
    coalesce((SELECT n FROM wrong w WHERE w.race_id IS NOT DISTINCT FROM i.race_id), 0) END AS wrong_laps
FROM ids i"""


def _history(dimension: str, key: str, name: str, columns: str) -> str:
    row = f"row({columns})"
    return f"""
SELECT '{dimension}' AS dimension, id, CAST(version AS INTEGER) AS version, min(file_date) AS valid_from,
       (SELECT min(file_date) FROM {dimension} x WHERE x.file_date > max(v.file_date)) AS valid_to, any_value(name) AS name
FROM (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY file_date) AS version FROM (
    SELECT {key} AS id, file_date, {name} AS name, coalesce(
      {row} IS NOT DISTINCT FROM lag({row}) OVER w
      AND lag(file_date) OVER w = (SELECT max(file_date) FROM {dimension} x WHERE x.file_date < d.file_date), false) AS same
    FROM {dimension} d WINDOW w AS (PARTITION BY {key} ORDER BY file_date))) v
GROUP BY id, version"""


DIMENSION_HISTORY_SQL = " UNION ALL ".join([
    _history("circuits", "circuitId", "name", "circuitRef, name, location, country, lat, lng, alt"),
    _history("constructors", "constructorId", "name", "constructorRef, name, nationality"),
    _history("drivers", "driverId", "name.forename || ' ' || name.surname",
             "driverRef, number, code, name.forename || ' ' || name.surname, dob, nationality"),
    _history("races", "raceId", "name", "year, round, circuitId, name, date, time"),
])

# Standings after each batch, from the state of the mart at that batch, compared with the batch before.
STANDINGS_CHANGES_SQL = f"""{_with(_BASE)},
touches AS (SELECT DISTINCT raceId, file_date AS touch FROM result_versions),
states AS (
  SELECT r.year AS race_year, dr.full_name AS driver_name, dr.nationality AS driver_nationality, v.points, v.position,
         b.bd AS batch
  FROM batch_dates b JOIN touches t ON t.touch = (SELECT max(touch) FROM touches x WHERE x.raceId = t.raceId AND touch <= b.bd)
  JOIN result_versions v ON v.raceId = t.raceId AND v.file_date <= t.touch AND (next_date IS NULL OR next_date > t.touch)
  JOIN calendar cal ON cal.bd = t.touch
  JOIN races r ON r.raceId = v.raceId AND r.file_date = cal.s_races
  JOIN circuits ci ON ci.circuitId = r.circuitId AND ci.file_date = cal.s_circuits
  JOIN drivers_all dr ON dr.driverId = v.driverId AND dr.file_date = cal.s_drivers
  JOIN constructors co ON co.constructorId = v.constructorId AND co.file_date = cal.s_constructors
),
totals AS (
  SELECT batch, race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (position = 1) AS wins
  FROM states GROUP BY ALL
),
after AS (
  SELECT *, CAST(rank() OVER (PARTITION BY batch, race_year ORDER BY total_points DESC NULLS LAST, wins DESC)
                 AS INTEGER) AS rank FROM totals
),
before AS (SELECT a.* EXCLUDE (batch), (SELECT min(bd) FROM batch_dates WHERE bd > a.batch) AS batch FROM after a)
SELECT coalesce(a.batch, b.batch) AS file_date, coalesce(a.race_year, b.race_year) AS race_year,
       coalesce(a.driver_name, b.driver_name) AS driver_name,
       coalesce(a.driver_nationality, b.driver_nationality) AS driver_nationality,
       CASE WHEN b.rank IS NULL THEN 'insert' WHEN a.rank IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.total_points, a.wins, a.rank, b.total_points AS old_total_points, b.wins AS old_wins, b.rank AS old_rank
FROM after a FULL JOIN before b ON a.batch = b.batch AND a.race_year IS NOT DISTINCT FROM b.race_year
 AND a.driver_name IS NOT DISTINCT FROM b.driver_name AND a.driver_nationality IS NOT DISTINCT FROM b.driver_nationality
WHERE coalesce(a.batch, b.batch) IS NOT NULL AND (a.total_points IS DISTINCT FROM b.total_points
  OR a.wins IS DISTINCT FROM b.wins OR a.rank IS DISTINCT FROM b.rank)"""
