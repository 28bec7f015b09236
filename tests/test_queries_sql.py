"""Each job and report against its reference SQL, at sf0.01 and on the odd
copy of the tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duck_for
from paddock import queries as q
from paddock import reference_sql as ref

CASES = [
    (q.dominant_drivers, ref.DOMINANT_DRIVERS_SQL, ()),
    (q.dominant_drivers_late_era, ref.DOMINANT_DRIVERS_LATE_ERA_SQL, ()),
    (q.dominant_drivers_early_era, ref.DOMINANT_DRIVERS_EARLY_ERA_SQL, ()),
    (q.dominant_teams, ref.DOMINANT_TEAMS_SQL, ()),
    (q.dominant_teams_late_era, ref.DOMINANT_TEAMS_LATE_ERA_SQL, ()),
    (q.dominant_teams_early_era, ref.DOMINANT_TEAMS_EARLY_ERA_SQL, ()),
    (q.ranked_drivers, ref.RANKED_DRIVERS_SQL, ()),
    (q.ranked_teams, ref.RANKED_TEAMS_SQL, ()),
    (q.dominant_driver_stats, ref.DOMINANT_DRIVER_STATS_SQL, ()),
    (q.dominant_team_stats, ref.DOMINANT_TEAM_STATS_SQL, ()),
    (q.calculated_results_full, ref.CALCULATED_RESULTS_FULL_SQL, ()),
    (q.race_results_rebuild, ref.RACE_RESULTS_REBUILD_SQL, ("race_date", "created_date")),
    (q.driver_standings_rebuild, ref.DRIVER_STANDINGS_REBUILD_SQL, ()),
    (q.constructor_standings_rebuild, ref.CONSTRUCTOR_STANDINGS_REBUILD_SQL, ()),
    (q.season_race_results, ref.SEASON_RACE_RESULTS_SQL, ("race_date", "created_date")),
    (q.season_driver_standings, ref.SEASON_DRIVER_STANDINGS_SQL, ()),
    (q.season_constructor_standings, ref.SEASON_CONSTRUCTOR_STANDINGS_SQL, ()),
    (q.race_classification, ref.RACE_CLASSIFICATION_SQL, ("race_date", "created_date")),
    (q.rows_per_race, ref.ROWS_PER_RACE_SQL, ()),
    (q.merge_counts, ref.MERGE_COUNTS_SQL, ()),
    (q.profile, ref.PROFILE_COLUMNS_SQL, ()),
    (q.raw_tables, ref.RAW_TABLES_SQL, ()),
    (q.validate_merge_keys, ref.VALIDATE_MERGE_KEYS_SQL, ()),
    (q.race_pace, ref.RACE_PACE_SQL, ()),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql, drop):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql, drop=drop)
