"""Quality rules for stored runs, splits and pushups, as reject reasons.

A rule set gives each row the first reason that applies, or null. Rows are
never dropped here: callers keep the null-reason rows and quarantine the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.numbers import col_of, is_finite
from paceline.functions.pace import MAX_PACE_S, pace_quotient

MAX_DURATION_S = 86399
MAX_SPLIT_S = 3599


def run_reject_reason(duration_s: Column | str = "duration_s", distance_miles: Column | str = "distance_miles") -> Column:
    """First failing run rule: missing_field, bad_duration, bad_distance or bad_pace."""
    dur = col_of(duration_s)
    dist = col_of(distance_miles)
    return (
        F.when(dur.isNull() | dist.isNull(), F.lit("missing_field"))
        .when((dur < 0) | (dur > MAX_DURATION_S), F.lit("bad_duration"))
        .when(~(dist > 0) | ~is_finite(dist), F.lit("bad_distance"))
        .when(pace_quotient(dur, dist) >= MAX_PACE_S, F.lit("bad_pace"))
    )


def split_reject_reason(
    mile_number: Column | str = "mile_number",
    duration_s: Column | str = "duration_s",
    pace_s: Column | str = "pace_s",
) -> Column:
    """First failing split rule: bad_mile, missing_field or bad_time."""
    mile = col_of(mile_number)
    dur = col_of(duration_s)
    pace = col_of(pace_s)
    return (
        F.when(mile.isNull() | (mile <= 0), F.lit("bad_mile"))
        .when(dur.isNull() | pace.isNull(), F.lit("missing_field"))
        .when(~dur.between(0, MAX_SPLIT_S) | ~pace.between(0, MAX_SPLIT_S), F.lit("bad_time"))
    )


def pushup_reject_reason(ts: Column | str = "ts", reps: Column | str = "reps") -> Column:
    """First failing pushup rule: missing_field or bad_count."""
    t = col_of(ts)
    r = col_of(reps)
    return F.when(t.isNull() | r.isNull(), F.lit("missing_field")).when(r <= 0, F.lit("bad_count"))


def valid_runs(runs: DataFrame) -> DataFrame:
    """Runs passing every run rule."""
    return runs.where(run_reject_reason().isNull())


def valid_splits(splits: DataFrame) -> DataFrame:
    return splits.where(split_reject_reason().isNull())


def positive_pushups(pushups: DataFrame) -> DataFrame:
    """Pushup rows with a count above 0 (repeats kept)."""
    return pushups.where(F.col("reps") > 0)


def validate_runs(runs: DataFrame) -> DataFrame:
    return runs.select("activity_id", "athlete_id", run_reject_reason().alias("reject_reason"))


def validate_splits(splits: DataFrame) -> DataFrame:
    return splits.select("activity_id", "mile_number", split_reject_reason().alias("reject_reason"))


def validate_pushups(pushups: DataFrame) -> DataFrame:
    return pushups.select("athlete_id", "ts", "reps", pushup_reject_reason().alias("reject_reason"))


# Reference SQL (DuckDB) of the quality rules, used by the tests to check the jobs.
VALID_RUNS_SQL = """
SELECT * FROM runs
WHERE duration_s IS NOT NULL AND distance_miles IS NOT NULL
  AND duration_s BETWEEN 0 AND 86399
  AND distance_miles > 0 AND isfinite(distance_miles)
  AND duration_s / distance_miles < 3600
"""

VALIDATE_RUNS_SQL = """
SELECT activity_id, athlete_id,
  CASE WHEN duration_s IS NULL OR distance_miles IS NULL THEN 'missing_field'
       WHEN duration_s < 0 OR duration_s > 86399 THEN 'bad_duration'
       WHEN NOT (distance_miles > 0) OR NOT isfinite(distance_miles) THEN 'bad_distance'
       WHEN floor(duration_s / distance_miles) >= 3600 THEN 'bad_pace' END AS reject_reason
FROM runs
"""

VALIDATE_SPLITS_SQL = """
SELECT activity_id, mile_number,
  CASE WHEN mile_number IS NULL OR mile_number <= 0 THEN 'bad_mile'
       WHEN duration_s IS NULL OR pace_s IS NULL THEN 'missing_field'
       WHEN duration_s NOT BETWEEN 0 AND 3599 OR pace_s NOT BETWEEN 0 AND 3599 THEN 'bad_time' END AS reject_reason
FROM splits
"""

VALIDATE_PUSHUPS_SQL = """
SELECT athlete_id, ts, reps,
  CASE WHEN ts IS NULL OR reps IS NULL THEN 'missing_field' WHEN reps <= 0 THEN 'bad_count' END AS reject_reason
FROM pushups
"""
