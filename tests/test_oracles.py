"""Jobs against reference SQL run in DuckDB over the same Parquet tables (sf0.01)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from paceline.operators import validate
from paceline.plans import history, insights, reports, splits, status, store

TABLES = ["runs", "splits", "pushups", "athletes"]

CASES = {
    "weekly_report": (reports.weekly_report_job, reports.WEEKLY_REPORT_SQL),
    "all_time_records": (reports.all_time_records_job, reports.ALL_TIME_RECORDS_SQL),
    "daily_totals": (history.daily_totals_job, history.DAILY_TOTALS_SQL),
    "calendar_totals": (history.calendar_totals_job, history.CALENDAR_TOTALS_SQL),
    "rolling_mileage": (history.rolling_mileage_job, history.ROLLING_MILEAGE_SQL),
    "run_goal_progress": (history.run_goal_progress_job, history.RUN_GOAL_PROGRESS_SQL),
    "pushup_goal_progress": (history.pushup_goal_progress_job, history.PUSHUP_GOAL_PROGRESS_SQL),
    "athlete_summary": (insights.athlete_summary_job, insights.ATHLETE_SUMMARY_SQL),
    "sensor_coverage": (insights.sensor_coverage_job, insights.SENSOR_COVERAGE_SQL),
    "run_habit_profile": (insights.run_habit_profile_job, insights.RUN_HABIT_PROFILE_SQL),
    "monthly_leaderboard": (insights.monthly_leaderboard_job, insights.MONTHLY_LEADERBOARD_SQL),
    "activity_status": (status.activity_status_job, status.ACTIVITY_STATUS_SQL),
    "log_status": (status.log_status_job, status.LOG_STATUS_SQL),
    "first_per_day": (status.first_per_day_job, status.FIRST_PER_DAY_SQL),
    "record_progression": (reports.record_progression_job, reports.RECORD_PROGRESSION_SQL),
    "weekly_pushup_report": (reports.weekly_pushup_report_job, reports.WEEKLY_PUSHUP_REPORT_SQL),
    "stale_splits": (splits.stale_splits_job, splits.STALE_SPLITS_SQL),
    "fastest_split": (splits.fastest_split_job, splits.FASTEST_SPLIT_SQL),
    "orphan_splits": (store.orphan_splits_job, store.ORPHAN_SPLITS_SQL),
    "validate_runs": (store.validate_runs_job, validate.VALIDATE_RUNS_SQL),
    "validate_splits": (store.validate_splits_job, validate.VALIDATE_SPLITS_SQL),
    "validate_pushups": (store.validate_pushups_job, validate.VALIDATE_PUSHUPS_SQL),
}


@pytest.fixture(scope="module")
def duck(medium_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(medium_dir, name + '.parquet')}')")
    return con


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 6))
    return (1, str(value) if not isinstance(value, (int, bool)) else value)


def _normalize(rows):
    return sorted((tuple(_key(v) for v in row) for row in rows))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, medium_dir, name):
    job, sql = CASES[name]
    df = job(spark, medium_dir)
    got = [tuple(r) for r in df.collect()]
    expected = duck.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert len(got) == len(expected)
    g, e = _normalize(got), _normalize(expected)
    mismatches = [(x, y) for x, y in zip(g, e) if not all(_close(p[1], q[1]) and p[0] == q[0] for p, q in zip(x, y))]
    assert not mismatches, mismatches[:3]
