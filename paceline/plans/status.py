"""The status screen: trailing statistics, the recent daily view and their display texts.

Both parts are single aggregations over a tagged union of runs and pushups, so
the two tables meet in one shuffle keyed by athlete (and day) instead of an
outer join of two separately shuffled aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.durations import hms_text
from paceline.functions.text import one_decimal, weekday_date, whole_number
from paceline.operators.validate import VALID_RUNS_SQL, positive_pushups, valid_runs
from paceline.plans.params import (
    DEFAULT_AS_OF,
    MAX_STATUS_DAYS,
    REPORT_DAYS,
    STATUS_DAYS,
    as_of_datetime,
    check_range,
)
from paceline.plans.reports import trailing_days
from paceline.sources.store import output_dir, table_folder, write_table
from paceline.sources.tables import read_athletes, read_pushups, read_runs, with_derived_pace

STATS_COLUMNS = [
    "runs_total",
    "runs_total_distance",
    "runs_avg_distance",
    "pushups_total",
    "pushups_total_count",
    "pushups_avg_count",
]


def _activity_rows(runs: DataFrame, pushups: DataFrame) -> DataFrame:
    """Runs and pushup rows in one frame: ``kind`` tags the side, the other side's columns are null."""
    run_side = runs.select(
        "athlete_id",
        F.lit("run").alias("kind"),
        F.col("distance_miles"),
        F.lit(None).cast("int").alias("reps"),
    )
    pushup_side = pushups.select(
        "athlete_id",
        F.lit("pushup").alias("kind"),
        F.lit(None).cast("double").alias("distance_miles"),
        F.col("reps"),
    )
    return run_side.unionByName(pushup_side)


def _stats_aggregates() -> list[Column]:
    is_run = F.col("kind") == "run"
    is_pushup = F.col("kind") == "pushup"
    return [
        F.count_if(is_run).alias("runs_total"),
        F.coalesce(F.sum(F.when(is_run, F.col("distance_miles"))), F.lit(0.0)).alias("runs_total_distance"),
        F.coalesce(F.avg(F.when(is_run, F.col("distance_miles"))), F.lit(0.0)).alias("runs_avg_distance"),
        F.count_if(is_pushup).alias("pushups_total"),
        F.coalesce(F.sum(F.when(is_pushup, F.col("reps"))), F.lit(0)).cast("bigint").alias("pushups_total_count"),
        F.coalesce(F.avg(F.when(is_pushup, F.col("reps"))), F.lit(0.0)).alias("pushups_avg_count"),
    ]


def _window_activity(runs: DataFrame, pushups: DataFrame, as_of: str, days: int) -> DataFrame:
    return _activity_rows(
        valid_runs(trailing_days(runs, as_of, days)),
        positive_pushups(trailing_days(pushups, as_of, days)),
    )


def trailing_stats(
    runs: DataFrame, pushups: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS, by: Sequence[str] = ("athlete_id",)
) -> DataFrame:
    """Run and pushup statistics of the trailing days, one row per group with activity in them.

    Without grouping columns there is exactly one row, with zeros where nothing was logged.
    """
    return _window_activity(runs, pushups, as_of, days).groupBy(*by).agg(*_stats_aggregates())


def run_stats(runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS, by: Sequence[str] = ("athlete_id",)) -> DataFrame:
    """Run count, total and mean distance of the trailing days; one row in all without grouping columns."""
    window = valid_runs(trailing_days(runs, as_of, days))
    return window.groupBy(*by).agg(
        F.count(F.lit(1)).alias("runs_total"),
        F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("runs_total_distance"),
        F.coalesce(F.avg("distance_miles"), F.lit(0.0)).alias("runs_avg_distance"),
    )


def pushup_stats(pushups: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS, by: Sequence[str] = ("athlete_id",)) -> DataFrame:
    """Entry count, total and mean reps per entry of the trailing days; one row in all without grouping columns."""
    window = positive_pushups(trailing_days(pushups, as_of, days))
    return window.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pushups_total"),
        F.coalesce(F.sum("reps"), F.lit(0)).cast("bigint").alias("pushups_total_count"),
        F.coalesce(F.avg("reps"), F.lit(0.0)).alias("pushups_avg_count"),
    )


def _with_period(stats: DataFrame, as_of: str, days: int, by: Sequence[str] = ()) -> DataFrame:
    """Statistics behind the number of days and the first and last instant they stand for."""
    end = as_of_datetime(as_of)
    return stats.select(
        *by,
        F.lit(days).cast("int").alias("days"),
        F.lit(end - dt.timedelta(days=days)).cast("timestamp_ntz").alias("period_start"),
        F.lit(end).cast("timestamp_ntz").alias("period_end"),
        *STATS_COLUMNS,
    )


def log_status(runs: DataFrame, pushups: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS) -> DataFrame:
    """The status of the whole log as one row, all athletes together."""
    check_range("days", days, 1, MAX_STATUS_DAYS)
    return _with_period(trailing_stats(runs, pushups, as_of, days, by=()), as_of, days)


def activity_status(
    athletes: DataFrame, runs: DataFrame, pushups: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS
) -> DataFrame:
    """Status for every athlete known to the roster, runs or pushups; zeros when idle in the window.

    Known athletes enter the same aggregation as rows without activity, so
    there is no join: athlete ids of the full tables are read alone (one narrow
    column) and merge map-side with the windowed statistics.
    """
    check_range("days", days, 1, MAX_STATUS_DAYS)
    known = (
        athletes.select("athlete_id")
        .unionByName(runs.select("athlete_id"))
        .unionByName(pushups.select("athlete_id"))
        .select("athlete_id", F.lit("known").alias("kind"), F.lit(None).cast("double").alias("distance_miles"), F.lit(None).cast("int").alias("reps"))
    )
    rows = known.unionByName(_window_activity(runs, pushups, as_of, days))
    return _with_period(rows.groupBy("athlete_id").agg(*_stats_aggregates()), as_of, days, ["athlete_id"])


def first_per_day(runs: DataFrame, pushups: DataFrame) -> DataFrame:
    """Per athlete and day, the earliest valid run and the earliest pushup entry side by side.

    Nothing is summed; ties go to the lowest id or reps. A day without a run has distance 0
    and one without pushups has 0 reps.
    """
    run_side = with_derived_pace(valid_runs(runs)).select(
        "athlete_id",
        "activity_date",
        F.struct("ts", "activity_id", "distance_miles", "duration_s", "pace_s").alias("run"),
        F.lit(None).cast("struct<ts:timestamp_ntz,reps:int>").alias("pushup"),
    )
    pushup_side = positive_pushups(pushups).select(
        "athlete_id",
        "activity_date",
        F.lit(None).cast("struct<ts:timestamp_ntz,activity_id:bigint,distance_miles:double,duration_s:int,pace_s:int>").alias("run"),
        F.struct("ts", "reps").alias("pushup"),
    )
    first = run_side.unionByName(pushup_side).groupBy("athlete_id", "activity_date").agg(
        F.min("run").alias("run"), F.min("pushup").alias("pushup")
    )
    return first.select(
        "athlete_id",
        "activity_date",
        F.col("run.activity_id").alias("activity_id"),
        F.col("run.ts").alias("run_ts"),
        F.coalesce(F.col("run.distance_miles"), F.lit(0.0)).alias("distance_miles"),
        F.col("run.duration_s").alias("duration_s"),
        F.col("run.pace_s").alias("pace_s"),
        F.col("pushup.ts").alias("pushup_ts"),
        F.coalesce(F.col("pushup.reps"), F.lit(0)).alias("reps"),
    )


def daily_activity(runs: DataFrame, pushups: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """Per athlete and day of the window, the day's earliest run and earliest pushup entry.

    The window is on exact times, as_of - days x 24 h to as_of inclusive; a
    date-range filter in front of it lets the scan skip older data. Nothing is
    summed: each side shows its earliest row (ties to the lowest id or reps).
    """
    end = as_of_datetime(as_of)
    start = end - dt.timedelta(days=days)

    def in_window(df: DataFrame) -> DataFrame:
        return df.where(
            F.col("activity_date").between(F.lit(start.date()), F.lit(end.date()))
            & F.col("ts").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
        )

    first = first_per_day(in_window(runs), in_window(pushups))
    return first.select("athlete_id", "activity_date", "distance_miles", "duration_s", "pace_s", "reps")


def status_view(
    runs: DataFrame,
    pushups: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    view_days: int = REPORT_DAYS,
    stats_days: int = STATUS_DAYS,
) -> DataFrame:
    """Daily view rows carrying the athlete's longer-period statistics.

    An athlete with statistics but no daily row gets one row with null daily
    fields; an athlete with neither has no row.
    """
    daily = daily_activity(runs, pushups, as_of, view_days)
    stats = trailing_stats(runs, pushups, as_of, stats_days)
    joined = daily.join(stats, "athlete_id", "full")
    return joined.select(
        "athlete_id",
        "activity_date",
        "distance_miles",
        "duration_s",
        "pace_s",
        "reps",
        *[F.coalesce(F.col(c), F.lit(0).cast(stats.schema[c].dataType)).alias(c) for c in STATS_COLUMNS],
    )


def format_daily_activity(daily: DataFrame) -> DataFrame:
    """Display texts of daily view rows, newest day first within each athlete."""
    return daily.select(
        "athlete_id",
        "activity_date",
        weekday_date("activity_date").alias("date_text"),
        F.when(F.col("distance_miles") > 0, F.call_function("format_number", F.col("distance_miles"), F.lit("0.0")))
        .otherwise(F.lit("-"))
        .alias("distance_text"),
        F.when(F.col("duration_s").isNotNull(), hms_text("duration_s")).otherwise(F.lit("-")).alias("duration_text"),
        F.when(F.col("pace_s").isNotNull(), hms_text("pace_s")).otherwise(F.lit("-")).alias("pace_text"),
        F.when(F.col("reps") != 0, F.col("reps").cast("string")).otherwise(F.lit("-")).alias("pushups_text"),
    ).orderBy(F.col("athlete_id"), F.col("activity_date").desc())


def format_stats(status: DataFrame) -> DataFrame:
    """Two display lines per status row: one for running, one for pushups."""
    running = F.struct(
        F.lit("Running").alias("activity"),
        F.col("runs_total").cast("string").alias("sessions"),
        F.concat(one_decimal("runs_total_distance"), F.lit(" miles")).alias("total"),
        F.concat(one_decimal("runs_avg_distance"), F.lit(" miles/run")).alias("average"),
    )
    pushing = F.struct(
        F.lit("Pushups").alias("activity"),
        F.col("pushups_total").cast("string").alias("sessions"),
        F.col("pushups_total_count").cast("string").alias("total"),
        F.concat(whole_number("pushups_avg_count"), F.lit(" pushups/day")).alias("average"),
    )
    return status.select("athlete_id", F.inline(F.array(running, pushing)))


def status_screen(
    runs: DataFrame,
    pushups: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    view_days: int = REPORT_DAYS,
    stats_days: int = STATUS_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """The status screen's display lines: daily lines and statistics lines per athlete."""
    daily_lines = format_daily_activity(daily_activity(runs, pushups, as_of, view_days))
    stats = trailing_stats(runs, pushups, as_of, stats_days)
    stats_lines = format_stats(stats)
    return daily_lines, stats_lines


def activity_status_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS) -> DataFrame:
    """Status statistics for every known athlete."""
    return activity_status(read_athletes(spark, data_dir), read_runs(spark, data_dir), read_pushups(spark, data_dir), as_of, days)


def daily_activity_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """The recent daily view for every athlete."""
    return daily_activity(read_runs(spark, data_dir), read_pushups(spark, data_dir), as_of, days)


def status_view_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    view_days: int = REPORT_DAYS,
    stats_days: int = STATUS_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """The status screen rows for every athlete; its display lines are written to ``daily_lines`` and ``stats_lines``."""
    runs, pushups = read_runs(spark, data_dir), read_pushups(spark, data_dir)
    out = output_dir(spark, "status_view", out_dir)
    for name, lines in zip(("daily_lines", "stats_lines"), status_screen(runs, pushups, as_of, view_days, stats_days)):
        write_table(lines, table_folder(out, name))
    return status_view(runs, pushups, as_of, view_days, stats_days)


def format_daily_activity_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """Display texts of the daily view for every athlete."""
    return format_daily_activity(daily_activity(read_runs(spark, data_dir), read_pushups(spark, data_dir), as_of, days))


def format_stats_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS) -> DataFrame:
    """Display texts of the statistics table for every known athlete."""
    return format_stats(activity_status_job(spark, data_dir, as_of, days))


def log_status_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS) -> DataFrame:
    """Trailing statistics of the whole log."""
    return log_status(read_runs(spark, data_dir), read_pushups(spark, data_dir), as_of, days)


def first_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's earliest run and pushup entry over the whole history."""
    return first_per_day(read_runs(spark, data_dir), read_pushups(spark, data_dir))


def run_stats_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS) -> DataFrame:
    """Trailing run statistics per athlete."""
    return run_stats(read_runs(spark, data_dir), as_of, days)


def pushup_stats_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = STATUS_DAYS) -> DataFrame:
    """Trailing pushup statistics per athlete."""
    return pushup_stats(read_pushups(spark, data_dir), as_of, days)


# Reference SQL (DuckDB): status as of 2025-06-28 12:00:00 over 30 days.
ACTIVITY_STATUS_SQL = """
WITH known AS (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM runs UNION SELECT athlete_id FROM pushups),
r AS (SELECT athlete_id, count(*) AS n, sum(distance_miles) AS total, avg(distance_miles) AS mean
      FROM (""" + VALID_RUNS_SQL + """) WHERE activity_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-28' GROUP BY ALL),
p AS (SELECT athlete_id, count(*) AS n, sum(reps) AS total, avg(reps) AS mean FROM pushups
      WHERE reps > 0 AND activity_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-28' GROUP BY ALL)
SELECT k.athlete_id, 30 AS days, TIMESTAMP '2025-05-29 12:00:00' AS period_start, TIMESTAMP '2025-06-28 12:00:00' AS period_end,
  coalesce(r.n, 0) AS runs_total, coalesce(r.total, 0.0) AS runs_total_distance, coalesce(r.mean, 0.0) AS runs_avg_distance,
  coalesce(p.n, 0) AS pushups_total, CAST(coalesce(p.total, 0) AS BIGINT) AS pushups_total_count,
  coalesce(p.mean, 0.0) AS pushups_avg_count
FROM known k LEFT JOIN r USING (athlete_id) LEFT JOIN p USING (athlete_id)
"""

# Reference SQL (DuckDB): the same status for the whole log.
LOG_STATUS_SQL = """
WITH r AS (SELECT distance_miles FROM (""" + VALID_RUNS_SQL + """) WHERE activity_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-28'),
p AS (SELECT reps FROM pushups WHERE reps > 0 AND activity_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-28')
SELECT 30 AS days, TIMESTAMP '2025-05-29 12:00:00' AS period_start, TIMESTAMP '2025-06-28 12:00:00' AS period_end,
  (SELECT count(*) FROM r) AS runs_total, (SELECT coalesce(sum(distance_miles), 0) FROM r) AS runs_total_distance,
  (SELECT coalesce(avg(distance_miles), 0) FROM r) AS runs_avg_distance, (SELECT count(*) FROM p) AS pushups_total,
  (SELECT CAST(coalesce(sum(reps), 0) AS BIGINT) FROM p) AS pushups_total_count, (SELECT coalesce(avg(reps), 0) FROM p) AS pushups_avg_count
"""

# Reference SQL (DuckDB): each day's earliest run and pushup entry.
FIRST_PER_DAY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, activity_date ORDER BY ts, activity_id) AS n FROM (""" + VALID_RUNS_SQL + """)),
p AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, activity_date ORDER BY ts, reps) AS n FROM pushups WHERE reps > 0)
SELECT athlete_id, activity_date, r.activity_id, r.ts AS run_ts, coalesce(r.distance_miles, 0.0) AS distance_miles, r.duration_s,
  CAST(floor(r.duration_s / r.distance_miles) AS INTEGER) AS pace_s, p.ts AS pushup_ts, coalesce(p.reps, 0) AS reps
FROM (SELECT * FROM r WHERE n = 1) r FULL JOIN (SELECT * FROM p WHERE n = 1) p USING (athlete_id, activity_date)
"""
