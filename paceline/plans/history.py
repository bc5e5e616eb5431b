"""Activity histories: listings, daily and calendar totals, rolling mileage, fitness curves,
streaks and goal progress.

Per-athlete window functions run only after the data is reduced to one row per
athlete and day, so a window partition holds at most one row per calendar day
of that athlete's history no matter how many activities a (possibly shared)
account logs. Top-N listings use ``row_number() <= n``, which Spark plans with
a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline import schemas
from paceline.functions.dates import day_number, month_start, week_start, year_start
from paceline.functions.durations import hms_text, mmss_text
from paceline.functions.text import one_decimal, weekday_date_time
from paceline.operators.feed import EMPTY_SPLITS
from paceline.operators.validate import VALID_RUNS_SQL, positive_pushups, valid_runs
from paceline.plans.params import (
    DEFAULT_AS_OF,
    LISTING_END,
    LISTING_LIMIT,
    LISTING_START,
    MAX_LISTING_LIMIT,
    as_of_date,
    check_range,
)
from paceline.plans.reports import filter_date_range
from paceline.sources.tables import read_pushups, read_runs, read_splits, with_derived_pace

PERIOD_KINDS = ("week", "month", "year")


def latest_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (planned as a group limit before the shuffle)."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def runs_with_splits(runs: DataFrame, splits: DataFrame) -> DataFrame:
    """Runs with their stored splits nested in mile order; an empty list when a run has none.

    Splits are first narrowed to the given runs with a semi join, so listing a
    few runs never groups the whole splits table.
    """
    wanted = splits.join(runs.select("activity_id"), "activity_id", "left_semi")
    nested = wanted.groupBy("activity_id").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in schemas.SPLIT_COLUMNS if c != "activity_id"]))).alias("splits")
    )
    return runs.join(nested, "activity_id", "left").withColumn(
        "splits", F.coalesce(F.col("splits"), F.array().cast(EMPTY_SPLITS))
    )


def run_listing(
    runs: DataFrame,
    splits: DataFrame,
    start_date: str | None = LISTING_START,
    end_date: str | None = LISTING_END,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Each athlete's newest valid runs in a date range with their splits nested."""
    check_range("limit", limit, 1, MAX_LISTING_LIMIT)
    in_range = with_derived_pace(valid_runs(filter_date_range(runs, start_date, end_date)))
    listed = latest_n(in_range, ["athlete_id"], [F.col("ts").desc(), F.col("activity_id").desc()], limit)
    return runs_with_splits(listed, splits).select(*schemas.RUN_COLUMNS, "splits")


def pushup_listing(
    pushups: DataFrame,
    start_date: str | None = LISTING_START,
    end_date: str | None = LISTING_END,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Each athlete's newest pushup rows in a date range (repeated rows each take a place)."""
    check_range("limit", limit, 1, MAX_LISTING_LIMIT)
    in_range = positive_pushups(filter_date_range(pushups, start_date, end_date))
    return latest_n(in_range, ["athlete_id"], [F.col("ts").desc(), F.col("reps").desc()], limit).select(
        *schemas.PUSHUP_COLUMNS
    )


def latest_entries(
    runs: DataFrame,
    splits: DataFrame,
    pushups: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """The newest runs with their splits and the newest pushup entries of the whole log, newest first.

    Each partition picks its own newest rows before they meet, and only the listed runs'
    splits are nested. Repeated pushup rows each take a place.
    """
    check_range("limit", limit, 1, MAX_LISTING_LIMIT)

    def newest(rows: DataFrame, *ties: str) -> DataFrame:
        order = [F.col(c).desc() for c in ("ts", *ties)]
        # The window sees no more than `limit` rows.
        return rows.orderBy(*order).limit(limit).withColumn("position", F.row_number().over(Window.orderBy(*order)))

    listed = newest(with_derived_pace(valid_runs(filter_date_range(runs, start_date, end_date))), "activity_id")
    entries = newest(positive_pushups(filter_date_range(pushups, start_date, end_date)), "reps", "athlete_id")
    both = runs_with_splits(listed, splits).withColumn("kind", F.lit("run")).unionByName(entries.withColumn("kind", F.lit("pushup")), allowMissingColumns=True)
    columns = ["kind", "position", "athlete_id", "ts", "activity_id", "distance_miles", "duration_s", "pace_s", "splits", "reps"]
    return both.select(*columns).orderBy(F.desc("kind"), "position")


def _daily_rows(runs: DataFrame, pushups: DataFrame) -> DataFrame:
    """Valid runs and positive pushup rows tagged by kind, keyed by athlete and date."""
    run_side = valid_runs(runs).select(
        "athlete_id",
        "activity_date",
        F.lit(True).alias("is_run"),
        "distance_miles",
        F.col("duration_s").cast("bigint").alias("duration_s"),
        F.lit(None).cast("bigint").alias("reps"),
    )
    pushup_side = positive_pushups(pushups).select(
        "athlete_id",
        "activity_date",
        F.lit(False).alias("is_run"),
        F.lit(None).cast("double").alias("distance_miles"),
        F.lit(None).cast("bigint").alias("duration_s"),
        F.col("reps").cast("bigint").alias("reps"),
    )
    return run_side.unionByName(pushup_side)


def _totals() -> list[Column]:
    is_run = F.col("is_run")
    return [
        F.count_if(is_run).alias("runs"),
        F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("miles"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("duration_s"),
        F.count_if(~is_run).alias("pushup_rows"),
        F.coalesce(F.sum("reps"), F.lit(0)).cast("bigint").alias("reps"),
    ]


def daily_totals(runs: DataFrame, pushups: DataFrame) -> DataFrame:
    """Summed runs, miles, time and pushups per athlete and day with any activity."""
    return _daily_rows(runs, pushups).groupBy("athlete_id", "activity_date").agg(*_totals())


def _period_starts(date_col: str = "activity_date") -> Column:
    """One (period_kind, period_start) pair per calendar period containing the date."""
    d = F.col(date_col)
    return F.array(
        F.struct(F.lit("week").alias("period_kind"), week_start(d).alias("period_start")),
        F.struct(F.lit("month").alias("period_kind"), month_start(d).alias("period_start")),
        F.struct(F.lit("year").alias("period_kind"), year_start(d).alias("period_start")),
    )


def calendar_totals(runs: DataFrame, pushups: DataFrame) -> DataFrame:
    """Week (Monday start), month and year totals per athlete.

    Each row is expanded to its three periods and aggregated once; partial
    aggregation merges the expansion before the shuffle.
    """
    rows = _daily_rows(runs, pushups).select("*", F.inline(_period_starts()))
    return rows.groupBy("athlete_id", "period_kind", "period_start").agg(*_totals())


def daily_miles(runs: DataFrame) -> DataFrame:
    """Miles and run count per athlete and day of valid runs."""
    return valid_runs(runs).groupBy("athlete_id", "activity_date").agg(
        F.sum("distance_miles").alias("miles"), F.count(F.lit(1)).alias("runs")
    )


def rolling_mileage(runs: DataFrame) -> DataFrame:
    """Trailing 7-day and 28-day mileage and run counts on each day an athlete ran.

    Calendar windows are range frames over the day number of one row per day.
    """
    daily = daily_miles(runs).withColumn("_day", day_number("activity_date"))
    base = Window.partitionBy("athlete_id").orderBy("_day")
    w7 = base.rangeBetween(-6, 0)
    w28 = base.rangeBetween(-27, 0)
    return daily.select(
        "athlete_id",
        "activity_date",
        F.sum("miles").over(w7).alias("miles_7d"),
        F.sum("runs").over(w7).alias("runs_7d"),
        F.sum("miles").over(w28).alias("miles_28d"),
        F.sum("runs").over(w28).alias("runs_28d"),
    )


# Time constants (days) of the fitness and fatigue curves.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7

EWMA_SCHEMA = "athlete_id long, day long, miles double, fitness double, fatigue double"


def _ewma_curves(end: dt.date):
    """Per-athlete recurrence over a gap-filled daily series, run inside the task (days since 1970-01-01)."""
    end_day = (end - dt.date(1970, 1, 1)).days

    def curves(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pdf["day"].to_numpy(dtype=np.int64)
        first = days.min()
        grid = np.arange(first, end_day + 1, dtype=np.int64)
        miles = np.zeros(len(grid))
        np.add.at(miles, days - first, pdf["miles"].to_numpy(dtype=float))
        # Prepending the zero of the day before the first run makes pandas'
        # recursive mean f_d = (1 - a) f_(d-1) + a m_d start from 0, as specified.
        padded = pd.Series(np.concatenate([[0.0], miles]))
        fitness = padded.ewm(alpha=1 / FITNESS_DAYS, adjust=False).mean().to_numpy()[1:]
        fatigue = padded.ewm(alpha=1 / FATIGUE_DAYS, adjust=False).mean().to_numpy()[1:]
        return pd.DataFrame(
            {
                "athlete_id": pdf["athlete_id"].iloc[0],
                "day": grid,
                "miles": miles,
                "fitness": fitness,
                "fatigue": fatigue,
            }
        )

    return curves


def daily_mileage_ewma(runs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fitness (42-day) and fatigue (7-day) exponentially weighted daily mileage, day by day.

    Spark first reduces runs to daily miles per athlete; the recurrence then runs
    per athlete over at most one row per calendar day since the first run, the
    only step without a built-in operator.
    """
    end = as_of_date(as_of)
    daily = valid_runs(runs).where(F.col("activity_date") <= F.lit(end))
    per_day = daily.groupBy("athlete_id", day_number("activity_date").alias("day")).agg(
        F.sum("distance_miles").alias("miles")
    )
    # An explicit partition count keeps adaptive execution from merging the
    # small daily table into one Python task; grouping reuses this partitioning.
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    spread = per_day.repartition(parallelism, "athlete_id")
    curves = spread.groupBy("athlete_id").applyInPandas(_ewma_curves(end), EWMA_SCHEMA)
    return curves.select(
        "athlete_id", F.date_from_unix_date(F.col("day").cast("int")).alias("activity_date"), "miles", "fitness", "fatigue"
    )


def run_days(runs: DataFrame) -> DataFrame:
    """Distinct (athlete, date) pairs with a valid run."""
    return valid_runs(runs).select("athlete_id", "activity_date").distinct()


def run_streaks(runs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Longest and current streaks of consecutive run days per athlete.

    Gaps and islands: on consecutive days the date minus the day's rank is
    constant, so each streak is one group of that difference.
    """
    end = as_of_date(as_of)
    days = run_days(runs.where(F.col("activity_date") <= F.lit(end)))
    ranked = days.withColumn(
        "_island",
        F.date_sub("activity_date", F.row_number().over(Window.partitionBy("athlete_id").orderBy("activity_date"))),
    )
    streaks = ranked.groupBy("athlete_id", "_island").agg(
        F.min("activity_date").alias("start"), F.max("activity_date").alias("end"), F.count(F.lit(1)).alias("length")
    )
    current = F.when(F.col("end") >= F.lit(end - dt.timedelta(days=1)), F.col("length"))
    per_athlete = streaks.groupBy("athlete_id").agg(
        F.max_by(F.struct("length", "start", "end"), F.struct(F.col("length"), -day_number("start"))).alias("longest"),
        F.coalesce(F.max(current), F.lit(0)).alias("current_days"),
    )
    return per_athlete.select(
        "athlete_id",
        F.col("longest.length").cast("int").alias("longest_days"),
        F.col("longest.start").alias("longest_start"),
        F.col("longest.end").alias("longest_end"),
        F.col("current_days").cast("int").alias("current_days"),
    )


def _days_in_period(kind: Column, start: Column) -> Column:
    return (
        F.when(kind == "week", F.lit(7))
        .when(kind == "month", F.dayofmonth(F.last_day(start)))
        .otherwise(F.datediff(F.add_months(start, 12), start))
    )


def run_goal_progress(runs: DataFrame) -> DataFrame:
    """Days with a run per week, month and year, against the days in each period."""
    periods = run_days(runs).select("athlete_id", F.inline(_period_starts()))
    counted = periods.groupBy("athlete_id", "period_kind", "period_start").agg(F.count(F.lit(1)).alias("run_days"))
    goal = _days_in_period(F.col("period_kind"), F.col("period_start"))
    return counted.select(
        "athlete_id",
        "period_kind",
        "period_start",
        F.col("run_days").cast("int").alias("run_days"),
        goal.cast("int").alias("goal_days"),
        (F.col("run_days") == goal).alias("met"),
    )


# Pushups that make a goal day, and goal days wanted per week, month and year.
PUSHUP_GOAL_REPS = 100
PUSHUP_GOAL_TARGETS = {"week": 5, "month": 25, "year": 200}


def pushup_goal_progress(pushups: DataFrame) -> DataFrame:
    """Days with at least 100 pushups per week, month and year, against 5, 25 and 200."""
    per_day = positive_pushups(pushups).groupBy("athlete_id", "activity_date").agg(F.sum("reps").alias("reps"))
    periods = per_day.select("athlete_id", "reps", F.inline(_period_starts()))
    counted = periods.groupBy("athlete_id", "period_kind", "period_start").agg(
        F.count_if(F.col("reps") >= PUSHUP_GOAL_REPS).alias("goal_days_done")
    )
    target = F.when(F.col("period_kind") == "week", F.lit(PUSHUP_GOAL_TARGETS["week"])).when(
        F.col("period_kind") == "month", F.lit(PUSHUP_GOAL_TARGETS["month"])
    ).otherwise(F.lit(PUSHUP_GOAL_TARGETS["year"]))
    return counted.select(
        "athlete_id",
        "period_kind",
        "period_start",
        F.col("goal_days_done").cast("int").alias("goal_days_done"),
        target.cast("int").alias("target"),
        (F.col("goal_days_done") >= target).alias("met"),
    )


def run_listing_job(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = LISTING_START,
    end_date: str | None = LISTING_END,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Each athlete's newest runs in a date range with nested splits."""
    return run_listing(read_runs(spark, data_dir), read_splits(spark, data_dir), start_date, end_date, limit)


def latest_entries_job(
    spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None, limit: int = LISTING_LIMIT
) -> DataFrame:
    """The newest runs and pushup entries of the whole log."""
    return latest_entries(read_runs(spark, data_dir), read_splits(spark, data_dir), read_pushups(spark, data_dir), start_date, end_date, limit)


def runs_with_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid stored run with its splits nested in mile order."""
    return runs_with_splits(with_derived_pace(valid_runs(read_runs(spark, data_dir))), read_splits(spark, data_dir))


def pushup_listing_job(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = LISTING_START,
    end_date: str | None = LISTING_END,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Each athlete's newest pushup rows in a date range."""
    return pushup_listing(read_pushups(spark, data_dir), start_date, end_date, limit)


def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per athlete over the whole history."""
    return daily_totals(read_runs(spark, data_dir), read_pushups(spark, data_dir))


def calendar_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week, month and year totals per athlete."""
    return calendar_totals(read_runs(spark, data_dir), read_pushups(spark, data_dir))


def rolling_mileage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 28-day mileage per athlete and run day."""
    return rolling_mileage(read_runs(spark, data_dir))


def daily_mileage_ewma_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fitness and fatigue curves per athlete."""
    return daily_mileage_ewma(read_runs(spark, data_dir), as_of)


def run_streaks_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Longest and current run streaks per athlete."""
    return run_streaks(read_runs(spark, data_dir), as_of)


def run_goal_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-every-day goal progress per athlete and period."""
    return run_goal_progress(read_runs(spark, data_dir))


def pushup_goal_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushup goal progress per athlete and period."""
    return pushup_goal_progress(read_pushups(spark, data_dir))



def format_run_listing(runs: DataFrame) -> DataFrame:
    """Display texts of the run listing for every valid run.

    Heart rate and cadence show '-' when null or 0. The weather summary joins
    the parts present: temperature to one decimal with a degree sign (0 is
    shown), the weather text when not empty, and the wind speed when not 0.
    """
    paced = with_derived_pace(valid_runs(runs))

    def sensor(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != 0), F.col(c).cast("string")).otherwise(F.lit("-"))

    weather = F.concat_ws(
        ", ",
        F.when(F.col("temperature").isNotNull(), F.concat(one_decimal("temperature"), F.lit("°"))),
        F.when(F.col("weather_type") != "", F.col("weather_type")),
        F.when(F.col("wind_speed") != 0, F.concat(F.col("wind_speed").cast("string"), F.lit("mph wind"))),
    )
    return paced.select(
        "activity_id",
        weekday_date_time("ts").alias("when_text"),
        one_decimal("distance_miles").alias("distance_text"),
        hms_text("duration_s").alias("duration_text"),
        mmss_text("pace_s").alias("pace_text"),
        sensor("heart_rate_avg").alias("heart_rate_text"),
        sensor("cadence_avg").alias("cadence_text"),
        F.when(weather == "", F.lit("-")).otherwise(weather).alias("weather_text"),
    )


def format_run_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts of every valid stored run."""
    return format_run_listing(read_runs(spark, data_dir))


# Reference SQL (DuckDB): daily totals of valid runs and positive pushup rows.
DAILY_TOTALS_SQL = """
WITH r AS (SELECT athlete_id, activity_date, count(*) AS runs, sum(distance_miles) AS miles, sum(duration_s) AS dur
           FROM (""" + VALID_RUNS_SQL + """) GROUP BY ALL),
p AS (SELECT athlete_id, activity_date, count(*) AS pushup_rows, sum(reps) AS reps FROM pushups WHERE reps > 0 GROUP BY ALL)
SELECT athlete_id, activity_date, coalesce(runs, 0) AS runs, coalesce(miles, 0.0) AS miles,
  CAST(coalesce(dur, 0) AS BIGINT) AS duration_s, coalesce(pushup_rows, 0) AS pushup_rows,
  CAST(coalesce(reps, 0) AS BIGINT) AS reps
FROM r FULL JOIN p USING (athlete_id, activity_date)
"""

# Reference SQL (DuckDB): week, month and year totals.
CALENDAR_TOTALS_SQL = """
WITH d AS (""" + DAILY_TOTALS_SQL + """),
e AS (
  SELECT *, 'week' AS period_kind, CAST(date_trunc('week', activity_date) AS DATE) AS period_start FROM d
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', activity_date) AS DATE) FROM d
  UNION ALL SELECT *, 'year', CAST(date_trunc('year', activity_date) AS DATE) FROM d)
SELECT athlete_id, period_kind, period_start, sum(runs) AS runs, sum(miles) AS miles,
  CAST(sum(duration_s) AS BIGINT) AS duration_s, sum(pushup_rows) AS pushup_rows, CAST(sum(reps) AS BIGINT) AS reps
FROM e GROUP BY ALL
"""

# Reference SQL (DuckDB): trailing 7- and 28-day mileage on run days.
ROLLING_MILEAGE_SQL = """
WITH d AS (SELECT athlete_id, activity_date, sum(distance_miles) AS miles, count(*) AS runs
           FROM (""" + VALID_RUNS_SQL + """) GROUP BY ALL)
SELECT athlete_id, activity_date,
  sum(miles) OVER w7 AS miles_7d, sum(runs) OVER w7 AS runs_7d,
  sum(miles) OVER w28 AS miles_28d, sum(runs) OVER w28 AS runs_28d
FROM d
WINDOW w7 AS (PARTITION BY athlete_id ORDER BY activity_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       w28 AS (PARTITION BY athlete_id ORDER BY activity_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB): run-every-day goal progress.
RUN_GOAL_PROGRESS_SQL = """
WITH days AS (SELECT DISTINCT athlete_id, activity_date FROM (""" + VALID_RUNS_SQL + """)),
e AS (
  SELECT athlete_id, 'week' AS period_kind, CAST(date_trunc('week', activity_date) AS DATE) AS period_start FROM days
  UNION ALL SELECT athlete_id, 'month', CAST(date_trunc('month', activity_date) AS DATE) FROM days
  UNION ALL SELECT athlete_id, 'year', CAST(date_trunc('year', activity_date) AS DATE) FROM days),
c AS (SELECT athlete_id, period_kind, period_start, CAST(count(*) AS INTEGER) AS run_days FROM e GROUP BY ALL)
SELECT *, CAST(CASE period_kind WHEN 'week' THEN 7
  WHEN 'month' THEN day(last_day(period_start))
  ELSE date_diff('day', period_start, CAST(period_start + INTERVAL 1 YEAR AS DATE)) END AS INTEGER) AS goal_days,
  run_days = (CASE period_kind WHEN 'week' THEN 7 WHEN 'month' THEN day(last_day(period_start))
  ELSE date_diff('day', period_start, CAST(period_start + INTERVAL 1 YEAR AS DATE)) END) AS met
FROM c
"""

# Reference SQL (DuckDB): pushup goal progress.
PUSHUP_GOAL_PROGRESS_SQL = """
WITH days AS (SELECT athlete_id, activity_date, sum(reps) AS reps FROM pushups WHERE reps > 0 GROUP BY ALL),
e AS (
  SELECT athlete_id, reps, 'week' AS period_kind, CAST(date_trunc('week', activity_date) AS DATE) AS period_start FROM days
  UNION ALL SELECT athlete_id, reps, 'month', CAST(date_trunc('month', activity_date) AS DATE) FROM days
  UNION ALL SELECT athlete_id, reps, 'year', CAST(date_trunc('year', activity_date) AS DATE) FROM days),
c AS (SELECT athlete_id, period_kind, period_start, CAST(count(*) FILTER (WHERE reps >= 100) AS INTEGER) AS goal_days_done
      FROM e GROUP BY ALL),
t AS (SELECT *, CAST(CASE period_kind WHEN 'week' THEN 5 WHEN 'month' THEN 25 ELSE 200 END AS INTEGER) AS target FROM c)
SELECT *, goal_days_done >= target AS met FROM t
"""
