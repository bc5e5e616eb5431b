"""Athlete insights: lifetime summaries, freshness, sensor coverage, habits, weather,
leaderboards, pace trends and approximate statistics.

Roster-based reports put the roster rows and the activity rows through one
aggregation (roster rows carry no activity), so each is one shuffle keyed by
athlete with partial aggregation, and no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions.dates import day_number, month_start
from paceline.functions.numbers import strip_space
from paceline.operators.validate import VALID_RUNS_SQL, positive_pushups, valid_runs
from paceline.plans.params import DEFAULT_AS_OF, as_of_date, as_of_datetime
from paceline.sources.tables import read_athletes, read_pushups, read_runs, read_table, with_derived_pace


def athlete_summary(athletes: DataFrame, runs: DataFrame, pushups: DataFrame) -> DataFrame:
    """Lifetime run and pushup totals for every rostered athlete, zeros when nothing is logged."""
    roster = athletes.select(
        "athlete_id",
        F.lit("athlete").alias("kind"),
        "handle",
        F.lit(None).cast("double").alias("distance_miles"),
        F.lit(None).cast("date").alias("activity_date"),
        F.lit(None).cast("int").alias("reps"),
    )
    run_rows = valid_runs(runs).select(
        "athlete_id",
        F.lit("run").alias("kind"),
        F.lit(None).cast("string").alias("handle"),
        "distance_miles",
        "activity_date",
        F.lit(None).cast("int").alias("reps"),
    )
    pushup_rows = positive_pushups(pushups).select(
        "athlete_id",
        F.lit("pushup").alias("kind"),
        F.lit(None).cast("string").alias("handle"),
        F.lit(None).cast("double").alias("distance_miles"),
        F.lit(None).cast("date").alias("activity_date"),
        "reps",
    )
    kind = F.col("kind")
    summary = (
        roster.unionByName(run_rows)
        .unionByName(pushup_rows)
        .groupBy("athlete_id")
        .agg(
            F.count_if(kind == "athlete").alias("_rostered"),
            F.max(F.when(kind == "athlete", F.col("handle"))).alias("handle"),
            F.count_if(kind == "run").alias("runs"),
            F.coalesce(F.sum("distance_miles"), F.lit(0.0)).alias("miles"),
            F.min("activity_date").alias("first_run_date"),
            F.max("activity_date").alias("last_run_date"),
            F.count_if(kind == "pushup").alias("pushup_rows"),
            F.coalesce(F.sum("reps"), F.lit(0)).cast("bigint").alias("reps"),
        )
    )
    return summary.where(F.col("_rostered") > 0).drop("_rostered")


def athlete_freshness(athletes: DataFrame, feed: DataFrame, runs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """When the feed last delivered data and when the last stored run took place, per athlete."""
    end = as_of_datetime(as_of)
    roster = athletes.select(
        "athlete_id",
        F.lit("athlete").alias("kind"),
        "feed_linked",
        F.lit(None).cast("timestamp_ntz").alias("at"),
    )
    landed = feed.select(
        "athlete_id", F.lit("feed").alias("kind"), F.lit(None).cast("boolean").alias("feed_linked"), F.col("landed_at").alias("at")
    )
    ran = runs.where(F.col("ts") <= F.lit(end).cast("timestamp_ntz")).select(
        "athlete_id", F.lit("run").alias("kind"), F.lit(None).cast("boolean").alias("feed_linked"), F.col("ts").alias("at")
    )
    kind = F.col("kind")
    fresh = (
        roster.unionByName(landed)
        .unionByName(ran)
        .groupBy("athlete_id")
        .agg(
            F.count_if(kind == "athlete").alias("_rostered"),
            F.max(F.when(kind == "athlete", F.col("feed_linked"))).alias("feed_linked"),
            F.max(F.when(kind == "feed", F.col("at"))).alias("last_landed_at"),
            F.max(F.when(kind == "run", F.col("at"))).alias("last_run_ts"),
        )
    )
    return fresh.where(F.col("_rostered") > 0).select(
        "athlete_id",
        "feed_linked",
        "last_landed_at",
        "last_run_ts",
        F.datediff(F.lit(end.date()), F.to_date("last_run_ts")).cast("int").alias("days_since_run"),
    )


def sensor_coverage(runs: DataFrame) -> DataFrame:
    """Monthly counts of valid runs per athlete carrying heart rate, cadence and weather data."""
    with_weather = F.col("temperature").isNotNull() | (
        F.col("weather_type").isNotNull() & (strip_space("weather_type") != "")
    )
    return (
        valid_runs(runs)
        .withColumn("month_start", month_start("activity_date"))
        .groupBy("athlete_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("heart_rate_avg") > 0).alias("with_heart_rate"),
            F.count_if(F.col("cadence_avg") > 0).alias("with_cadence"),
            F.count_if(with_weather).alias("with_weather"),
        )
    )


def run_habit_profile(runs: DataFrame) -> DataFrame:
    """Counts of valid runs by weekday (1 = Monday) and hour of day, per athlete."""
    return (
        valid_runs(runs)
        .select(
            "athlete_id",
            (F.weekday("activity_date") + 1).cast("int").alias("weekday"),
            F.hour("ts").cast("int").alias("hour"),
        )
        .groupBy("athlete_id", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def normalized_weather(weather_type: str = "weather_type"):
    """Weather text trimmed and lower-cased; null or empty becomes 'unknown'."""
    text = F.lower(strip_space(weather_type))
    return F.when(text.isNull() | (text == ""), F.lit("unknown")).otherwise(text)


def pace_by_weather(runs: DataFrame) -> DataFrame:
    """Run counts, mean pace and mean temperature by normalized weather condition."""
    return (
        with_derived_pace(valid_runs(runs))
        .groupBy(normalized_weather().alias("weather"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("pace_s").alias("avg_pace_s"),
            F.avg("temperature").alias("avg_temperature"),
        )
    )


# Athletes listed per month, and the rounding that makes totals tie.
LEADERBOARD_SIZE = 10
TIE_DECIMALS = 9


def monthly_leaderboard(runs: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top athletes by miles run in each calendar month; ties share a rank and all are kept."""
    monthly = (
        valid_runs(runs)
        .withColumn("month_start", month_start("activity_date"))
        .groupBy("month_start", "athlete_id")
        .agg(F.sum("distance_miles").alias("total_miles"), F.count(F.lit(1)).alias("runs"))
    )
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.round("total_miles", TIE_DECIMALS).desc()))
    return (
        monthly.withColumn("_rank", rank)
        .where(F.col("_rank") <= size)
        .select("month_start", "athlete_id", "total_miles", "runs", F.col("_rank").cast("int").alias("rank"))
    )


def pace_trend(runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Least-squares slope of pace (s/mi) against date per athlete over the trailing days.

    ``regr_slope`` keeps mergeable moments, so it aggregates partially; athletes
    need runs on at least two dates (first and last date differ).
    """
    end = as_of_date(as_of)
    start = end - dt.timedelta(days=days)
    window = with_derived_pace(valid_runs(runs.where(F.col("activity_date").between(F.lit(start), F.lit(end)))))
    x = day_number("activity_date").cast("double")
    y = F.col("pace_s").cast("double")
    return (
        window.groupBy("athlete_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.regr_slope(y, x).alias("slope_s_per_day"),
            F.avg(y).alias("mean_pace_s"),
            F.min("activity_date").alias("_first"),
            F.max("activity_date").alias("_last"),
        )
        .where(F.col("_first") < F.col("_last"))
        .select("athlete_id", "runs", "slope_s_per_day", "mean_pace_s")
    )


# Sketch accuracy of the pace quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def pace_quantiles_approx(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile pace per athlete (rank error at most n / accuracy)."""
    quantiles = F.percentile_approx("pace_s", [0.5, 0.9], accuracy)
    return (
        with_derived_pace(valid_runs(runs))
        .groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("runs"), quantiles.alias("q"))
        .select(
            "athlete_id",
            "runs",
            F.col("q")[0].cast("int").alias("pace_p50"),
            F.col("q")[1].cast("int").alias("pace_p90"),
        )
    )


# Relative standard deviation of the distinct-athlete sketch.
DISTINCT_RSD = 0.01


def active_athletes_approx(runs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact run count and approximate distinct athletes per day (HyperLogLog++)."""
    return (
        valid_runs(runs)
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("runs"), F.approx_count_distinct("athlete_id", rsd).alias("active_athletes"))
    )


def athlete_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals for every rostered athlete."""
    return athlete_summary(read_athletes(spark, data_dir), read_runs(spark, data_dir), read_pushups(spark, data_dir))


def athlete_freshness_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last feed delivery and last run per rostered athlete."""
    return athlete_freshness(
        read_athletes(spark, data_dir), read_table(spark, data_dir, "feed_activities"), read_runs(spark, data_dir), as_of
    )


def sensor_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sensor and weather coverage per athlete."""
    return sensor_coverage(read_runs(spark, data_dir))


def run_habit_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs by weekday and hour per athlete."""
    return run_habit_profile(read_runs(spark, data_dir))


def pace_by_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace and temperature by weather condition."""
    return pace_by_weather(read_runs(spark, data_dir))


def monthly_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten athletes by monthly miles."""
    return monthly_leaderboard(read_runs(spark, data_dir))


def pace_trend_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Pace trend per athlete over the past year."""
    return pace_trend(read_runs(spark, data_dir), as_of, days)


def pace_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile pace per athlete."""
    return pace_quantiles_approx(read_runs(spark, data_dir))


def active_athletes_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active athletes per day."""
    return active_athletes_approx(read_runs(spark, data_dir))


# Reference SQL (DuckDB): lifetime totals per rostered athlete.
ATHLETE_SUMMARY_SQL = """
WITH r AS (SELECT athlete_id, count(*) AS runs, sum(distance_miles) AS miles, min(activity_date) AS first_run_date,
                  max(activity_date) AS last_run_date FROM (""" + VALID_RUNS_SQL + """) GROUP BY ALL),
p AS (SELECT athlete_id, count(*) AS pushup_rows, sum(reps) AS reps FROM pushups WHERE reps > 0 GROUP BY ALL)
SELECT a.athlete_id, a.handle, coalesce(r.runs, 0) AS runs, coalesce(r.miles, 0.0) AS miles, r.first_run_date,
  r.last_run_date, coalesce(p.pushup_rows, 0) AS pushup_rows, CAST(coalesce(p.reps, 0) AS BIGINT) AS reps
FROM athletes a LEFT JOIN r USING (athlete_id) LEFT JOIN p USING (athlete_id)
"""

# Reference SQL (DuckDB): monthly sensor coverage.
SENSOR_COVERAGE_SQL = """
SELECT athlete_id, CAST(date_trunc('month', activity_date) AS DATE) AS month_start, count(*) AS runs,
  count(*) FILTER (WHERE heart_rate_avg > 0) AS with_heart_rate,
  count(*) FILTER (WHERE cadence_avg > 0) AS with_cadence,
  count(*) FILTER (WHERE temperature IS NOT NULL OR trim(weather_type) <> '') AS with_weather
FROM (""" + VALID_RUNS_SQL + """) GROUP BY ALL
"""

# Reference SQL (DuckDB): runs by weekday and hour.
RUN_HABIT_PROFILE_SQL = """
SELECT athlete_id, CAST(isodow(activity_date) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS runs
FROM (""" + VALID_RUNS_SQL + """) GROUP BY ALL
"""

# Reference SQL (DuckDB): top ten athletes by monthly miles, ties sharing a rank.
MONTHLY_LEADERBOARD_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month_start, athlete_id,
                  sum(distance_miles) AS total_miles, count(*) AS runs FROM (""" + VALID_RUNS_SQL + """) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY round(total_miles, 9) DESC) AS INTEGER) AS rank FROM m)
SELECT month_start, athlete_id, total_miles, runs, rank FROM r WHERE rank <= 10
"""
