"""Feed parsing and quality: per-field parsers, normalization, detail splits, enrichment,
import counts, reject reasons, duplicate landings, late arrivals and reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline import schemas
from paceline.functions.dates import minus_minutes
from paceline.functions.durations import whole_seconds
from paceline.functions.numbers import is_finite
from paceline.functions.pace import distance_to_miles
from paceline.operators.feed import (
    accepted_runs,
    enrich_feed,
    explode_feed_splits,
    filter_feed_range,
    latest_detail_splits,
    latest_per_activity,
    local_timestamps,
    normalize_feed,
    with_start_times,
)
from paceline.sources.store import output_dir, write_checked
from paceline.sources.tables import read_feed, read_feed_details, read_runs, read_table

# Default feed range of the range filter: June 2025 in UTC epoch seconds.
FEED_RANGE_LO = 1748736000
FEED_RANGE_HI = 1751327999
# Records landing more than this many days after the run count as late.
LATE_LAG_DAYS = 30
# Relative distance difference above which a stored run differs from the feed.
DISTANCE_TOLERANCE = 1e-9


def import_summary(normalized: DataFrame) -> DataFrame:
    """Per athlete, records accepted and records rejected for any reason."""
    ok = F.col("reject_reason").isNull()
    return normalized.groupBy("athlete_id").agg(F.count_if(ok).alias("imported"), F.count_if(~ok).alias("failed"))


def feed_reject_reasons(normalized: DataFrame) -> DataFrame:
    """Records by athlete, landing day and reason (null = accepted), with each reason's share of the day.

    The share's denominator is a window over the already aggregated rows: at
    most one row per reason per athlete and day.
    """
    counted = (
        normalized.withColumn("landed_date", F.to_date("landed_at"))
        .groupBy("athlete_id", "landed_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    day_total = F.sum("records").over(Window.partitionBy("athlete_id", "landed_date"))
    return counted.withColumn("share", F.col("records") / day_total)


def feed_duplicate_landings(feed: DataFrame) -> DataFrame:
    """How often each activity id text landed, exact copies beyond the first, and distinct versions.

    Copies (same ``ingest_seq``) collapse in a first aggregation; versions are
    distinct combinations of the other thirteen fields, nulls equal.
    """
    others = [c for c in schemas.FEED_FIELDS if c != "activityId"]
    landings = (
        feed.where(F.col("activityId").isNotNull())
        .groupBy("activityId", "ingest_seq")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first(F.struct(*others)).alias("fields"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    return landings.groupBy("activityId").agg(
        F.count(F.lit(1)).alias("landings"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.count_distinct("fields").alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def late_arrivals(feed: DataFrame, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """Records that landed more than ``lag_days`` days after the run started (UTC)."""
    start_utc = minus_minutes("_ts", "_offset_min")
    timed = with_start_times(feed).select(
        "ingest_seq", "athlete_id", "activityId", start_utc.alias("start_utc"), "landed_at"
    ).where(F.col("start_utc").isNotNull())
    delay = F.col("landed_at") - F.col("start_utc")
    return timed.where(delay > F.make_dt_interval(F.lit(lag_days))).select(
        "ingest_seq",
        "athlete_id",
        "activityId",
        "start_utc",
        "landed_at",
        F.extract(F.lit("DAY"), delay).cast("int").alias("delay_days"),
    )


def _differs(feed_col: str, stored_col: str) -> F.Column:
    return ~F.col(feed_col).eqNullSafe(F.col(stored_col))


def feed_reconcile(normalized: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest accepted feed version of each activity against the stored run: not_stored, differs or same."""
    latest = latest_per_activity(accepted_runs(normalized))
    stored = runs.select([F.col(c).alias(f"s_{c}") for c in schemas.RUN_COLUMNS])
    joined = latest.join(stored, latest["activity_id"] == stored["s_activity_id"], "left")
    compared = ["athlete_id", "ts", "duration_s", *schemas.RUN_DETAIL_COLUMNS]
    differs = F.lit(False)
    for c in compared:
        differs = differs | _differs(c, f"s_{c}")
    a, b = F.col("distance_miles"), F.col("s_distance_miles")
    distance_differs = (
        (a.isNull() != b.isNull())
        | (F.abs(a - b) > F.lit(DISTANCE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b)))
        | (is_finite(a) != is_finite(b))
    )
    differs = differs | F.coalesce(distance_differs, F.lit(False))
    status = (
        F.when(F.col("s_activity_id").isNull(), F.lit("not_stored"))
        .when(differs, F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    return joined.select("activity_id", "athlete_id", status.alias("status"))


def normalize_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed summary as a typed run or a reject reason; rejected ones are quarantined."""
    return write_checked(normalize_feed(read_feed(spark, data_dir)), output_dir(spark, "normalize_feed", out_dir))


def explode_feed_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered per-mile split rows of every usable detail document."""
    return explode_feed_splits(read_feed_details(spark, data_dir))


def enrich_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed runs with the splits of their latest detail document."""
    accepted = accepted_runs(normalize_feed(read_feed(spark, data_dir)))
    enriched = enrich_feed(accepted, latest_detail_splits(read_feed_details(spark, data_dir)))
    return enriched.select("ingest_seq", "activity_id", "splits")


def import_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported and failed feed record counts per athlete."""
    return import_summary(normalize_feed(read_feed(spark, data_dir)))


def feed_reject_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality by athlete, landing day and reject reason."""
    return feed_reject_reasons(normalize_feed(read_feed(spark, data_dir), keep_columns=("landed_at",)))


def feed_duplicate_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing, copy and version counts per feed activity id."""
    return feed_duplicate_landings(read_table(spark, data_dir, "feed_activities"))


def late_arrivals_job(spark: SparkSession, data_dir: str, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """Feed records that landed long after the run."""
    return late_arrivals(read_feed(spark, data_dir), lag_days)


def feed_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored runs against the latest accepted feed versions."""
    return feed_reconcile(normalize_feed(read_feed(spark, data_dir)), read_runs(spark, data_dir))


def local_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed start times as local wall-clock times with their written offsets."""
    return local_timestamps(read_feed(spark, data_dir))


def whole_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed durations as whole seconds."""
    return read_feed(spark, data_dir).select("ingest_seq", "duration", whole_seconds("duration").alias("duration_s"))


def distance_to_miles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed distances in miles."""
    return read_feed(spark, data_dir).select("ingest_seq", "distance", distance_to_miles("distance").alias("distance_miles"))


def filter_feed_range_job(
    spark: SparkSession, data_dir: str, lo: int | None = FEED_RANGE_LO, hi: int | None = FEED_RANGE_HI
) -> DataFrame:
    """Feed records starting between two UTC epoch-second bounds."""
    return filter_feed_range(read_feed(spark, data_dir), lo, hi)
