"""Manual entries as typed by users, turned into typed runs and pushup rows.

Each entry gets the first reject reason that applies, or null; rejected entries
keep their identifiers so they can be quarantined and reviewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import entry_date_parts, entry_timestamp
from paceline.functions.durations import clock_parts, seconds_of_clock_parts
from paceline.functions.numbers import decimal_value, is_finite, strip_space
from paceline.functions.pace import MAX_PACE_S, derive_pace, pace_quotient
from paceline.operators.staging import with_computed_columns

# A typed count: optional '+' and ASCII digits.
COUNT_PATTERN = r"^\+?[0-9]+$"

RUN_ENTRY_COLUMNS = [
    "entry_id",
    "athlete_id",
    "ingest_seq",
    "ts",
    "activity_date",
    "duration_s",
    "distance_miles",
    "pace_s",
    "reject_reason",
]
PUSHUP_ENTRY_COLUMNS = ["entry_id", "athlete_id", "ingest_seq", "ts", "activity_date", "reps", "reject_reason"]


def ingest_run_entries(entries: DataFrame) -> DataFrame:
    """Typed runs from run entries (one per ``entry_id``), with a reject reason for bad ones.

    Reasons in order: missing_field, bad_distance, bad_duration, bad_date,
    bad_pace. A zero duration is valid.
    """
    staged = with_computed_columns(
        entries,
        {
            "_clock": clock_parts("duration"),
            "_distance": decimal_value(strip_space("distance")),
            "_date_parts": entry_date_parts("date"),
        },
    )
    parsed = with_computed_columns(
        staged,
        {
            "_duration_s": seconds_of_clock_parts(F.col("_clock")),
            "_ts": entry_timestamp("date", F.col("_date_parts"), "received_at"),
        },
    )
    dist = F.col("_distance")
    reason = (
        F.when(F.col("duration").isNull() | F.col("distance").isNull(), F.lit("missing_field"))
        .when(dist.isNull() | ~(dist > 0) | ~is_finite(dist), F.lit("bad_distance"))
        .when(F.col("_duration_s").isNull(), F.lit("bad_duration"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
        .when(pace_quotient("_duration_s", "_distance") >= MAX_PACE_S, F.lit("bad_pace"))
    )
    judged = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return judged.select(
        "entry_id",
        "athlete_id",
        "ingest_seq",
        keep(F.col("_ts")).alias("ts"),
        keep(F.to_date("_ts")).alias("activity_date"),
        keep(F.col("_duration_s")).alias("duration_s"),
        keep(dist).alias("distance_miles"),
        keep(derive_pace("_duration_s", "_distance")).alias("pace_s"),
        "reject_reason",
    )


def ingest_pushup_entries(entries: DataFrame) -> DataFrame:
    """Typed pushup rows from pushup entries (one per ``entry_id``), with a reject reason for bad ones.

    Reasons in order: missing_field, bad_count (not '+' and ASCII digits, or not
    above 0), bad_date.
    """
    count_text = strip_space("count")
    staged = with_computed_columns(
        entries,
        {
            "_reps": F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("int")),
            "_date_parts": entry_date_parts("date"),
        },
    )
    parsed = with_computed_columns(staged, {"_ts": entry_timestamp("date", F.col("_date_parts"), "received_at")})
    reason = (
        F.when(F.col("count").isNull(), F.lit("missing_field"))
        .when(F.col("_reps").isNull() | (F.col("_reps") <= 0), F.lit("bad_count"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
    )
    judged = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return judged.select(
        "entry_id",
        "athlete_id",
        "ingest_seq",
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.to_date("_ts")).alias("activity_date"),
        F.when(ok, F.col("_reps")).alias("reps"),
        "reject_reason",
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject_reason").isNull())


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject_reason").isNotNull())
