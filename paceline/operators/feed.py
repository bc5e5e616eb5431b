"""Feed records as landed text, turned into typed runs and per-mile splits.

All parsing is Column expressions and higher-order array functions, so a
record is judged inside whole-stage code generation without Python. The only
shuffles are the ones that choose one record or document per activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline import schemas
from paceline.functions.dates import epoch_seconds_ntz, iso_parts, offset_of_parts, timestamp_of_parts
from paceline.functions.durations import whole_seconds_of
from paceline.functions.numbers import decimal_value, integer_text_value, integral_of, is_finite
from paceline.functions.pace import MAX_PACE_S, derive_pace, miles_of, pace_quotient
from paceline.operators.staging import with_computed_columns
from paceline.operators.validate import MAX_SPLIT_S

# Integer-valued run columns and the feed fields they come from.
FEED_INTEGER_FIELDS = {
    "heart_rate_avg": "heartRateAverage",
    "heart_rate_max": "heartRateMax",
    "heart_rate_min": "heartRateMin",
    "cadence_avg": "cadenceAverage",
    "cadence_max": "cadenceMax",
    "cadence_min": "cadenceMin",
    "humidity": "humidity",
    "wind_speed": "windSpeed",
}

# Type of a run's nested split list.
EMPTY_SPLITS = "array<struct<mile_number:int,duration_s:int,pace_s:int,heart_rate_avg:int,cadence_avg:int>>"

NORMALIZED_COLUMNS = ["ingest_seq", "activity_id", "athlete_id"] + [
    c for c in schemas.RUN_COLUMNS if c not in ("activity_id", "athlete_id")
] + ["reject_reason"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def with_start_times(feed: DataFrame) -> DataFrame:
    """Adds ``_ts`` (local wall-clock start) and ``_offset_min`` (written offset) to landed records."""
    staged = with_computed_columns(feed, {"_iso": iso_parts("startDateTimeLocal")})
    timed = with_computed_columns(staged, {"_ts": timestamp_of_parts(F.col("_iso"))})
    return timed.withColumn("_offset_min", F.when(F.col("_ts").isNotNull(), offset_of_parts(F.col("_iso")))).drop(
        "_iso"
    )


def _parsed_feed(feed: DataFrame) -> DataFrame:
    """Each number field parsed once (``_v_<field>``), then the derived typed values.

    Staging keeps every regular expression evaluated once per record; later
    expressions refer to the parsed columns instead of repeating the parse.
    """
    number_fields = ["duration", "distance", "temperature", *FEED_INTEGER_FIELDS.values()]
    parsed = {f"_v_{f}": decimal_value(f) for f in number_fields}
    parsed["_activity_id"] = integer_text_value("activityId")
    staged = with_computed_columns(with_start_times(feed), parsed)
    derived = {
        "_duration_s": whole_seconds_of(F.col("_v_duration")),
        "_distance_miles": miles_of(F.col("_v_distance")),
    }
    for col, src in FEED_INTEGER_FIELDS.items():
        derived[f"_i_{col}"] = integral_of(F.col(f"_v_{src}"))
    return with_computed_columns(staged, derived)


def feed_reject_reason() -> Column:
    """First failing feed rule, in the parser's order, over the parsed columns of ``_parsed_feed``."""
    dist = F.col("_v_distance")
    bad_field = F.col("temperature").isNotNull() & F.col("_v_temperature").isNull()
    for col, src in FEED_INTEGER_FIELDS.items():
        bad_field = bad_field | (F.col(src).isNotNull() & F.col(f"_i_{col}").isNull())
    return (
        F.when(_blank(F.col("startDateTimeLocal")), F.lit("missing_date"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
        .when(_blank(F.col("duration")) | (F.col("_v_duration") == 0), F.lit("missing_duration"))
        .when(F.col("_duration_s").isNull(), F.lit("bad_duration"))
        .when(_blank(F.col("distance")) | (dist == 0), F.lit("missing_distance"))
        .when(dist.isNull() | ~is_finite(dist) | (dist < 0), F.lit("bad_distance"))
        .when(bad_field, F.lit("bad_field"))
        .when(pace_quotient("_duration_s", "_distance_miles") >= MAX_PACE_S, F.lit("bad_pace"))
        .when(F.col("_activity_id").isNull() | (F.col("_activity_id") == 0), F.lit("missing_id"))
    )


def normalize_feed(feed: DataFrame, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each landed summary (one per ``ingest_seq``) as a typed run or a reject reason.

    Rejected rows keep only ``ingest_seq``, ``athlete_id`` and ``reject_reason``
    (plus any ``keep_columns`` passed through unchanged, such as ``landed_at``).
    """
    judged = _parsed_feed(feed).withColumn("reject_reason", feed_reject_reason())
    ok = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    typed = {
        "activity_id": keep(F.col("_activity_id")),
        "ts": keep(F.col("_ts")),
        "activity_date": keep(F.to_date("_ts")),
        "duration_s": keep(F.col("_duration_s")),
        "distance_miles": keep(F.col("_distance_miles")),
        "pace_s": keep(derive_pace("_duration_s", "_distance_miles")),
        "temperature": keep(F.col("_v_temperature")),
        "weather_type": keep(F.col("weatherType")),
    }
    for column in FEED_INTEGER_FIELDS:
        typed[column] = keep(F.col(f"_i_{column}"))
    return judged.select(
        "ingest_seq",
        typed["activity_id"].alias("activity_id"),
        "athlete_id",
        *[typed[c].alias(c) for c in schemas.RUN_COLUMNS if c not in ("activity_id", "athlete_id")],
        "reject_reason",
        *keep_columns,
    )


def accepted_runs(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("reject_reason").isNull()).drop("reject_reason")


def latest_per_activity(accepted: DataFrame) -> DataFrame:
    """For each ``activity_id`` the accepted record with the highest ``ingest_seq``.

    ``max_by`` over a struct aggregates partially on the map side, so an
    activity landed many times costs one row per partition in the shuffle.
    """
    value_cols = [c for c in accepted.columns if c != "activity_id"]
    return (
        accepted.groupBy("activity_id")
        .agg(F.max_by(F.struct(*value_cols), F.col("ingest_seq")).alias("r"))
        .select("activity_id", "r.*")
    )


def _split_time_ok(blank: Column, d: Column) -> Column:
    """Split time rule: null or empty means 0; else a finite number with floor in 0-3599."""
    return blank | (is_finite(d) & F.floor(d).between(0, MAX_SPLIT_S))


def _split_time(blank: Column, d: Column) -> Column:
    return F.when(blank, F.lit(0)).otherwise(F.floor(d).cast("int"))


def _sensor_ok(is_null: Column, d: Column) -> Column:
    return is_null | integral_of(d).isNotNull()


def detail_split_lists(details: DataFrame) -> DataFrame:
    """Each detail document (one per ``ingest_seq``, non-zero integer id) with its typed split list.

    A document yields its splits numbered from 1 in list order, or an empty list
    when its list is null or empty or any element fails (all or nothing). Each
    element's texts are parsed once into a struct, then checked and typed.
    """
    parsed = F.transform(
        "splits",
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("mile"),
            _blank(e["duration"]).alias("d_blank"),
            decimal_value(e["duration"]).alias("d"),
            _blank(e["pace"]).alias("p_blank"),
            decimal_value(e["pace"]).alias("p"),
            e["heartRate"].isNull().alias("h_null"),
            decimal_value(e["heartRate"]).alias("h"),
            e["cadence"].isNull().alias("c_null"),
            decimal_value(e["cadence"]).alias("c"),
        ),
    )
    usable = (F.size("_parsed") > 0) & F.forall(
        "_parsed",
        lambda x: _split_time_ok(x["d_blank"], x["d"])
        & _split_time_ok(x["p_blank"], x["p"])
        & _sensor_ok(x["h_null"], x["h"])
        & _sensor_ok(x["c_null"], x["c"]),
    )
    typed = F.transform(
        "_parsed",
        lambda x: F.struct(
            x["mile"].alias("mile_number"),
            _split_time(x["d_blank"], x["d"]).alias("duration_s"),
            _split_time(x["p_blank"], x["p"]).alias("pace_s"),
            integral_of(x["h"]).alias("heart_rate_avg"),
            integral_of(x["c"]).alias("cadence_avg"),
        ),
    )
    empty = F.array().cast(EMPTY_SPLITS)
    return (
        details.select(
            "ingest_seq",
            "landed_at",
            "athlete_id",
            integer_text_value("activityId").alias("activity_id"),
            parsed.alias("_parsed"),
        )
        .where(F.col("activity_id").isNotNull() & (F.col("activity_id") != 0))
        .select(
            "ingest_seq",
            "landed_at",
            "athlete_id",
            "activity_id",
            F.when(F.coalesce(usable, F.lit(False)), typed).otherwise(empty).alias("splits"),
        )
    )


def explode_feed_splits(details: DataFrame) -> DataFrame:
    """Per-mile split rows of every usable detail document."""
    return detail_split_lists(details).select(
        "ingest_seq", "activity_id", F.inline("splits")
    )


def latest_detail_splits(details: DataFrame) -> DataFrame:
    """For each activity, the split list of its latest detail document (highest ``ingest_seq``).

    The latest document decides even when it is unusable: its list is then empty.
    """
    lists = detail_split_lists(details)
    return lists.groupBy("activity_id").agg(
        F.max_by(F.struct("ingest_seq", "splits"), F.col("ingest_seq")).alias("d")
    ).select("activity_id", F.col("d.ingest_seq").alias("detail_seq"), F.col("d.splits").alias("splits"))


def enrich_feed(accepted: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Accepted feed runs with the splits of their activity's latest detail document.

    A run without a document, or whose latest document is unusable, keeps an
    empty list; detail documents of unknown activities are ignored.
    """
    return accepted.join(latest_details.select("activity_id", "splits"), "activity_id", "left").withColumn(
        "splits", F.coalesce(F.col("splits"), F.array().cast(EMPTY_SPLITS))
    )


def filter_feed_range(feed: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Records whose start instant lies in [lo, hi] (UTC epoch seconds, either bound optional).

    The start instant is the written local time minus the written offset, in
    whole seconds. Records without a usable start time pass with a null
    ``start_epoch_s`` so that validation can reject them with a reason.
    """
    timed = with_start_times(feed)
    start = epoch_seconds_ntz("_ts") - F.col("_offset_min").cast("bigint") * 60
    with_start = timed.select(
        "ingest_seq", "athlete_id", "activityId", "startDateTimeLocal", start.alias("start_epoch_s")
    )
    keep = F.lit(True)
    if lo is not None:
        keep = keep & (F.col("start_epoch_s") >= F.lit(lo))
    if hi is not None:
        keep = keep & (F.col("start_epoch_s") <= F.lit(hi))
    return with_start.where(F.col("start_epoch_s").isNull() | keep)


def local_timestamps(feed: DataFrame) -> DataFrame:
    """Landed start texts with their local wall-clock time and written offset."""
    return with_start_times(feed).select(
        "ingest_seq", "startDateTimeLocal", F.col("_ts").alias("ts"), F.col("_offset_min").alias("offset_min")
    )
