"""Fixed schemas of the stored tables, the landed feed and the manual entries.

Every reader applies one of these instead of inferring, so a malformed file
fails or yields nulls rather than silently changing a column's type.
"""

from pyspark.sql import types as T

RUNS = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("pace_s", T.IntegerType()),
        T.StructField("heart_rate_avg", T.IntegerType()),
        T.StructField("heart_rate_max", T.IntegerType()),
        T.StructField("heart_rate_min", T.IntegerType()),
        T.StructField("cadence_avg", T.IntegerType()),
        T.StructField("cadence_max", T.IntegerType()),
        T.StructField("cadence_min", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("weather_type", T.StringType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.IntegerType()),
    ]
)
RUN_COLUMNS = [f.name for f in RUNS.fields]

# Sensor and weather columns of a run, in table order.
RUN_DETAIL_COLUMNS = [
    "heart_rate_avg",
    "heart_rate_max",
    "heart_rate_min",
    "cadence_avg",
    "cadence_max",
    "cadence_min",
    "temperature",
    "weather_type",
    "humidity",
    "wind_speed",
]

SPLITS = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("mile_number", T.IntegerType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("pace_s", T.IntegerType()),
        T.StructField("heart_rate_avg", T.IntegerType()),
        T.StructField("cadence_avg", T.IntegerType()),
    ]
)
SPLIT_COLUMNS = [f.name for f in SPLITS.fields]

# A split nested inside a run (the run's id is implied).
NESTED_SPLIT = T.StructType(
    [
        T.StructField("mile_number", T.IntegerType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("pace_s", T.IntegerType()),
        T.StructField("heart_rate_avg", T.IntegerType()),
        T.StructField("cadence_avg", T.IntegerType()),
    ]
)

PUSHUPS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("reps", T.IntegerType()),
    ]
)
PUSHUP_COLUMNS = [f.name for f in PUSHUPS.fields]

ATHLETES = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("distance_unit", T.StringType()),
        T.StructField("feed_linked", T.BooleanType()),
        T.StructField("joined_on", T.DateType()),
    ]
)

# The fourteen text fields of a feed summary record, in landed order.
FEED_FIELDS = [
    "activityId",
    "startDateTimeLocal",
    "duration",
    "distance",
    "heartRateAverage",
    "heartRateMax",
    "heartRateMin",
    "cadenceAverage",
    "cadenceMax",
    "cadenceMin",
    "temperature",
    "weatherType",
    "humidity",
    "windSpeed",
]

LANDING = [
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("athlete_id", T.LongType()),
]

FEED_ACTIVITIES = T.StructType(LANDING + [T.StructField(name, T.StringType()) for name in FEED_FIELDS])

FEED_SPLIT = T.StructType(
    [
        T.StructField("duration", T.StringType()),
        T.StructField("pace", T.StringType()),
        T.StructField("heartRate", T.StringType()),
        T.StructField("cadence", T.StringType()),
    ]
)

FEED_DETAILS = T.StructType(
    LANDING
    + [
        T.StructField("activityId", T.StringType()),
        T.StructField("splits", T.ArrayType(FEED_SPLIT)),
    ]
)

ENTRY_COMMON = [
    T.StructField("entry_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
]

RUN_ENTRIES = T.StructType(
    ENTRY_COMMON
    + [
        T.StructField("duration", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

PUSHUP_ENTRIES = T.StructType(
    ENTRY_COMMON
    + [
        T.StructField("count", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "runs": RUNS,
    "splits": SPLITS,
    "pushups": PUSHUPS,
    "athletes": ATHLETES,
    "feed_activities": FEED_ACTIVITIES,
    "feed_details": FEED_DETAILS,
    "run_entries": RUN_ENTRIES,
    "pushup_entries": PUSHUP_ENTRIES,
}
