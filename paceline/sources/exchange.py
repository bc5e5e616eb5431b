"""JSON and CSV exchange of the stored tables.

Run documents follow the service's response format: ISO date-times,
zero-padded ``HH:MM:SS`` durations and paces, explicit nulls and the run's
splits nested in mile order (``[]`` when it has none). They are written as JSON
lines with their kind, athlete and id alongside, and read back with a fixed
schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline import schemas
from paceline.functions.dates import local_timestamp
from paceline.operators.validate import run_reject_reason, split_reject_reason, valid_runs
from paceline.sources.store import table_folder, write_table
from paceline.sources.tables import with_derived_pace

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def _clock(seconds: Column) -> Column:
    """Zero-padded ``HH:MM:SS`` of a non-negative second count, else null."""
    return F.when(
        seconds >= 0,
        F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60),
    )


# The documents' clock format: zero-padded hours, minutes and seconds.
DOC_CLOCK_PATTERN = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"


def doc_clock_seconds(text: Column) -> Column:
    """Seconds of a document's ``HH:MM:SS`` text (hours 0-23), else null."""
    hours = F.substring(text, 1, 2).cast("int")
    seconds = hours * 3600 + F.substring(text, 4, 2).cast("int") * 60 + F.substring(text, 7, 2).cast("int")
    return F.when(text.rlike(DOC_CLOCK_PATTERN) & (hours <= 23), seconds)


def run_documents(runs: DataFrame, splits: DataFrame) -> DataFrame:
    """Valid runs as documents (structs) with nested splits: kind, athlete_id, activity_id, doc."""
    from paceline.plans.history import runs_with_splits

    nested = runs_with_splits(with_derived_pace(valid_runs(runs)), splits)
    split_doc = F.transform(
        "splits",
        lambda s: F.struct(
            s["mile_number"].alias("mile_number"),
            _clock(s["duration_s"]).alias("duration"),
            _clock(s["pace_s"]).alias("pace"),
            s["heart_rate_avg"].alias("heart_rate_avg"),
            s["cadence_avg"].alias("cadence_avg"),
        ),
    )
    doc = F.struct(
        F.col("activity_id"),
        F.date_format("ts", ISO_SECONDS).alias("date"),
        _clock(F.col("duration_s")).alias("duration"),
        F.col("distance_miles"),
        _clock(F.col("pace_s")).alias("pace_per_mile"),
        *[F.col(c) for c in schemas.RUN_DETAIL_COLUMNS],
        split_doc.alias("splits"),
    )
    return nested.select(F.lit("run").alias("kind"), "athlete_id", "activity_id", doc.alias("doc"))


def pushup_documents(pushups: DataFrame) -> DataFrame:
    """Stored pushup rows (repeats kept) as documents with date and count."""
    doc = F.struct(F.date_format("ts", ISO_SECONDS).alias("date"), F.col("reps").alias("count"))
    return pushups.select(
        F.lit("pushup").alias("kind"), "athlete_id", F.lit(None).cast("bigint").alias("activity_id"), doc.alias("doc")
    )


def export_json(runs: DataFrame, splits: DataFrame, pushups: DataFrame, path: str) -> DataFrame:
    """Write run and pushup documents as JSON lines to ``path``; returns (kind, athlete_id, activity_id, doc text).

    Null fields are written explicitly. The result is read back from the
    written folder, ``doc`` as the document's JSON text.
    """
    def lines(docs: DataFrame) -> DataFrame:
        return docs.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))

    docs = lines(run_documents(runs, splits)).unionByName(lines(pushup_documents(pushups)))
    docs.write.mode("errorifexists").text(path)
    envelope = T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("athlete_id", T.LongType()),
            T.StructField("activity_id", T.LongType()),
            T.StructField("doc", T.StringType()),
        ]
    )
    return docs.sparkSession.read.schema(envelope).json(path)


DOC_SPLIT = T.StructType(
    [
        T.StructField("mile_number", T.IntegerType()),
        T.StructField("duration", T.StringType()),
        T.StructField("pace", T.StringType()),
        T.StructField("heart_rate_avg", T.IntegerType()),
        T.StructField("cadence_avg", T.IntegerType()),
    ]
)

RUN_DOC = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("pace_per_mile", T.StringType()),
    ]
    + [f for f in schemas.RUNS.fields if f.name in schemas.RUN_DETAIL_COLUMNS]
    + [T.StructField("splits", T.ArrayType(DOC_SPLIT))]
)

RUN_DOCUMENTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("activity_id", T.LongType()),
        T.StructField("doc", RUN_DOC),
        T.StructField("unreadable", T.StringType()),
    ]
)


def read_run_documents(spark: SparkSession, path: str) -> DataFrame:
    """Run documents from a folder of exported JSON lines, with the fixed document schema.

    ``document`` is the line as it stands. ``unreadable`` repeats it where it is no JSON or
    a field does not have its type; such lines stay, unless they are another kind's.
    """
    parsed = F.from_json("value", RUN_DOCUMENTS, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"})
    docs = spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("document"), parsed.alias("line"))
    return docs.select("line.*", "document").where(F.coalesce(F.col("kind") != "pushup", F.lit(True)))


def import_run_documents(docs: DataFrame) -> dict[str, DataFrame]:
    """Typed runs and splits from run documents, validating as it goes.

    ``runs``: accepted documents as run rows, pace recomputed. ``splits``: the
    splits of accepted documents whose splits all pass the split rules.
    ``quarantine``: documents failing the run rules, and the split lists of
    documents with any failing split, with a reason and the whole document. A
    document that cannot be read is one of these (``unreadable``), as is one of an
    unknown kind (``unknown_kind``).
    """
    d = F.col("doc")
    parsed_splits = F.transform(
        d["splits"],
        lambda s: F.struct(
            s["mile_number"].alias("mile_number"),
            doc_clock_seconds(s["duration"]).alias("duration_s"),
            doc_clock_seconds(s["pace"]).alias("pace_s"),
            s["heart_rate_avg"].alias("heart_rate_avg"),
            s["cadence_avg"].alias("cadence_avg"),
        ),
    )
    typed = docs.select(
        F.coalesce(d["activity_id"], F.col("activity_id")).alias("activity_id"),
        "athlete_id",
        local_timestamp(d["date"]).alias("ts"),
        doc_clock_seconds(d["duration"]).alias("duration_s"),
        d["distance_miles"].alias("distance_miles"),
        *[d[c].alias(c) for c in schemas.RUN_DETAIL_COLUMNS],
        F.coalesce(parsed_splits, F.array().cast(T.ArrayType(schemas.NESTED_SPLIT))).alias("splits"),
        "kind",
        "unreadable",
        "document",
    )
    reason = (
        F.when(F.col("unreadable").isNotNull(), F.lit("unreadable"))
        .when(F.coalesce(F.col("kind") != "run", F.lit(True)), F.lit("unknown_kind"))
        .when(F.col("ts").isNull(), F.lit("missing_field"))
        .otherwise(run_reject_reason())
    )
    judged = typed.withColumn("reject_reason", reason).drop("kind", "unreadable")
    good = judged.where(F.col("reject_reason").isNull())
    runs = with_derived_pace(good.drop("document").withColumn("activity_date", F.to_date("ts")).withColumn("pace_s", F.lit(None).cast("int")))
    splits_ok = F.forall(
        "splits", lambda s: split_reject_reason(s["mile_number"], s["duration_s"], s["pace_s"]).isNull()
    )
    split_rows = good.where(splits_ok).select("activity_id", F.inline("splits")).select(*schemas.SPLIT_COLUMNS)
    quarantine = judged.where(F.col("reject_reason").isNotNull()).select("activity_id", "athlete_id", "reject_reason", "document").unionByName(
        good.where(~splits_ok).select("activity_id", "athlete_id", F.lit("bad_split").alias("reject_reason"), "document")
    )
    return {"runs": runs, "splits": split_rows, "quarantine": quarantine}


def import_json(spark: SparkSession, docs_path: str, out_dir: str) -> DataFrame:
    """Load exported run documents into new runs and splits tables under ``out_dir``; returns the runs."""
    tables = import_run_documents(read_run_documents(spark, docs_path))
    write_table(tables["splits"], table_folder(out_dir, "splits"), schemas.SPLITS)
    write_table(tables["quarantine"], table_folder(out_dir, "quarantine"))
    return write_table(tables["runs"], table_folder(out_dir, "runs"), schemas.RUNS)


PUSHUP_DOCUMENTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("doc", T.StructType([T.StructField("date", T.StringType()), T.StructField("count", T.IntegerType())])),
        T.StructField("unreadable", T.StringType()),
    ]
)

DOCUMENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def import_pushup_documents(texts: DataFrame) -> dict[str, DataFrame]:
    """Typed pushup rows from exported documents, one JSON text per row in ``value``.

    ``pushups``: a row for each accepted document, repeated ones included. ``quarantine``:
    all others whole, with the first reason of unreadable (no JSON, or a field of another
    type), missing_field, bad_date and bad_count. Run documents are passed over.
    """
    parsed = F.from_json("value", PUSHUP_DOCUMENTS, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"})
    docs = texts.where(F.trim("value") != "").select(F.col("value").alias("document"), parsed.alias("line")).select("document", "line.*")
    docs = docs.where("kind is null or kind != 'run'")
    date, count = F.col("doc.date"), F.col("doc.count")
    typed = docs.select("athlete_id", F.when(date.rlike(DOCUMENT_TIME), local_timestamp(date)).alias("ts"), count.alias("reps"), date.alias("date"), "unreadable", "document")
    reason = (
        F.when(F.col("unreadable").isNotNull(), F.lit("unreadable"))
        .when(F.col("date").isNull() | F.col("reps").isNull(), F.lit("missing_field"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(F.col("reps") <= 0, F.lit("bad_count"))
    )
    judged = typed.withColumn("reject_reason", reason)
    accepted = judged.where("reject_reason is null").withColumn("activity_date", F.to_date("ts")).select(*schemas.PUSHUP_COLUMNS)
    return {"pushups": accepted, "quarantine": judged.where("reject_reason is not null").select("athlete_id", "reject_reason", "document")}


def import_pushup_json(spark: SparkSession, docs_path: str, out_dir: str) -> DataFrame:
    """Load exported pushup documents into a new pushups table under ``out_dir`` and return it."""
    tables = import_pushup_documents(spark.read.text(docs_path))
    write_table(tables["quarantine"], table_folder(out_dir, "quarantine"))
    return write_table(tables["pushups"], table_folder(out_dir, "pushups"), schemas.PUSHUPS)


def _plain_decimal(x: Column) -> Column:
    """A double as plain decimal text (no exponent) that reads back to the same double.

    The digits are those of the double's own text, with the point moved by its exponent.
    """
    text = x.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    digits, power = F.concat(part(2), part(3)), part(4).try_cast("int")
    large = F.concat(F.rpad(digits, power + 1, "0"), F.lit("."), F.rpad(F.substring(digits, power + 2, F.length(digits)), F.greatest(F.length(digits) - power - 1, F.lit(1)), "0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power >= 0, large).otherwise(small)))


def _csv_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        return _plain_decimal(c)
    if isinstance(field.dataType, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# On reading, an unquoted empty field stands for null and a quoted one for an
# empty text; the parser reports the former as ``nullValue``, so it is set to a
# text no field can hold.
CSV_READ_NULL = "\u0000"


def export_csv(runs: DataFrame, path: str) -> DataFrame:
    """Write valid runs (pace recomputed) as a CSV folder with a header line; returns them read back.

    Numbers are plain decimals, times ``YYYY-MM-DD HH:MM:SS``, nulls empty
    fields, and fields with commas, quotes or line breaks quoted with inner
    quotes doubled.
    """
    rows = with_derived_pace(valid_runs(runs))
    texts = rows.select(*[_csv_text(f).alias(f.name) for f in schemas.RUNS.fields])
    texts.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return (
        rows.sparkSession.read.schema(schemas.RUNS)
        .options(**CSV_OPTIONS)
        .option("emptyValue", "")
        .option("nullValue", CSV_READ_NULL)
        .option("multiLine", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
