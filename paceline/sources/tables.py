"""Fixed-schema readers for the stored tables, the landed feed and manual entries.

A table named ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a
folder of Parquet files). Readers apply the schemas in ``paceline.schemas`` and
select columns by name, so Parquet column pruning and filter pushdown still
apply to everything built on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline import schemas
from paceline.functions.pace import derive_pace
from paceline.session import path_join


def table_path(data_dir: str, name: str) -> str:
    return path_join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored or landed table with its fixed schema (no inference)."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "splits")


def read_pushups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pushups")


def read_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athletes")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows repeated under ``key``; the table promises such rows are exact copies.

    ``dropDuplicates`` plans a partial aggregation, so copies are merged on the
    map side before the shuffle.
    """
    return df.dropDuplicates([key])


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed summaries, one row per ``ingest_seq`` (exact re-deliveries collapsed)."""
    return distinct_by(read_table(spark, data_dir, "feed_activities"), "ingest_seq")


def read_feed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed detail documents, one row per ``ingest_seq``, split lists untouched."""
    return distinct_by(read_table(spark, data_dir, "feed_details"), "ingest_seq")


def read_run_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run entries, one row per ``entry_id`` (re-deliveries collapsed)."""
    return distinct_by(read_table(spark, data_dir, "run_entries"), "entry_id")


def read_pushup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pushup entries, one row per ``entry_id`` (re-deliveries collapsed)."""
    return distinct_by(read_table(spark, data_dir, "pushup_entries"), "entry_id")


def with_derived_pace(runs: DataFrame) -> DataFrame:
    """Runs with ``pace_s`` recomputed from duration and distance; stored pace is ignored."""
    return runs.withColumn("pace_s", derive_pace("duration_s", "distance_miles")).select(*schemas.RUN_COLUMNS)


def scan_runs(runs: DataFrame) -> DataFrame:
    """Stored runs as typed rows, pace recomputed."""
    return with_derived_pace(runs)


def scan_pushups(pushups: DataFrame) -> DataFrame:
    """The stored pushup log as is, repeated rows kept."""
    return pushups.select(*schemas.PUSHUP_COLUMNS)


def scan_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored runs with the fixed schema, each run's pace recomputed."""
    return scan_runs(read_runs(spark, data_dir))


def scan_pushups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pushup log with its fixed schema."""
    return scan_pushups(read_pushups(spark, data_dir))


def read_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed summaries, all fields as landed text."""
    feed = read_feed(spark, data_dir)
    return feed.select("ingest_seq", "landed_at", "athlete_id", *schemas.FEED_FIELDS)


def read_feed_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed detail documents with their nested split lists."""
    details = read_feed_details(spark, data_dir)
    return details.select("ingest_seq", "landed_at", "athlete_id", "activityId", "splits")
