"""Keeping the stored tables: feed import, split upserts, create-only inserts, integrity and
quality checks with quarantine, and table creation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline import schemas
from paceline.operators.feed import (
    accepted_runs,
    latest_detail_splits,
    latest_per_activity,
    normalize_feed,
)
from paceline.operators.upsert import insert_runs, key_rows, orphan_splits, upsert_runs, upsert_splits
from paceline.operators.validate import validate_pushups, validate_runs, validate_splits
from paceline.plans.feed_quality import import_summary
from paceline.sources.landing import read_json_feed
from paceline.sources.store import output_dir, table_folder, write_checked, write_table
from paceline.sources.tables import (
    distinct_by,
    read_feed,
    read_feed_details,
    read_pushups,
    read_runs,
    read_splits,
    table_path,
    with_derived_pace,
)


def batch_splits(latest: DataFrame, details: DataFrame) -> DataFrame:
    """Split rows of the latest detail document of each activity in ``latest``."""
    lists = latest_detail_splits(details).join(key_rows(latest, "activity_id"), "activity_id", "left_semi")
    return lists.select("activity_id", F.inline("splits")).select(*schemas.SPLIT_COLUMNS)


def feed_import_tables(
    feed: DataFrame, details: DataFrame, runs: DataFrame, splits: DataFrame
) -> dict[str, DataFrame]:
    """The new tables of a batch feed import, not yet written.

    ``runs``: stored runs with each activity's latest accepted record wholly
    replacing the stored one, pace recomputed on every row. ``splits``: stored
    splits upserted with the latest detail document's rows, never deleted.
    ``quarantine``: rejected records with their reason. ``summary``: imported
    and failed counts per athlete.
    """
    normalized = normalize_feed(feed)
    latest = latest_per_activity(accepted_runs(normalized))
    return {
        "runs": upsert_runs(runs, latest),
        "splits": upsert_splits(splits, batch_splits(latest, details)),
        "quarantine": normalized.where(F.col("reject_reason").isNotNull()),
        "summary": import_summary(normalized),
    }


def feed_import(feed: DataFrame, details: DataFrame, runs: DataFrame, splits: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Run the batch import and write every output table under ``out_dir``; returns them read back.

    The normalized feed and the incoming rows of both upserts are written once and
    every output is derived from the written copies: an upsert uses its incoming
    rows twice, so the parsing and ranking behind them would run twice as well.
    """
    normalized = write_table(normalize_feed(feed), table_folder(out_dir, "normalized"))
    latest = write_table(latest_per_activity(accepted_runs(normalized)), table_folder(out_dir, "incoming_runs"))
    incoming = write_table(batch_splits(latest, details), table_folder(out_dir, "incoming_splits"))
    tables = {
        "quarantine": normalized.where(F.col("reject_reason").isNotNull()),
        "summary": import_summary(normalized),
        "runs": upsert_runs(runs, latest),
        "splits": upsert_splits(splits, incoming),
    }
    written_schemas = {"runs": schemas.RUNS, "splits": schemas.SPLITS}
    return {name: write_table(df, table_folder(out_dir, name), written_schemas.get(name)) for name, df in tables.items()}


def json_feed_import(
    spark: SparkSession, feed_path: str, details_path: str, runs: DataFrame, splits: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """The batch import from JSON landing files instead of landed tables.

    Writes the tables of `feed_import` and ``unreadable``: each piece of input that is not
    valid JSON, as it landed, with the kind of records it should have held.
    """
    landed = {}
    for kind, path, schema in (("summary", feed_path, schemas.FEED_ACTIVITIES), ("detail", details_path, schemas.FEED_DETAILS)):
        landed[kind] = write_table(read_json_feed(spark, path, schema), table_folder(out_dir, f"landed_{kind}"))
    broken = [rows.where("unreadable is not null").select(F.lit(kind).alias("kind"), F.col("unreadable").alias("document")) for kind, rows in landed.items()]
    unreadable = write_table(broken[0].unionByName(broken[1]), table_folder(out_dir, "unreadable"))
    feed, details = (distinct_by(rows.where("unreadable is null").drop("unreadable"), "ingest_seq") for rows in landed.values())
    return feed_import(feed, details, runs, splits, out_dir) | {"unreadable": unreadable}


def landed_splits(feed: DataFrame, details: DataFrame) -> DataFrame:
    """The latest detail splits of every activity with an accepted record."""
    return batch_splits(accepted_runs(normalize_feed(feed)), details)


def insert_feed_runs(feed: DataFrame, runs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """A create-only insert of the accepted feed records, written under ``out_dir``.

    ``judged``: every record with its status; ``runs``: the stored runs and the inserted
    ones; ``quarantine``: the refused records.
    """
    judged = write_table(insert_runs(accepted_runs(normalize_feed(feed)), runs), table_folder(out_dir, "judged"))
    inserted = with_derived_pace(judged.where(F.col("status") == "inserted").select(*schemas.RUN_COLUMNS))
    return {
        "judged": judged,
        "runs": write_table(runs.select(*schemas.RUN_COLUMNS).unionByName(inserted), table_folder(out_dir, "runs"), schemas.RUNS),
        "quarantine": write_table(judged.where(F.col("status") == "duplicate_key"), table_folder(out_dir, "quarantine")),
    }


def insert_runs_with_splits(feed: DataFrame, details: DataFrame, runs: DataFrame, splits: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """A create-only insert in which new runs bring the splits of their latest detail document along.

    A split whose run and mile are stored already is refused, and the stored one stays.
    Adds to the tables of `insert_feed_runs` the new ``splits`` and ``refused_splits``.
    """
    tables = insert_feed_runs(feed, runs, out_dir)
    inserted = tables["judged"].where(F.col("status") == "inserted")
    stored = key_rows(splits, "activity_id", "mile_number").withColumn("_stored", F.lit(True))
    incoming = batch_splits(inserted, details).join(stored, ["activity_id", "mile_number"], "left")
    incoming = write_table(incoming, table_folder(out_dir, "incoming_splits"))
    new = splits.select(*schemas.SPLIT_COLUMNS).unionByName(incoming.where("_stored is null").select(*schemas.SPLIT_COLUMNS))
    refused = incoming.where("_stored").select(*schemas.SPLIT_COLUMNS, F.lit("duplicate_key").alias("reject_reason"))
    return tables | {
        "splits": write_table(new, table_folder(out_dir, "splits"), schemas.SPLITS),
        "refused_splits": write_table(refused, table_folder(out_dir, "refused_splits")),
    }


def feed_import_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch import of all landed feed data into new runs and splits tables; returns the runs table."""
    out = output_dir(spark, "feed_import", out_dir)
    tables = feed_import(
        read_feed(spark, data_dir),
        read_feed_details(spark, data_dir),
        read_runs(spark, data_dir),
        read_splits(spark, data_dir),
        out,
    )
    return tables["runs"]


def upsert_splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The splits table after upserting the latest feed detail splits."""
    out = output_dir(spark, "upsert_splits", out_dir)
    incoming = landed_splits(read_feed(spark, data_dir), read_feed_details(spark, data_dir))
    incoming = write_table(incoming, table_folder(out, "incoming_splits"))
    return write_table(upsert_splits(read_splits(spark, data_dir), incoming), table_folder(out, "splits"), schemas.SPLITS)


def insert_runs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create-only insert of accepted feed runs; returns each record's status."""
    out = output_dir(spark, "insert_runs", out_dir)
    judged = insert_feed_runs(read_feed(spark, data_dir), read_runs(spark, data_dir), out)["judged"]
    return judged.select("ingest_seq", "activity_id", "athlete_id", "status")


def insert_runs_with_splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create-only insert of feed runs with their splits; returns the new splits table."""
    out = output_dir(spark, "insert_runs_with_splits", out_dir)
    tables = (read_feed(spark, data_dir), read_feed_details(spark, data_dir), read_runs(spark, data_dir), read_splits(spark, data_dir))
    return insert_runs_with_splits(*tables, out)["splits"]


def upsert_runs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The runs table after upserting the latest accepted feed record of each activity."""
    out = output_dir(spark, "upsert_runs", out_dir)
    incoming = latest_per_activity(accepted_runs(normalize_feed(read_feed(spark, data_dir))))
    incoming = write_table(incoming, table_folder(out, "incoming_runs"))
    return write_table(upsert_runs(read_runs(spark, data_dir), incoming), table_folder(out, "runs"), schemas.RUNS)


def orphan_splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splits without a stored run, quarantined; the rest written as the cleaned splits table."""
    out = output_dir(spark, "orphan_splits", out_dir)
    orphans, cleaned = orphan_splits(read_splits(spark, data_dir), read_runs(spark, data_dir))
    write_table(cleaned, table_folder(out, "splits"), schemas.SPLITS)
    return write_table(orphans, table_folder(out, "quarantine"), schemas.SPLITS)


def validate_runs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reject reason of every stored run; rejected runs quarantined."""
    return write_checked(validate_runs(read_runs(spark, data_dir)), output_dir(spark, "validate_runs", out_dir))


def validate_splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reject reason of every stored split; rejected splits quarantined."""
    return write_checked(validate_splits(read_splits(spark, data_dir)), output_dir(spark, "validate_splits", out_dir))


def validate_pushups_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reject reason of every stored pushup row; rejected rows quarantined."""
    return write_checked(validate_pushups(read_pushups(spark, data_dir)), output_dir(spark, "validate_pushups", out_dir))


# The three stored tables, in creation order, with their fixed schemas.
STORED_TABLES = {"runs": schemas.RUNS, "splits": schemas.SPLITS, "pushups": schemas.PUSHUPS}
# Drop order on reset: splits refer to runs, so they go first.
DROP_ORDER = ("splits", "runs", "pushups")


def reset_tables(spark: SparkSession, database: str, reset: bool = False) -> DataFrame:
    """Create the runs, splits and pushups tables in ``database`` when absent; on reset drop and recreate them empty.

    Returns one row per table: its name, its columns in order and its row count.
    """
    if reset:
        for name in DROP_ORDER:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, schema in STORED_TABLES.items():
        qualified = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.createDataFrame([], schema).write.format("parquet").saveAsTable(qualified)
    reports = [
        spark.table(f"`{database}`.`{name}`")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(spark.table(f"`{database}`.`{name}`").columns)).alias("column_list"),
            "row_count",
        )
        for name in STORED_TABLES
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def attach_tables(spark: SparkSession, database: str, data_dir: str, location: str) -> None:
    """Create ``database`` at ``location`` and register the stored Parquet tables of ``data_dir`` in it.

    The registered tables are external: dropping one removes the catalog
    entry, never the files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, schema in STORED_TABLES.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(
                f"{database}.{name}", path=table_path(data_dir, name), source="parquet", schema=schema
            )


def reset_tables_job(spark: SparkSession, data_dir: str, reset: bool = False, out_dir: str | None = None) -> DataFrame:
    """Create-or-reset the stored tables of ``data_dir`` in a catalog database of this run."""
    out = output_dir(spark, "reset_tables", out_dir)
    database = f"paceline_{uuid.uuid4().hex[:12]}"
    attach_tables(spark, database, data_dir, table_folder(out, "warehouse"))
    return reset_tables(spark, database, reset)


# Reference SQL (DuckDB): split rows without a stored run.
ORPHAN_SPLITS_SQL = """
SELECT s.* FROM splits s ANTI JOIN runs r USING (activity_id)
"""
