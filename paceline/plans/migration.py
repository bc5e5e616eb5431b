"""A store with one folder per day, so that date windows read only the days they ask for.

The stored log is copied, counted and compared before the new store counts as one: its
manifest is written last, and `read_day_table` opens no store without it. Every migration
writes a store of its own, so running it again never doubles a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.validate import pushup_reject_reason, run_reject_reason, split_reject_reason
from paceline.plans.store import STORED_TABLES
from paceline.session import path_join
from paceline.sources.store import output_dir, table_folder, write_table
from paceline.sources.tables import read_pushups, read_runs, read_splits

DAY_FOLDERS = ["year", "month", "day"]

MANIFEST = "table_name string, activity_date date, source_rows bigint, migrated_rows bigint, quarantined_rows bigint"


def judged_tables(runs: DataFrame, splits: DataFrame, pushups: DataFrame) -> dict[str, DataFrame]:
    """The stored rows with ``_date``, the day they belong to, and ``_reason``, why they are not migrated.

    A split belongs to its run's day; without a stored run it has none.
    """
    judged = runs.withColumn("_date", F.col("activity_date")).withColumn("_reason", run_reject_reason())
    parents = judged.select("activity_id", "_date", F.when(F.col("_reason").isNull(), True).alias("_migrated"))
    reason = F.coalesce(split_reject_reason(), F.when(F.col("_migrated").isNull(), F.lit("run_not_migrated")))
    return {
        "runs": judged,
        "splits": splits.join(parents, "activity_id", "left").withColumn("_reason", reason).drop("_migrated"),
        "pushups": pushups.withColumn("_date", F.col("activity_date")).withColumn("_reason", pushup_reject_reason()),
    }


def _day_of_folder() -> Column:
    return F.make_date(*[F.col(c).cast("int") for c in DAY_FOLDERS])


def _open(spark: SparkSession, store: str, name: str) -> DataFrame:
    folders = ", ".join(f"{c} string" for c in DAY_FOLDERS)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_TABLES[name].fields)
    return spark.read.schema(f"{columns}, {folders}").parquet(table_folder(store, name))


def read_day_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of a migrated store with its day folders as columns, which date windows use to skip days."""
    spark.read.schema(MANIFEST).parquet(table_folder(store, "manifest"))  # fails if the store is not complete
    return _open(spark, store, name)


def migrate_store(runs: DataFrame, splits: DataFrame, pushups: DataFrame, store: str) -> DataFrame:
    """Copy the stored log into day folders under ``store`` and return the manifest by table and day.

    Rows that break a rule go to ``quarantine`` with the reason. The new store and the
    quarantine are read back and compared with the source by count and checksum, day by
    day. If they differ, this raises and leaves no manifest, so nothing reads the store.
    """
    spark, counted = runs.sparkSession, []
    for name, rows in judged_tables(runs, splits, pushups).items():
        columns = STORED_TABLES[name].names
        rows = rows.select(*columns, "_date", "_reason")
        folders = [F.date_format("_date", part).alias(c) for c, part in zip(DAY_FOLDERS, ("yyyy", "MM", "dd"))]
        kept = rows.where("_reason is null").select(*columns, *folders)
        kept.repartition(*DAY_FOLDERS).write.mode("errorifexists").partitionBy(*DAY_FOLDERS).parquet(table_folder(store, name))
        refused = write_table(rows.where("_reason is not null"), path_join(store, "quarantine", name))
        for state, part, day in (("source", rows, F.col("_date")), ("migrated", _open(spark, store, name), _day_of_folder()), ("quarantined", refused, F.col("_date"))):
            check = F.xxhash64(*columns).cast("decimal(38,0)")
            counted.append(part.select(F.lit(name).alias("table_name"), day.alias("activity_date"), F.lit(state).alias("state"), check.alias("check")))
    every = counted[0]
    for part in counted[1:]:
        every = every.unionByName(part)
    states = [F.count_if(F.col("state") == state).alias(f"{state}_rows") for state in ("source", "migrated", "quarantined")]
    left_over = F.sum(F.when(F.col("state") == "source", F.col("check")).otherwise(-F.col("check"))).alias("left_over")
    manifest = write_table(every.groupBy("table_name", "activity_date").agg(*states, left_over), table_folder(store, "comparison"))
    wrong = manifest.where("left_over != 0 or source_rows != migrated_rows + quarantined_rows").first()
    if wrong:
        raise RuntimeError(f"the new store differs from the source, first in {wrong['table_name']} on {wrong['activity_date']}; it is not published")
    described = [(name, schema.json()) for name, schema in STORED_TABLES.items()]
    spark.createDataFrame(described, "table_name string, columns string").coalesce(1).write.json(table_folder(store, "schema"))
    return write_table(manifest.drop("left_over"), table_folder(store, "manifest"))


def store_migration_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored log copied into a store with one folder per day; returns its manifest."""
    store = output_dir(spark, "store_migration", out_dir)
    return migrate_store(read_runs(spark, data_dir), read_splits(spark, data_dir), read_pushups(spark, data_dir), store)
