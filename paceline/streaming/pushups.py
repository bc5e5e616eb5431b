"""Streaming daily pushup totals from typed pushup entries.

Entries are parsed per row (no state), exact re-deliveries are dropped with
Spark's streaming deduplication on ``entry_id`` (its state store keeps the seen
ids, so the job survives restarts), and each batch's accepted entries are added
to the previous totals. Entries dated at any time in the past are applied:
there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline import schemas
from paceline.operators.entries import ingest_pushup_entries
from paceline.session import path_join
from paceline.sources.store import output_dir, write_table
from paceline.sources.tables import table_path
from paceline.streaming.batches import BatchLog
from paceline.streaming.feed import stream_source

TOTALS_SCHEMA = "athlete_id bigint, activity_date date, entries bigint, reps bigint"


class PushupTotalsSink:
    """``foreachBatch`` sink: quarantine rejects, add accepted entries to the totals."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.log = BatchLog(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        previous = self.log.previous(batch_id)
        folder = self.log.new_folder(batch_id)
        write_table(batch.where(F.col("reject_reason").isNotNull()), path_join(folder, "quarantine"))
        added = (
            batch.where(F.col("reject_reason").isNull())
            .groupBy("athlete_id", "activity_date")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("reps").cast("bigint").alias("reps"))
        )
        if previous is None:
            before = self.spark.createDataFrame([], TOTALS_SCHEMA)
        else:
            before = self.spark.read.schema(TOTALS_SCHEMA).parquet(path_join(previous.folder, "totals"))
        totals = (
            before.unionByName(added)
            .groupBy("athlete_id", "activity_date")
            .agg(F.sum("entries").cast("bigint").alias("entries"), F.sum("reps").cast("bigint").alias("reps"))
        )
        write_table(totals, path_join(folder, "totals"))
        self.log.commit(batch_id, folder)


def run_stream_pushup_totals(spark: SparkSession, entries_path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every landed entry file not yet applied, then stop (resumes from ``root``'s checkpoint)."""
    reader = spark.readStream.schema(schemas.PUSHUP_ENTRIES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parsed = ingest_pushup_entries(reader.parquet(entries_path).dropDuplicates(["entry_id"]))
    query = (
        parsed.writeStream.foreachBatch(PushupTotalsSink(spark, root))
        .option("checkpointLocation", path_join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def pushup_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed totals (empty before the first batch)."""
    done = BatchLog(spark, root).latest()
    if done is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(path_join(done.folder, "totals"))


def stream_pushup_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously maintained daily pushup totals from the entry stream; returns the final totals."""
    root = output_dir(spark, "stream_pushup_totals", out_dir)
    run_stream_pushup_totals(spark, stream_source(table_path(data_dir, "pushup_entries")), root)
    return pushup_totals(spark, root)
