"""Streaming imports over landed files: stop and restart converge to the batch import."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from paceline.sources.tables import read_table
from paceline.streaming import pushups


def _land(df, folder, column, parts):
    """Write ``df`` as ``parts`` landed files in ``column`` order (one folder per landing)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"landing-{p:03d}"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory, small_dir):
    root = str(tmp_path_factory.mktemp("landed"))
    feed_rows = read_table(spark, small_dir, "feed_activities")
    details = read_table(spark, small_dir, "feed_details")
    entries = read_table(spark, small_dir, "pushup_entries")
    _land(feed_rows, os.path.join(root, "staging", "feed"), "landed_at", 4)
    _land(details, os.path.join(root, "staging", "details"), "landed_at", 4)
    _land(entries, os.path.join(root, "staging", "entries"), "received_at", 3)
    return root


def _copy_landing(spark, src, dst, name):
    spark.read.parquet(os.path.join(src, name)).write.parquet(os.path.join(dst, name))


def test_stream_pushup_totals_restart(spark, landed, small_dir, scratch):
    from paceline.operators.entries import accepted, ingest_pushup_entries

    src = os.path.join(landed, "staging", "entries")
    entries_dir = os.path.join(scratch, "entries")
    out = os.path.join(scratch, "totals")
    _copy_landing(spark, src, entries_dir, "landing-001")
    pushups.run_stream_pushup_totals(spark, entries_dir, out)
    for p in (2, 3):
        _copy_landing(spark, src, entries_dir, f"landing-{p:03d}")
    # a file landed twice: its entries are exact re-deliveries and must count once
    _copy_landing(spark, src, os.path.join(entries_dir, "again"), "landing-002")
    pushups.run_stream_pushup_totals(spark, entries_dir, out)
    expected = (
        accepted(ingest_pushup_entries(read_table(spark, small_dir, "pushup_entries").dropDuplicates(["entry_id"])))
        .groupBy("athlete_id", "activity_date")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("reps").cast("bigint").alias("reps"))
    )
    assert _sorted(pushups.pushup_totals(spark, out)) == _sorted(expected)
