"""Bulk export of the stored tables as JSON documents or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.sources.exchange import export_csv, export_json
from paceline.sources.store import output_dir, table_folder
from paceline.sources.tables import read_pushups, read_runs, read_splits


def export_json_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs with nested splits and pushups written as JSON documents."""
    out = output_dir(spark, "export_json", out_dir)
    return export_json(
        read_runs(spark, data_dir), read_splits(spark, data_dir), read_pushups(spark, data_dir), table_folder(out, "docs")
    )


def export_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid runs written as a CSV folder with a header line."""
    out = output_dir(spark, "export_csv", out_dir)
    return export_csv(read_runs(spark, data_dir), table_folder(out, "runs_csv"))
