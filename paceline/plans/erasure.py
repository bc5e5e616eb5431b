"""Erasing everything that is held about athletes who ask for it.

All eight tables are written anew without the erased rows; the given ones are not touched,
so a job that stops half-way has changed nothing. The caller then puts the new tables in
place of the old and deletes those, landing files included.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.numbers import integer_text_value
from paceline.schemas import TABLE_SCHEMAS
from paceline.sources.store import output_dir, table_folder, write_table
from paceline.sources.tables import read_table


def without_athletes(tables: dict[str, DataFrame], athlete_ids: Iterable[int]) -> dict[str, DataFrame]:
    """The tables without the rows of the given athletes; all other rows stay as they are.

    Splits name no athlete. One goes with its stored run, or, if its run is not stored, with
    an erased feed record or detail document of its activity. Rows without an athlete stay.
    """
    erased = F.coalesce(F.col("athlete_id").isin(sorted({int(i) for i in athlete_ids})), F.lit(False))
    kept = {name: rows.where(~erased) for name, rows in tables.items() if name != "splits"}
    landed = [tables[name].where(erased).select(integer_text_value("activityId").alias("activity_id")) for name in ("feed_activities", "feed_details")]
    not_stored = landed[0].union(landed[1]).join(tables["runs"].select("activity_id"), "activity_id", "left_anti")
    activities = tables["runs"].where(erased).select("activity_id").union(not_stored)
    return kept | {"splits": tables["splits"].join(activities, "activity_id", "left_anti").select(tables["splits"].columns)}


def erase_athletes(tables: dict[str, DataFrame], athlete_ids: Iterable[int], out: str) -> DataFrame:
    """Write all tables without the given athletes under ``out`` and report removed and kept rows of each.

    Erasing again from the new tables removes nothing. Unknown and repeated ids do no harm.
    """
    counts = []
    for name, rows in without_athletes(tables, athlete_ids).items():
        written = write_table(rows, table_folder(out, f"{name}.parquet"), rows.schema)
        for part, sign in ((tables[name], 1), (written, 0)):
            total = F.count("*")
            counts.append(part.agg((total * sign).alias("before"), (total * (1 - sign)).alias("kept_rows")).withColumn("table_name", F.lit(name)))
    report = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.sum("before").alias("before"), F.sum("kept_rows").alias("kept_rows"))
    report = report.select("table_name", (F.col("before") - F.col("kept_rows")).alias("removed_rows"), "kept_rows")
    return write_table(report.coalesce(1), table_folder(out, "report"))


def erase_athletes_job(spark: SparkSession, data_dir: str, athlete_ids: Iterable[int] = (4000003, 4000017), out_dir: str | None = None) -> DataFrame:
    """Erase athletes from the stored log, the feed and the typed entries; returns the report by table."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLE_SCHEMAS}
    return erase_athletes(tables, athlete_ids, output_dir(spark, "erase_athletes", out_dir))
