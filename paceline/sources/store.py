"""Writing tables and quarantines to a folder and reading them back with their schema.

Every write goes to a folder the job run owns (a fresh path under the shared
work folder unless the caller names one). Nothing is ever written over a table
being read, and nothing outside the run's own folder is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paceline.session import new_output_dir, path_join


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir if out_dir is not None else new_output_dir(spark, job)


def write_table(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must not exist) and return the table read back.

    Reading back cuts the lineage, so later steps start from the written files.
    """
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_folder(root: str, name: str) -> str:
    return path_join(root, name)


def write_checked(df: DataFrame, out: str) -> DataFrame:
    """Write rejected rows to quarantine and return every row with its reason."""
    written = write_table(df, table_folder(out, "checked"))
    write_table(written.where("reject_reason is not null"), table_folder(out, "quarantine"))
    return written
