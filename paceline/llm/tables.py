"""Reading corpus tables, and the columns that operators take from them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.session import new_output_dir, path_join
from paceline.sources.store import write_table

#: Stands for a missing id: such a row counts as the last of all.
LAST_ID = (1 << 63) - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_key(id_col: str) -> Column:
    """The id as a key that is never null."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))


def own_id(key: str) -> Column:
    """The id that `id_key` came from."""
    return F.when(F.col(key) != LAST_ID, F.col(key))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps start from these files, so a lost executor costs only its own tasks.
    """
    return write_table(df, new_output_dir(df.sparkSession, name))
