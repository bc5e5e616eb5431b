"""Compute expensive columns once per row.

Catalyst substitutes a projected expression into every filter or projection
that refers to it. For parsers built from regular expressions that copies the
parse into each reference, which multiplies work and can push generated code
past the JVM's method size limit. Columns produced by a generator are not
substituted, so staging a parse through a one-element ``inline`` evaluates it
exactly once while keeping the plan inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
