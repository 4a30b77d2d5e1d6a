"""Joins on nullable keys that spread null-key rows over all tasks.

A null key never matches, but hash partitioning would send every null-key row to
the same task.  Items without a DOI or publications without an affiliation can be
a large share of a table, so each of them gets a number of its own beside the
key, and each input is still read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SPREAD = "_spread"


def _spread(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(SPREAD, F.when(F.col(col).isNull(), F.monotonically_increasing_id()).otherwise(F.lit(-1)))


def anti_join(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is null or absent from ``keys[col]``."""
    return _spread(df, col).join(keys.withColumn(SPREAD, F.lit(-1).cast("long")), [col, SPREAD], "left_anti").select(df.columns)


def left_lookup(df: DataFrame, lookup: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Left join on ``left_col == right_col``; null-key rows get null lookup columns."""
    known = lookup.withColumn("_lookup_spread", F.lit(-1).cast("long"))
    same = (F.col(left_col) == F.col(right_col)) & (F.col(SPREAD) == F.col("_lookup_spread"))
    return _spread(df, left_col).join(known, same, "left").drop(SPREAD, "_lookup_spread")
