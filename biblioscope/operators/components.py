"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioscope.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Each pass hangs every node's neighbours under the smallest one it knows of,
    until only stars are left: a number of passes that grows with the logarithm
    of the number of nodes.  Edges with a null end are left out.
    """
    current = materialize(_ordered(edges.select("a", "b")), "components")
    seen = None
    while (now := current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()) != seen:
        seen = now
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
        larger = materialize(_ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))), "components")
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("least")), "components")
        moved = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = materialize(_ordered(moved.unionByName(least.select("a", F.col("least").alias("b")))), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real")).filter("real").drop("real").distinct()
