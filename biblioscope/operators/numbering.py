"""Gap-free row numbers in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order columns and sorted within
each partition; each row takes its partition id and its position within the
partition, and the result is written once so recomputation cannot move rows
between partitions.  Per-partition counts (one row per partition, a size
bound known in advance) are turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.sources.tables import materialize


def number_rows(df: DataFrame, order: list[str], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered, "numbering")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_off"))
