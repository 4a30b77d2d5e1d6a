"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket, on average, in the largest possible group.
BUCKET_ROWS = 5_000


def add_running_total(rows: DataFrame, group: str, value: str, order: list[str], out: str) -> DataFrame:
    """`rows` with `out`, the sum of `value` over the rows before each one in its group.

    The order is that of a hash of the columns `order`, so it looks random but
    is the same in every run.  A group is split into buckets of the hash, whose
    totals are summed first, so no task holds a whole group.  `rows` must be a
    stored table, `group` free of nulls.
    """
    buckets = max(1, rows.count() // BUCKET_ROWS)
    dealt = rows.withColumn("_hash", F.xxhash64(F.lit(out), *order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
    starts = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(starts, [group, "_bucket"])
            .withColumn(out, F.col("_start") + F.col("_within")).drop("_hash", "_bucket", "_start", "_within"))
