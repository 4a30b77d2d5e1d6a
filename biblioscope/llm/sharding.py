"""Shards of near equal size, by longest-processing-time scheduling.

Documents with equal texts stay together.  Groups are taken from the largest to
the smallest, and each goes to the shard that holds least so far, which a heap
yields.  Groups below a thousandth of a shard are first bundled by hash, so the
schedule has at most some thousand entries per shard, however many documents
there are; in a small table every group is scheduled on its own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioscope.llm.totals import add_running_total
from biblioscope.sources.tables import materialize

#: Bundles of small groups per shard; a group larger than their mean size is scheduled by itself.
GRAINS = 1000
#: Bytes that a document takes beside its text.
OVERHEAD = 8


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[int]:
    """Shard of each (size, name): the largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i][0], sizes[i][1])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[i][0], shard))
        chosen[i] = shard
    return chosen


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    `size` is the text's UTF-8 bytes plus 8, and null counts as empty.  `slot`
    numbers a shard's documents from 0 without gaps.  The law is ``bytes``: shard
    sizes come out near equal, unless one group of equal texts exceeds a shard.
    That law doesn't keep documents in place when a shard is added, so
    `grown_shard` is null.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.xxhash64(F.lit(1), text).alias("check")), "sized-documents")
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundles = shards * GRAINS
    groups = rows.groupBy("group", "check").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles > total
    entry = [F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(bundles))).alias("entry"), F.when(large, F.col("check")).alias("check")]
    entries = groups.select(*entry, "size").groupBy("entry", "check").agg(F.sum("size").alias("size")).collect()
    chosen = schedule([(row["size"], row.entry) for row in entries], shards)
    plan = spark.createDataFrame([(row.entry, row.check, shard) for row, shard in zip(entries, chosen)], "entry long, check long, shard int")
    alone = plan.filter("check is not null").select(F.col("entry").alias("group"), "check", F.col("shard").alias("own_shard"))
    bundled = plan.filter("check is null").select(F.col("entry").alias("bundle"), "shard")
    placed = (rows.join(F.broadcast(alone), ["group", "check"], "left").withColumn("bundle", F.pmod("group", F.lit(bundles)))
              .join(F.broadcast(bundled), "bundle", "left").withColumn("shard", F.coalesce("own_shard", "shard")).withColumn("one", F.lit(1)))
    numbered = add_running_total(materialize(placed.select("doc_id", "size", "text_crc32", "shard", "one"), "sharded-documents"), "shard", "one", ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
