"""Document lengths from flat token files that have no index.

A token file is one long row of token ids, with a separator after each document.
Blocks of it are scanned on their own, all tokens at once; running totals over
the blocks then tell where each document began, however many blocks it spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.sources.tables import materialize

#: Blocks whose running totals are taken together, before those of the whole file.
STRETCH = 4096


def _before(rows: DataFrame, value: Column, combine, out: str) -> DataFrame:
    """`rows` with `out`, `value` combined over all earlier blocks of the file, or null for the first."""
    valued = rows.withColumn("_value", value).withColumn("_stretch", F.expr(f"block div {STRETCH}"))
    earlier = Window.partitionBy("file").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = valued.groupBy("file", "_stretch").agg(combine("_value").alias("_whole")).select("file", "_stretch", combine("_whole").over(earlier).alias("_past"))
    within = Window.partitionBy("file", "_stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    joined = valued.withColumn("_near", combine("_value").over(within)).join(stretches, ["file", "_stretch"])
    both = F.array_compact(F.array("_past", "_near"))
    total = F.coalesce("_past", F.lit(0)) + F.coalesce("_near", F.lit(0)) if combine is F.sum else F.array_max(both)
    return joined.withColumn(out, total).drop("_value", "_stretch", "_whole", "_past", "_near")


def document_lengths(blocks: DataFrame, separator: int, token_bytes: int = 2) -> DataFrame:
    """Per document: file, document (its number in the file, from 0), first_token, n_tokens and ended.

    `blocks` has file, block (numbered in order) and data, little-endian token
    ids of `token_bytes` each; a block may end anywhere between two tokens.
    Separators don't count.  Tokens after a file's last separator form a document
    that isn't `ended`.  A null block counts as empty; blocks without file or number are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x or b"", f"<u{token_bytes}") for x in batch.column("data").to_pylist()]
            ends = [np.flatnonzero(x == separator) for x in found]
            offsets = np.cumsum([0, *map(len, ends)]).astype(np.int32)
            yield pa.record_batch({
                "file": batch.column("file"), "block": batch.column("block"), "tokens": pa.array([len(x) for x in found], pa.int64()),
                "ends": pa.ListArray.from_arrays(offsets, np.concatenate(ends).astype(np.int64)),
            })

    known = blocks.select("file", F.col("block").cast("long").alias("block"), "data").filter("file is not null and block is not null")
    scanned = materialize(known.mapInArrow(scan, "file string, block long, tokens long, ends array<long>"), "scanned-blocks")
    placed = _before(scanned, F.col("tokens"), F.sum, "start")
    counted = _before(placed, F.size("ends").cast("long"), F.sum, "documents")
    joined = materialize(_before(counted, F.col("start") + F.array_max("ends"), F.max, "last_end"), "placed-blocks")
    begins = F.concat(F.array(F.coalesce("last_end", F.lit(-1)) + 1), F.transform("ends", lambda x: x + F.col("start") + 1))
    whole = joined.select("file", "documents", begins.alias("begins"), F.posexplode(F.transform("ends", lambda x: x + F.col("start"))).alias("i", "end"))
    ended = whole.select("file", (F.col("documents") + F.col("i")).alias("document"), F.get("begins", F.col("i")).alias("first_token"), "end")
    rest = joined.groupBy("file").agg(
        F.sum(F.size("ends")).cast("long").alias("document"), (F.coalesce(F.max(F.col("start") + F.array_max("ends")), F.lit(-1)) + 1).alias("first_token"), F.sum("tokens").alias("end"))
    parts = ended.withColumn("ended", F.lit(True)).unionByName(rest.filter("end > first_token").withColumn("ended", F.lit(False)))
    return parts.select("file", "document", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"), "ended")
