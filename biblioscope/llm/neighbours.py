"""Rows beside their successors in a global order, in one shuffle.

Rows are cut into ranges of the ordering key.  The row that starts a range is
also sent to the range before it, so every task sees the successor of each of
its rows, and no task sees more than its ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioscope.llm.words import text_batches

#: Ranges per shuffle partition, so that partitions come out about equal.
RANGES = 4


def map_with_next(
    docs: DataFrame, key: str, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `function` to batches of `docs` in descending order of `key`.

    Each batch has the columns `key`, `text` and ``next``, the text of the row
    that follows; after the last row comes the first.  Rows with equal keys are
    ordered by text, and rows without a key come last.  A single row follows
    itself.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    tops = _range_tops(keyed.select("key"), partitions * RANGES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _numbers(batch)
            part = np.searchsorted(tops, keys)
            yield _dealt(batch, part, 0)
            first = np.flatnonzero(tops[part] == keys)
            if len(first):
                yield _dealt(batch.take(pa.array(first)), (part[first] + 1) % len(tops), 1)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            size = rows.num_rows - 1
            own, held = rows.slice(0, size), rows.slice(size)
            joined = pa.record_batch({"key": own.column("key"), "text": own.column("text"), "next": rows.column("text").slice(1)})
            for part, _ in text_batches([joined.filter(pc.equal(own.column("borrowed"), 0))]):
                yield function(part)

    dealt = keyed.mapInArrow(deal, "key long, text string, part int, borrowed int")
    ordered = dealt.repartition(partitions, "part").sortWithinPartitions("part", "borrowed", F.col("key").desc_nulls_last(), "text")
    return ordered.mapInArrow(pair, schema)


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The keys, with null as the smallest number."""
    return pc.fill_null(batch.column("key"), -(2**63)).to_numpy(zero_copy_only=False)


def _dealt(batch: pa.RecordBatch, part: np.ndarray, borrowed: int) -> pa.RecordBatch:
    return batch.append_column("part", pa.array(part.astype(np.int32))).append_column("borrowed", pa.array(np.full(len(part), borrowed, np.int32)))


def _range_tops(keys: DataFrame, ranges: int) -> np.ndarray:
    """The largest key of each of about `ranges` ranges with as many rows each, in ascending order."""
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges)))
    cuts = np.array(keys.agg(F.percentile_approx("key", shares, F.lit(10 * ranges))).first()[0] or [], np.int64)

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops: dict[int, int] = {}
        for batch in batches:
            numbers = np.sort(_numbers(batch))
            parts = np.searchsorted(cuts, numbers)
            last = np.flatnonzero(np.diff(parts, append=-1))
            tops |= {p: max(top, tops.get(p, top)) for p, top in zip(parts[last].tolist(), numbers[last].tolist())}
        yield pa.record_batch({"part": pa.array(list(tops), pa.int32()), "top": pa.array(list(tops.values()), pa.int64())})

    found = keys.mapInArrow(largest, "part int, top long").groupBy("part").agg(F.max("top").alias("top"))
    return np.sort(np.array([row.top for row in found.collect()], np.int64))
