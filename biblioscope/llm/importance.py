"""Choosing documents that resemble a target collection, by importance resampling.

Features are runs of consecutive words.  Their hash buckets are counted in all
documents and in all target texts; a bucket's gain is the logarithm of how much
more often the target has it.  A document's weight is the sum of its features'
gains, and its weight plus random Gumbel noise ranks it, which draws documents
without replacement in proportion to the exponential of their weights.

Within a batch every distinct feature has one slot of an open-addressed table.  A
slot holds the feature's bucket and count, so each feature's checksum is computed
once, and a document's weight gathers the gains of its occurrences' slots.
"""

from __future__ import annotations

import dataclasses
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioscope.llm.words import NOT_IN_TERMS, text_batches, word_spans
from biblioscope.operators.numbering import number_rows
from biblioscope.sources.tables import materialize

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Weights and noise are whole multiples of one over this.
SCALE = 1000
NOISE_VALUES = 1 << 32


@dataclasses.dataclass
class Runs:
    """Runs of up to `longest` words of several texts, as spans of `data`, with each run's text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    #: Number of words of each text.
    words: np.ndarray


def word_runs(texts: list[bytes], longest: int) -> Runs:
    """All runs of 1 to `longest` consecutive words, A-Z as a-z and one space between words."""
    data = np.frombuffer(b"".join(text + b"\n" for text in texts).lower(), np.uint8)
    inside = ~NOT_IN_TERMS[data]
    # One byte after each word stays and becomes a space, so a run is one span whatever stood between its words.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    sizes = np.add.reduceat(kept, np.cumsum([0, *(len(text) + 1 for text in texts[:-1])]), dtype=np.int64)
    data = np.where(inside, data, np.uint8(0x20))[kept]
    starts, ends = word_spans(data)
    owners = np.searchsorted(np.cumsum(sizes), starts, "right")
    parts = [(starts, ends, owners)]
    for more in range(1, longest):
        same = owners[more:] == owners[:-more]
        parts.append((starts[:-more][same], ends[more:][same], owners[more:][same]))
    return Runs(data.tobytes(), *(np.concatenate(x) for x in zip(*parts)), np.bincount(owners, minlength=len(texts)))


class FeatureTable:
    """Distinct byte strings of one batch, in an open-addressed table.

    A key is the string's 64-bit xxHash.  Equal keys are compared byte by byte
    with the string that took the slot first, so a collision only moves a string
    to a further slot.  `slots` has the slot of every occurrence; `buckets` and
    `counts` are kept by slot.
    """

    def __init__(self, runs: Runs, buckets: int = BUCKETS, key=xxhash.xxh64_intdigest) -> None:
        total = len(runs.starts)
        size = 1 << (2 * total).bit_length()
        view = memoryview(runs.data)
        keys = np.fromiter((key(view[low:high]) for low, high in zip(runs.starts.tolist(), runs.ends.tolist())), np.uint64, total)
        first = np.full(size, -1)  # the occurrence that took each slot
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(total)
        while len(waiting):
            wanted = self.slots[waiting]
            free = first[wanted] < 0
            first[wanted[free][::-1]] = waiting[free][::-1]
            holder = first[wanted]
            waiting = waiting[(keys[holder] != keys[waiting]) | ~_equal(runs, holder, waiting)]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        taken = np.flatnonzero(first >= 0)
        self.buckets = np.zeros(size, np.int64)
        spans = zip(runs.starts[first[taken]].tolist(), runs.ends[first[taken]].tolist())
        self.buckets[taken] = np.fromiter((zlib.crc32(view[low:high]) % buckets for low, high in spans), np.int64, len(taken))

    def bucket_counts(self, buckets: int = BUCKETS) -> np.ndarray:
        return np.bincount(self.buckets, weights=self.counts, minlength=buckets).astype(np.int64)


def _equal(runs: Runs, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the runs `left` and `right` hold the same bytes, pair by pair."""
    data = np.frombuffer(runs.data, np.uint8)
    lengths = runs.ends[left] - runs.starts[left]
    same = (lengths == runs.ends[right] - runs.starts[right])
    differ = np.flatnonzero(same & (left != right))
    lengths = lengths[differ]
    ends = np.cumsum(lengths)
    steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
    unequal = data[np.repeat(runs.starts[left[differ]], lengths) + steps] != data[np.repeat(runs.starts[right[differ]], lengths) + steps]
    same[differ[np.repeat(np.arange(len(differ)), lengths)[unequal]]] = False
    return same


def count_buckets(docs: DataFrame, longest: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; only `buckets` sums are gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for _, texts in text_batches(batches):
            totals += FeatureTable(word_runs(texts, longest), buckets).bucket_counts(buckets)
        found = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": found, "n": totals[found]})

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down; one is added to every count."""
    corpus_size, target_size = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * corpus_size / ((corpus + 1.0) * target_size)
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = RUN_WORDS) -> DataFrame:
    """`docs` without its text but with n_words, n_features and weight; columns so named are replaced.

    Null and empty texts have no features and the weight 0.
    """
    kept = docs.drop("n_words", "n_features", "weight")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            runs = word_runs(texts, longest)
            table = FeatureTable(runs, len(gains))
            weights = np.bincount(runs.owners, weights=gains[table.buckets][table.slots], minlength=len(texts))
            batch = batch.drop_columns(["text"])
            for name, values in (("n_words", runs.words), ("n_features", np.bincount(runs.owners, minlength=len(texts))), ("weight", weights)):
                batch = batch.append_column(name, pa.array(values.astype(np.int64)))
            yield batch

    fields = [field for field in kept.schema.fields if field.name != "text"]
    return kept.mapInArrow(weigh, T.StructType([*fields, *T.StructType.fromDDL("n_words long, n_features long, weight long").fields]))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and doc_id; the same in every run."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256)
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((value + 0.5) / NOISE_VALUES)))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int = 2024, longest: int = RUN_WORDS) -> DataFrame:
    """Draw `percent` of the documents with enough words, preferring those that resemble `target`.

    Returns doc_id, n_features, weight, score and rank for every document; rank is
    null if it isn't drawn.  Equal scores go by doc_id.  Repeated rows take part
    one by one.  Without target texts all features count alike, but for their
    frequency in the documents.
    """
    gains = bucket_gains(count_buckets(docs, longest), count_buckets(target, longest))
    weighed = weigh_documents(docs.select("doc_id", "text"), gains, longest)
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored-documents")
    drawn = scored.filter(F.col("n_words") >= LEAST_WORDS).count() * percent // 100
    # Documents with enough words come first, so a place in this order is a rank.
    order = scored.withColumns({"_short": F.col("n_words") < LEAST_WORDS, "_falling": -F.col("score")})
    placed = number_rows(order, ["_short", "_falling", "doc_id"], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
