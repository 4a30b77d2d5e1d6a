"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is first cut into pre-tokens.  Most frequent pre-tokens are vocabulary
entries themselves: a minimal perfect hash finds all of a batch at once.  The
others are merged byte by byte, taking the lowest-ranked neighbouring pair from
a heap over a linked list, once per distinct pre-token of a task.

The vocabulary (ranks) comes from a public tokenizer file and is never trained.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioscope.llm.pretokens import character_classes, split_texts
from biblioscope.llm.words import mix, span_hashes, text_batches

#: Distinct pre-tokens whose merges a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Documents decoded at once.
DECODED_ROWS = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: lines of a base64 token and its rank."""
    lines = (row.value.split() for row in spark.read.text(path).toLocalIterator())
    return {base64.b64decode(parts[0]): int(parts[1]) for parts in lines if len(parts) == 2}


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys fill the slots 0 to n - 1.

    Keys fall into buckets of one key on average.  A bucket of several keys
    stores the first displacement that sends them all to free slots; the buckets
    of one key then fill the remaining slots, and store their slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        size = len(keys)
        self.buckets = max(1, size)
        self.shifts = np.zeros(self.buckets, np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        self.keys = np.zeros(size, np.uint64)
        self.index = np.zeros(size, np.int64)
        free = np.ones(size, bool)
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            own = members[b]
            if len(own) < 2:
                break
            shift = 0
            while True:
                slots = self._slot(keys[own], np.array([shift]), size)
                if free[slots].all() and len(set(slots.tolist())) == len(own):
                    break
                shift += 1
            self._fill(b, shift, slots, own, keys, free)
        left = iter(np.flatnonzero(free))
        for b in np.flatnonzero(np.bincount(bucket, minlength=self.buckets) == 1):
            slot = next(left)
            self._fill(b, -1 - slot, np.array([slot]), members[b], keys, free)

    def _fill(self, bucket: int, shift: int, slots: np.ndarray, own: np.ndarray, keys: np.ndarray, free: np.ndarray) -> None:
        self.shifts[bucket] = shift
        self.keys[slots] = keys[own]
        self.index[slots] = own
        free[slots] = False

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)

    @staticmethod
    def _slot(keys: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
        return (mix(keys + shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index that each key had when the hash was built, or -1."""
        if not len(self.keys) or not len(keys):
            return np.full(len(keys), -1)
        shifts = self.shifts[self._bucket(keys)]
        slots = np.where(shifts < 0, -1 - shifts, self._slot(keys, shifts, len(self.keys)))
        return np.where(self.keys[slots] == keys, self.index[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: merge the lowest-ranked pair, leftmost first, until none is left."""
    size, rank_of = len(piece), ranks.get
    end = list(range(1, size + 1))  # of the part that starts here; 0 once it is merged into another
    before = list(range(-1, size))
    heap = [rank << 32 | i for i in range(size - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        start = entry & 0xFFFFFFFF
        middle = end[start]
        if not middle or middle == size or rank_of(piece[start : end[middle]]) != entry >> 32:
            continue
        last = end[start] = end[middle]
        end[middle] = 0
        before[last] = start
        if last < size and (rank := rank_of(piece[start : end[last]])) is not None:
            heapq.heappush(heap, rank << 32 | start)
        if start and (rank := rank_of(piece[before[start] : last])) is not None:
            heapq.heappush(heap, rank << 32 | before[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class BytePairEncoder:
    """Encodes batches of UTF-8 texts; special tokens' strings are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.classes = character_classes()
        tokens = list(ranks)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = np.cumsum(lengths)
        self.whole = PerfectHash(span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - lengths, ends))
        self.ids = np.fromiter(ranks.values(), np.int64, len(tokens))
        self.merged: dict[int, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        data, starts, bounds = split_texts(texts, self.classes)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        found = self.whole.find(hashes)
        missed = np.flatnonzero(found < 0)
        keys, where, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        raw, merged = data.tobytes(), []
        for key, place in zip(keys.tolist(), missed[where].tolist()):
            ids = self.merged.get(key)
            if ids is None:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                ids = np.array(merge_bytes(raw[starts[place] : ends[place]], self.ranks), np.int32).tobytes()
                self.merged[key] = ids
            merged.append(ids)
        # Each pre-token is a stretch of one pool: the vocabulary's ids, then those of the merged ones.
        pool = np.concatenate([self.ids, np.frombuffer(b"".join(merged), np.int32)])
        merged_counts = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        counts, offsets = np.ones(len(starts), np.int64), found
        counts[missed] = merged_counts[which]
        offsets[missed] = (len(self.ids) + np.cumsum(merged_counts) - merged_counts)[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.repeat(offsets - total[:-1], counts) + np.arange(total[-1])]
        return np.split(ids, total[bounds[1:-1]])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the column `ids`, an array of token ids.

    Null and empty texts have no ids.  All other columns are kept; one that is
    already named `ids` is replaced.
    """
    kept = docs.drop(ids)
    encoder = BytePairEncoder(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text):
            found = encoder.encode(texts)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            column = pa.ListArray.from_arrays(offsets, np.concatenate(found).astype(np.int32))
            yield batch.append_column(ids, column)

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`encoded` with the column `decoded`, the bytes that the token ids stand for.

    A null array decodes to no bytes.  An id outside the vocabulary is an error.
    """
    kept = encoded.drop(decoded)
    size = max(ranks.values(), default=-1) + 1
    lengths = np.full(size, -1)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    tokens = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
    places = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(low, DECODED_ROWS)
                column = batch.column(ids)
                found = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = lengths[found]
                if len(found) and counts.min() < 0:
                    raise ValueError("token id outside the vocabulary")
                ends = np.concatenate([[0], np.cumsum(counts)])
                text = tokens[np.repeat(places[found] - ends[:-1], counts) + np.arange(ends[-1])]
                sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                bounds = ends[np.cumsum([0, *sizes])].tolist()
                raw = text.tobytes()
                parts = pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield batch.append_column(decoded, parts)

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(decoded, T.BinaryType())]))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: its number of tokens, and SHA-256 of its ids and of the text they decode to."""
    encoded = encode_documents(docs.select("doc_id", "text"), ranks).drop("text")
    return decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
