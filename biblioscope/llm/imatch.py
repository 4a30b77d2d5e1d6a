"""I-Match document fingerprints over randomised lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither function words nor rarities.  A document's distinct lexicon terms are
sorted, many random subsets of the lexicon are laid over them, and each subset's
share is hashed.  An edit that changes a few terms leaves most of the hashes as
they were, so the share of equal hashes tells how alike two texts are.

Subsets come in sizes that halve from level to level.  A document uses the two
levels that keep about one of its terms, so long and short texts are treated
alike.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioscope.llm.neighbours import map_with_next
from biblioscope.llm.words import NOT_IN_TERMS, WordBatch, mix, text_batches

#: Inverse document frequency (natural logarithm) of lexicon terms.
IDF_BAND = (1.5, 7.5)
#: Random lexicon subsets at each level.
SUBSETS = 48
#: Bytes of each subset's hash in a fingerprint.
HASH_BYTES = 3
#: Terms counted in a task before they are handed on.
COUNTED_TERMS = 2_000_000

_SEEDS = np.random.Generator(np.random.PCG64(48)).integers(0, 2**63, SUBSETS, dtype=np.uint64)


def distinct_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and 32-bit term hash of each text's distinct terms, sorted by both."""
    words = WordBatch(texts, NOT_IN_TERMS)
    pairs = np.unique(words.owners().astype(np.uint64) << np.uint64(32) | words.hashes >> np.uint64(32))
    return (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)


def build_lexicon(docs: DataFrame, text: str = "text", idf_band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Sorted hashes of the terms within the band, from counts over all documents.

    A term of the band is in at least exp(-upper end) of the documents, so there
    are at most exp(upper end) times as many as a document has distinct terms on
    average, however many documents there are: few enough to hand to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, texts in text_batches(batches, text):
            held.append(distinct_terms(texts)[1])
            if sum(map(len, held)) >= COUNTED_TERMS:
                yield _counts(held)
                held = []
        if held:
            yield _counts(held)

    size = docs.count()
    low, high = (size * math.exp(-idf) for idf in reversed(idf_band))
    counted = docs.select(text).mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    kept = counted.filter(F.col("documents").between(low, high)).select("term")
    return np.sort(kept.toPandas()["term"].to_numpy(np.uint64))


def _counts(held: list[np.ndarray]) -> pa.RecordBatch:
    terms, counts = np.unique(np.concatenate(held), return_counts=True)
    return pa.record_batch({"term": terms.astype(np.int64), "documents": counts.astype(np.int64)})


def fingerprint_texts(texts: list[bytes], lexicon: np.ndarray) -> list[str]:
    """Hexadecimal fingerprint of each text: its level, then the hashes of that level's subsets and of the next one's.

    A subset that holds none of a text's terms has hash 0.  A text without
    lexicon terms is fingerprinted by all its terms, at the level 255.
    """
    owner, terms = distinct_terms(texts)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms
    else:
        known = np.zeros(len(terms), bool)
    covered = np.bincount(owner[known], minlength=len(texts)) > 0
    keep = known | ~covered[owner]
    owner, terms = owner[keep], terms[keep]
    sizes = np.bincount(owner, minlength=len(texts))
    levels = np.where(covered, np.log2(np.maximum(sizes, 1)).astype(np.int64), 0)
    draws = mix(terms[:, None] + _SEEDS)
    hashes = np.zeros((len(texts), 2, SUBSETS), np.uint64)
    for step in range(2):
        halvings = levels[owner] + step
        place, subset = np.nonzero(draws <= (np.uint64(2**64 - 1) >> halvings.astype(np.uint64))[:, None])
        group = owner[place] * SUBSETS + subset
        order = np.argsort(group, kind="stable")  # terms stay sorted within a text's subset
        group, terms_in_order = group[order], terms[place[order]]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        if len(first):
            rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
            chained = mix(terms_in_order + (rank.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            flat = np.zeros(len(texts) * SUBSETS, np.uint64)
            flat[group[first]] = np.add.reduceat(chained, first) % np.uint64(2 ** (8 * HASH_BYTES) - 1) + np.uint64(1)
            hashes[:, step] = flat.reshape(len(texts), SUBSETS)
    marks = np.where(covered, levels, 255).astype(np.uint8)
    raw = hashes.reshape(len(texts), -1).astype("<u8").view(np.uint8).reshape(len(texts), -1, 8)[:, :, :HASH_BYTES]
    packed = np.concatenate([marks[:, None], raw.reshape(len(texts), -1)], axis=1).tobytes().hex()
    width = 2 * (1 + 2 * SUBSETS * HASH_BYTES)
    return [packed[i * width : (i + 1) * width] for i in range(len(texts))]


def likeness(left: Iterable[str], right: Iterable[str]) -> np.ndarray:
    """Share of equal hashes among the subsets that hold a term of either text, from 0 to 1.

    Compared at the sparser level that both fingerprints have; texts whose sizes
    are too far apart to have one are unlike.
    """
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, 1 + 2 * SUBSETS * HASH_BYTES) for x in (left, right))
    level_a, level_b = a[:, 0].astype(int), b[:, 0].astype(int)
    level = np.maximum(level_a, level_b)
    common = (abs(level_a - level_b) <= 1) & ((level < 255) | (level_a == level_b))
    step = (level_a == level_b).astype(int)
    rows = np.arange(len(a))
    x, y = (v[:, 1:].reshape(-1, 2, SUBSETS, HASH_BYTES)[rows, np.clip(level + step - own, 0, 1)] for v, own in ((a, level_a), (b, level_b)))
    filled = x.any(axis=2) | y.any(axis=2)
    equal = (x == y).all(axis=2) & filled
    same = (a == b).all(axis=1)
    return np.where(same, 1.0, np.where(common, equal.sum(axis=1) / np.maximum(filled.sum(axis=1), 1), 0.0))


def fingerprint_documents(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint", lexicon: np.ndarray | None = None) -> DataFrame:
    """`docs` with the column `fingerprint`; equal texts have equal fingerprints.

    Null texts count as empty, which all share one fingerprint.  Other columns
    are kept; one that is already named `fingerprint` is replaced.
    """
    kept = docs.drop(fingerprint)
    words = build_lexicon(docs, text) if lexicon is None else lexicon

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text):
            yield batch.append_column(fingerprint, pa.array(fingerprint_texts(texts, words)))

    return kept.mapInArrow(compute, kept.withColumn(fingerprint, F.lit("")).schema)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints bear an edit: each text beside its edited form and the next document.

    The edit replaces the last third of a text by the start of the next
    document, in descending order of `doc_id`.
    """
    lexicon = build_lexicon(docs)

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, following = ([x or "" for x in batch.column(name).to_pylist()] for name in ("text", "next"))
        edited = [(a[: len(a) - len(a) // 3] + b[: len(a) // 3]).encode() for a, b in zip(texts, following)]
        own = fingerprint_texts([x.encode() for x in texts], lexicon)
        changed = fingerprint_texts(edited, lexicon)
        return pa.record_batch({
            "doc_id": batch.column("key"),
            "n_chars": pa.array([len(x) for x in texts], pa.int64()),
            "edited_sha256": [hashlib.sha256(x).hexdigest() for x in edited],
            "fingerprint": own,
            "edited_fingerprint": changed,
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, fingerprint_texts([x.encode() for x in following], lexicon)),
        })

    return map_with_next(docs, "doc_id", "text", compare, "doc_id long, n_chars long, edited_sha256 string, "
                         "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
