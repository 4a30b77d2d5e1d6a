"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight per term, each term has a short vector; the product of two
terms' vectors weighs the two occurring together, which a sum of single weights
can't do.  Terms are the text's words and the words' first letters, so that
inflected and compounded forms of a word count as well.

A term takes part if its share differs between the classes in all labelled texts,
or if it does so in opposite ways with and without a certain other word.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioscope.llm.language import held_out
from biblioscope.llm.words import NOT_IN_TERMS, WordBatch, text_batches
from biblioscope.sources.tables import materialize

#: Hash buckets for words, and as many again for each length of beginning.
BUCKETS = 1 << 19
#: Bytes of a word that make its beginnings; None is the whole word.
PREFIXES = (None, 4, 6, 8)
TERMS = BUCKETS * len(PREFIXES)
#: Length of each term's vector.
FACTORS = 4
#: Expected number of labelled documents of each class that the model is fitted to.
FITTED_DOCUMENTS = 5000
#: Standard errors by which a term's share must differ between the classes to carry a weight.
LEAST_CONTRAST = 5.0
#: The same beside another word, where many more differences arise by chance.
LEAST_PAIRED_CONTRAST = 8.0
#: Fitted texts that a word must be in to be tried beside others (in fewer, even classes can't differ so much), and words tried at once.
PAIRED_TEXTS, PAIRED_WORDS = 47, 1024
EPOCHS, BATCH, STEP, SHRINK = 12, 64, 0.1, 1e-4


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct hashed terms, and the place of each text's first one."""
    found = []
    for kind, prefix in enumerate(PREFIXES):
        words = WordBatch(texts, NOT_IN_TERMS, prefix)
        found.append(words.owners() * TERMS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64) + kind * BUCKETS)
    pairs = np.unique(np.concatenate(found))
    return pairs % TERMS, np.searchsorted(pairs, np.arange(len(texts) + 1) * TERMS)


@dataclasses.dataclass
class FactorizationMachine:
    """Weights and vectors of the terms that have any; `places` gives a term's row, 0 for none."""

    places: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of the label for each text."""
        rows = self.places[terms]
        known = np.flatnonzero(rows)
        return 1 / (1 + np.exp(-self._logits(rows[known], np.searchsorted(known, bounds))[0]))

    def _logits(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds, and each text's sum of vectors."""
        vectors = self.vectors[rows]
        sums = _sums(vectors, bounds)
        pairs = (sums**2).sum(axis=1) - _sums((vectors**2).sum(axis=1), bounds)
        return np.clip(self.bias + _sums(self.weights[rows], bounds) + pairs / 2, -30, 30), sums

    def learn(self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray, squares: list[np.ndarray]) -> None:
        """One AdaGrad step on a few texts."""
        logits, sums = self._logits(rows, bounds)
        errors = 1 / (1 + np.exp(-logits)) - labels
        self.bias -= STEP * errors.mean()
        error = np.repeat(errors, np.diff(bounds))
        own, which = np.unique(rows, return_inverse=True)
        slopes = np.repeat(sums, np.diff(bounds), axis=0) - self.vectors[rows]
        for values, parts, seen in ((self.weights[:, None], error[:, None], squares[0]), (self.vectors, error[:, None] * slopes, squares[1])):
            change = np.stack([np.bincount(which, weights=column) for column in parts.T], axis=1) + SHRINK * values[own]
            seen[own] += change**2
            values[own] -= STEP * change / np.sqrt(seen[own])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def fit(terms: list[np.ndarray], labels: np.ndarray, positive_share: float, counts: np.ndarray | None = None,
        sizes: np.ndarray | None = None, paired: np.ndarray | None = None) -> FactorizationMachine:
    """Fit to texts given by their distinct terms; `positive_share` is the label's share among all texts.

    `counts` has the number of texts with each term, by class, among all labelled
    texts, and `sizes` the classes' texts; without them, the given texts are all.
    `paired` are the words from `paired_words`, which are looked for if not given.
    """
    if counts is None:
        counts = np.stack([_count([terms[i] for i in np.flatnonzero(labels == y)]) for y in (0, 1)])
        sizes = np.array([(labels == y).sum() for y in (0, 1)])
    sizes = np.maximum(sizes, 1)
    chosen = _contrasts(*counts, *sizes) >= LEAST_CONTRAST
    chosen[paired_words(terms, labels) if paired is None else paired] = True
    kept = np.flatnonzero(chosen)
    places = np.zeros(TERMS, np.int32)
    places[kept] = np.arange(1, len(kept) + 1)
    rng = np.random.Generator(np.random.PCG64(6))
    machine = FactorizationMachine(places, 0.0, np.zeros(len(kept) + 1), rng.normal(0, 0.01, (len(kept) + 1, FACTORS)))
    machine.vectors[0] = 0
    # Terms that the fitted texts lack keep this weight; a word shares it with its beginnings.
    odds = np.log((counts[:, kept] + 0.5) / (sizes[:, None] + 1))
    machine.weights[1:] = (odds[1] - odds[0]) / len(PREFIXES)
    squares = [np.full((len(kept) + 1, width), 1e-2) for width in (1, FACTORS)]
    rows = [places[x][places[x] > 0] for x in terms]
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for low in range(0, len(order), BATCH):
            chosen = order[low : low + BATCH]
            bounds = np.cumsum([0, *(len(rows[i]) for i in chosen)])
            machine.learn(np.concatenate([rows[i] for i in chosen]), bounds, labels[chosen], squares)
    fitted_share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    share = np.clip(positive_share, 1e-3, 1 - 1e-3)
    machine.bias += np.log(share / (1 - share)) - np.log(fitted_share / (1 - fitted_share))
    return machine


def _count(terms: list[np.ndarray]) -> np.ndarray:
    return np.bincount(np.concatenate([np.zeros(0, np.int64), *terms]), minlength=TERMS)


def _contrasts(plain: np.ndarray, positive: np.ndarray, plain_size: np.ndarray, positive_size: np.ndarray) -> np.ndarray:
    """How many standard errors lie between the shares of two classes, given the counts and the classes' sizes."""
    pooled = (plain + positive) / (plain_size + positive_size)
    error = np.sqrt(pooled * (1 - pooled) * (1 / plain_size + 1 / positive_size))
    return abs(positive / positive_size - plain / plain_size) / np.maximum(error, 1e-9)


def _deviances(plain: np.ndarray, positive: np.ndarray, plain_size: np.ndarray, positive_size: np.ndarray) -> np.ndarray:
    """Like `_contrasts`, from the likelihood ratio, which holds for small counts too."""
    share = (plain + positive) / np.maximum(plain_size + positive_size, 1)
    total = np.zeros(len(share))
    for count, size in ((plain, plain_size), (positive, positive_size)):
        for part, expected in ((count, size * share), (size - count, size * (1 - share))):
            total += 2 * part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9))
    return np.sqrt(np.maximum(total, 0))


def paired_words(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words that lean to one class beside a certain other word and to the other class elsewhere, and those others.

    Such a word needn't differ between the classes by itself.  Asking for both
    leanings leaves out words that only come together in copies of a text.
    """
    words = [x[x < BUCKETS] for x in terms]
    tried = np.flatnonzero(_count(words) >= PAIRED_TEXTS)
    column = np.full(TERMS, -1)
    column[tried] = np.arange(len(tried))
    by_class = []
    for y in (0, 1):
        texts = [column[words[i]] for i in np.flatnonzero(labels == y)]
        columns = np.concatenate([np.zeros(0, np.int64), *texts])
        rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        order = np.argsort(columns, kind="stable")
        by_class.append((columns[order], rows[order], len(texts)))

    def has_word(low: int) -> list[np.ndarray]:
        """By class, which texts have each word from `low` on."""
        tables = []
        for columns, rows, size in by_class:
            first, last = np.searchsorted(columns, [low, low + PAIRED_WORDS])
            tables.append(np.zeros((size, min(PAIRED_WORDS, len(tried) - low)), np.float32))
            tables[-1][rows[first:last], columns[first:last] - low] = 1
        return tables

    found = np.zeros(len(tried), bool)
    for low in range(0, len(tried), PAIRED_WORDS):
        given = has_word(low)
        for other in range(low, len(tried), PAIRED_WORDS):
            beside = has_word(other)
            both = [a.T @ b for a, b in zip(given, beside)]
            for counts, (tables, at), (others, to) in ((both, (given, low), (beside, other)), ([x.T for x in both], (beside, other), (given, low))):
                sizes = [x.sum(axis=0) for x in tables]
                i, j = np.nonzero(_contrasts(*counts, *(np.maximum(x, 1)[:, None] for x in sizes)) >= LEAST_PAIRED_CONTRAST)
                with_other, within = [x[i, j].astype(float) for x in counts], [x[i].astype(float) for x in sizes]
                without_other = [x.sum(axis=0)[j] - n for x, n in zip(others, with_other)]
                outside = [len(x) - n for x, n in zip(tables, within)]
                sure = _deviances(*with_other, *within) >= LEAST_PAIRED_CONTRAST
                sure &= _deviances(*without_other, *outside) >= LEAST_CONTRAST
                # Cross-multiplied shares: more frequent in one class here, in the other class elsewhere.
                here = with_other[1] * within[0] - with_other[0] * within[1]
                sure &= here * (without_other[1] * outside[0] - without_other[0] * outside[1]) < 0
                found[i[sure] + at] = found[j[sure] + to] = True
    return tried[found]


def train(docs: DataFrame, labels: DataFrame, fitted_documents: int = FITTED_DOCUMENTS) -> FactorizationMachine:
    """Fit to the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks with 0 or 1.

    Terms are counted in all documents, and Spark picks those that differ between
    the classes; only these are gathered.  For the fit, each class gives about
    `fitted_documents` texts, chosen by a hash of doc_id, with their picked terms
    and their words.  A text that is labelled several times counts once for each
    label.  Without labels every score is 0.5.
    """
    texts = docs.select("doc_id", "text")
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1))
    known = texts.select("doc_id").join(marked, "doc_id")
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not sizes:
        return FactorizationMachine(np.zeros(TERMS, np.int32), 0.0, np.zeros(1), np.zeros((1, FACTORS)))
    by_class = np.array([sizes.get(0, 0), sizes.get(1, 0)])
    rates = fitted_documents / np.maximum(by_class, 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # About twice `fitted_documents` rows, whatever the table's size, so they go to the texts.
    chosen = known.distinct().filter(draw < F.when(F.col("toxic") == 1, float(rates[1])).otherwise(float(rates[0])))
    sample = texts.join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, TERMS), np.int64)
        for batch, texts in text_batches(batches):
            terms, bounds = terms_of(texts)
            toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(bounds))
            for y in (0, 1):
                counts[y] += np.bincount(terms[toxic == y], minlength=TERMS)
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"term": found, "plain": counts[0, found], "positive": counts[1, found]})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            terms, bounds = terms_of(texts)
            parts = [x[(x < BUCKETS) | picked[x]].astype(np.int32).tobytes() for x in np.split(terms, bounds[1:-1])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "terms": pa.array(parts, pa.binary())})

    # The labels grow with the table, so texts and labels are dealt out by doc_id at every size.
    counted = texts.join(marked.hint("merge"), "doc_id").select("text", "toxic").mapInArrow(count, "term long, plain long, positive long")
    totals = materialize(counted.groupBy("term").agg(F.sum("plain").alias("plain"), F.sum("positive").alias("positive")), "term-counts")
    counts = np.zeros((2, TERMS), np.int64)

    def gather(wanted: DataFrame) -> None:
        found = wanted.select("term", "plain", "positive").toPandas()
        counts[:, found["term"]] = found[["plain", "positive"]].to_numpy().T

    gather(totals.filter(_contrast(*map(int, np.maximum(by_class, 1))) >= LEAST_CONTRAST))
    picked = counts.any(axis=0)
    rows = sample.select(F.col("doc_id").cast("long"), "text", "toxic").mapInArrow(extract, "doc_id long, toxic int, terms binary").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    terms, labels = [np.frombuffer(x, np.int32) for x in rows["terms"]], rows["toxic"].to_numpy(float)
    paired = paired_words(terms, labels)
    gather(totals.join(docs.sparkSession.createDataFrame([(int(x),) for x in paired], "term long"), "term"))
    return fit(terms, labels, by_class[1] / by_class.sum(), counts, by_class, paired)


def _contrast(plain_size: int, positive_size: int) -> Column:
    """`_contrasts` of the columns plain and positive."""
    pooled = (F.col("plain") + F.col("positive")) / (plain_size + positive_size)
    error = F.sqrt(pooled * (1 - pooled) * (1 / plain_size + 1 / positive_size))
    return F.abs(F.col("positive") / positive_size - F.col("plain") / plain_size) / F.greatest(error, F.lit(1e-9))


def score_documents(docs: DataFrame, machine: FactorizationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with the column `score`, the probability that a text is toxic.

    Null texts count as empty, whose score is that of a text without known
    terms.  Other columns are kept; one that is already named `score` is replaced.
    """
    kept = docs.drop(score)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text):
            yield batch.append_column(score, pa.array(machine.score(*terms_of(texts))))

    return kept.mapInArrow(compute, kept.withColumn(score, F.lit(0.0)).schema)


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learnt from the labelled ones that aren't held out."""
    rows = docs.select("doc_id", "text").withColumn("held_out", held_out())
    return score_documents(rows, train(rows.filter(~F.col("held_out")), labels)).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
