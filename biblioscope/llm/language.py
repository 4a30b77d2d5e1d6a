"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its letters, conditioned on the letters before
them.  All models share sorted hash arrays, one per n-gram length, so one
binary search finds an n-gram's probability in every language.  The language
with the lowest cross-entropy per character wins, unless the text fits none of
them: limits for that are calibrated on documents the models haven't seen.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioscope.llm.words import mix, text_batches
from biblioscope.sources.tables import materialize

#: Letters in an n-gram.
ORDER = 4
#: Expected characters per language that the models are fitted to, and those that calibrate them.
FITTED_CHARS = 1_500_000
CALIBRATION_CHARS = 500_000
#: Share of a language's calibration texts that gives their spread; the odd ones above it don't count.
SPREAD_SHARE = 0.95
#: How far a text may lie from its language, as a multiple of that spread.
TOLERANCE = 15.0
#: Length from which more text doesn't narrow the expected spread.
SETTLED_CHARS = 400
UNDETERMINED = "und"

_FACTORS = np.random.Generator(np.random.PCG64(3)).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def letter_table() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        for run in regex.finditer(r"\p{L}+", "".join(map(chr, range(first, last)))):
            for letter in run.group():
                table[ord(letter)] = ord(letter.lower()[0])
    return table


def letter_windows(texts: list[bytes], letters: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the `order` - 1 before it, and the index of each text's first one.

    Runs of characters that aren't letters count as one, as does the start of a text.
    """
    points = np.frombuffer(b"\n".join(texts).decode().encode("utf-32-le"), np.uint32)
    symbols = letters[points]
    lengths = np.fromiter((len(x.decode()) + 1 for x in texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    starts = offsets[:-1][offsets[:-1] < len(points)]
    kept[starts] = symbols[starts] != 0
    places = np.flatnonzero(kept)
    bounds = np.searchsorted(places, offsets)
    symbols = symbols[places]
    since = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    windows = np.zeros((len(symbols), order), np.uint32)
    for back in range(order):
        column = windows[:, order - 1 - back]
        column[back:] = symbols[: len(symbols) - back] if back else symbols
        column[since < back] = 0
    return windows, bounds


def gram_keys(windows: np.ndarray) -> np.ndarray:
    keys = np.full(len(windows), windows.shape[1], np.uint64)
    for column in range(windows.shape[1]):
        keys = keys + (windows[:, column].astype(np.uint64) + np.uint64(1)) * _FACTORS[column]
    return mix(keys)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of `wanted` in the sorted `keys`, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


@dataclasses.dataclass
class LanguageModels:
    """Sorted n-gram hashes by length, with each language's log probabilities, and its back-off weights by context."""

    languages: list[str]
    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: np.ndarray
    expected: np.ndarray | None = None
    limits: np.ndarray | None = None
    sharpness: float = 1.0

    def log_chances(self, windows: np.ndarray, order: int | None = None) -> np.ndarray:
        """Log probability of each window's last character under each language."""
        order = windows.shape[1] if order is None else order
        if not order:
            return np.broadcast_to(self.floor, (len(windows), len(self.languages)))
        own = windows[:, windows.shape[1] - order :]
        places = _find(self.grams[order - 1], gram_keys(own))
        found = self.chances[order - 1][places] if len(self.grams[order - 1]) else np.zeros((len(windows), len(self.languages)), np.float32)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            found[missing] = self._weights(own[missing]) + self.log_chances(windows[missing], order - 1)
        return found

    def _weights(self, own: np.ndarray) -> np.ndarray:
        order = own.shape[1]
        places = _find(self.contexts[order - 1], gram_keys(own[:, :-1]))
        weights = np.zeros((len(own), len(self.languages)), np.float32)
        known = places >= 0
        weights[known] = self.weights[order - 1][places[known]]
        return weights

    def entropies(self, texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character under each language, the characters, and whether there is a letter."""
        windows, bounds = letter_windows(texts, letters)
        sums = np.zeros((len(windows) + 1, len(self.languages)))
        np.cumsum(self.log_chances(windows), axis=0, out=sums[1:])
        has_letter = np.diff(np.concatenate([[0], np.cumsum(windows[:, -1] != 0)])[bounds]) > 0
        sizes = np.diff(bounds)
        return (sums[bounds[:-1]] - sums[bounds[1:]]) / np.maximum(sizes, 1)[:, None], sizes, has_letter


def fit_models(grams: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> LanguageModels:
    """Interpolated Kneser-Ney models from each language's distinct windows and their counts."""
    languages = sorted(grams)
    alphabet = len(np.unique(np.concatenate([windows[:, -1] for windows, _ in grams.values()])))
    models = LanguageModels(languages, [], [], [], [], np.full(len(languages), -np.log(alphabet + 1), np.float32))
    for length in range(1, order + 1):
        by_language = []
        for language in languages:
            windows, counts = grams[language]
            if length < order:
                # A shorter n-gram counts by the different characters that come before it.
                longer = np.unique(windows[:, order - length - 1 :], axis=0)
                windows, counts = np.unique(longer[:, 1:], axis=0, return_counts=True)
            contexts, which = np.unique(gram_keys(windows[:, :-1]), return_inverse=True)
            singles, doubles = np.sum(counts == 1), np.sum(counts == 2)
            discount = singles / (singles + 2 * doubles) if singles and doubles else 0.5
            totals = np.bincount(which, weights=counts)
            weights = discount * np.bincount(which) / totals
            by_language.append((windows, (counts - discount) / totals[which], weights[which], contexts, weights))
        models.contexts.append(np.unique(np.concatenate([x[3] for x in by_language])))
        table = np.zeros((len(models.contexts[-1]), len(languages)), np.float32)
        for column, (*_, contexts, weights) in enumerate(by_language):
            table[np.searchsorted(models.contexts[-1], contexts), column] = np.log(weights)
        models.weights.append(table)
        union = np.unique(np.concatenate([x[0] for x in by_language]), axis=0)
        keys = gram_keys(union)
        lower = np.exp(models.log_chances(union, length - 1))
        chances = np.exp(models._weights(union)) * lower
        for column, (windows, share, *_) in enumerate(by_language):
            places = np.argsort(keys)[np.searchsorted(np.sort(keys), gram_keys(windows))]
            chances[places, column] += share
        models.grams.append(np.sort(keys))
        models.chances.append(np.log(chances[np.argsort(keys)]).astype(np.float32))
    return models


def calibrate(models: LanguageModels, truth: np.ndarray, entropies: np.ndarray, sizes: np.ndarray) -> None:
    """Set what texts of each language look like, and how sure a lead in cross-entropy makes.

    Texts that fit another language better may be mislabelled, so they don't widen a language's limit.
    """
    right = np.searchsorted(models.languages, truth)
    own = entropies[np.arange(len(right)), right]
    models.expected, models.limits = np.full(len(models.languages), np.inf), np.full(len(models.languages), np.inf)
    fits = entropies.argmin(axis=1) == right
    for column in np.unique(right[fits]):
        mine = fits & (right == column)
        models.expected[column] = np.median(own[mine])
        surplus = (own[mine] - models.expected[column]) * np.sqrt(np.minimum(sizes[mine], SETTLED_CHARS))
        models.limits[column] = max(np.quantile(surplus, SPREAD_SHARE, method="lower") * TOLERANCE, 1.0)
    trials = 2.0 ** np.arange(-2, 8)
    losses = [-np.log(confidences(entropies, sizes, trial)[np.arange(len(right)), right] + 1e-9).mean() for trial in trials]
    models.sharpness = float(trials[int(np.argmin(losses))])


def confidences(entropies: np.ndarray, sizes: np.ndarray, sharpness: float) -> np.ndarray:
    lead = (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(np.minimum(sizes, SETTLED_CHARS))[:, None] * sharpness
    chances = np.exp(-np.minimum(lead, 500))
    return chances / chances.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, fitted_chars: int = FITTED_CHARS, calibration_chars: int = CALIBRATION_CHARS) -> LanguageModels | None:
    """Models of every language in `labelled` (doc_id, text, lang), or None without any labelled text.

    Each language gives a sample of whole documents, chosen by a hash of
    doc_id, of about `fitted_chars` + `calibration_chars` characters.  That bounds
    the models' size, so they can be handed to every task.
    """
    known = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    wanted = fitted_chars + calibration_chars
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30) * F.greatest(F.col("chars") / wanted, F.lit(1.0))
    # one row for each language, as in the models themselves, so no text is moved
    sampled = known.join(F.broadcast(sizes), "lang").withColumn("draw", draw).filter(F.col("draw") < 1)
    sample = materialize(sampled.select("lang", "text", (F.col("draw") >= fitted_chars / wanted).alias("held")), "language-sample")
    letters = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            windows, bounds = letter_windows(texts, letters)
            names = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            for name in set(names.tolist()):
                own, counts = np.unique(windows[(names == name)[owner]], axis=0, return_counts=True)
                yield pa.record_batch({"lang": pa.array([name] * len(own), pa.string()), "gram": pa.array([x.tobytes() for x in own], pa.binary()), "count": counts})

    counted = sample.filter(~F.col("held")).mapInArrow(count, "lang string, gram binary, count long")
    found = counted.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    if found.empty:
        return None
    models = fit_models({
        lang: (np.frombuffer(b"".join(map(bytes, rows["gram"])), np.uint32).reshape(-1, ORDER), rows["count"].to_numpy())
        for lang, rows in found.groupby("lang")
    })

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            entropies, sizes, has_letter = models.entropies(texts, letters)
            rows = pa.record_batch({"lang": batch.column("lang"), "entropies": pa.array(entropies.tolist(), pa.list_(pa.float64())), "size": sizes})
            yield rows.filter(pa.array(has_letter & np.isin(batch.column("lang").to_pylist(), models.languages)))

    seen = sample.filter("held").mapInArrow(measure, "lang string, entropies array<double>, size long").toPandas()
    if len(seen):
        calibrate(models, seen["lang"].to_numpy(str), np.stack(seen["entropies"]), seen["size"].to_numpy())
    return models


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred`, `score` and `rejected`.

    `lang_pred` is the most likely language, or ``und`` for texts without a
    letter (null and empty ones too) and without models; `score` is its
    probability among the known languages, 0 for ``und``.  `rejected` marks ``und``
    and texts unlike all known languages.  Other columns are kept; those with
    these three names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}).schema
    if models is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})
    letters = letter_table()
    names = np.array([*models.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text):
            entropies, sizes, has_letter = models.entropies(texts, letters)
            best = entropies.argmin(axis=1)
            score = confidences(entropies, sizes, models.sharpness).max(axis=1)
            rejected = ~has_letter
            if models.limits is not None:
                surplus = (entropies.min(axis=1) - models.expected[best]) * np.sqrt(np.minimum(sizes, SETTLED_CHARS))
                rejected = rejected | (surplus > models.limits[best])
            yield (batch.append_column("lang_pred", pa.array(names[np.where(has_letter, best, len(models.languages))], pa.string()))
                   .append_column("score", pa.array(np.where(has_letter, score, 0.0)))
                   .append_column("rejected", pa.array(rejected)))

    return kept.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learnt from the labelled ones that aren't held out."""
    rows = docs.select("doc_id", "text", "lang").withColumn("held_out", held_out())
    models = train(rows.filter(~F.col("held_out")))
    return identify(rows.drop("lang"), models).select("doc_id", "held_out", "lang_pred", "score", "rejected")
