import random
import zlib

import numpy as np
import pytest

from biblioscope.llm import language

# Invented languages: each has its own syllables.
SYLLABLES = {"aa": ["the", "ing", "er", "an", "ou"], "bb": ["çe", "eau", "la", "ré", "oi"], "cc": ["ung", "sch", "ei", "ße", "an"]}


def text_of(rng, lang, size):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(size))


def test_chances_sum_to_one():
    letters = language.letter_table()
    rng = random.Random(1)
    grams = {}
    for lang in SYLLABLES:
        windows, _ = language.letter_windows([text_of(rng, lang, 300).encode()], letters)
        grams[lang] = np.unique(windows, axis=0, return_counts=True)
    models = language.fit_models(grams)
    alphabet = np.unique(np.concatenate([x[:, -1] for x, _ in grams.values()]))
    for context in ("the", "\0\0\0", "ung", "zzz"):
        start = [ord(x) for x in context]
        windows = np.array([[*start, symbol] for symbol in alphabet], np.uint32)
        totals = np.exp(models.log_chances(windows)).sum(axis=0)
        # One more symbol's worth is kept for characters never seen.
        assert ((totals > 0.9) & (totals < 1.0001)).all(), (context, totals)


def test_scores_do_not_depend_on_the_batch():
    letters = language.letter_table()
    texts = ["one two".encode(), b"", "... x".encode(), "Éa é".encode()]
    together, bounds = language.letter_windows(texts, letters)
    for i, text in enumerate(texts):
        alone, _ = language.letter_windows([text], letters)
        part = together[bounds[i] : bounds[i + 1]]
        assert (part[: len(alone)] == alone[: len(part)]).all()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [(i, text_of(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(5, 60)), lang, "kept") for i in range(400)]


def test_held_out_accuracy(spark, rows):
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 + 3", "bb", "x"), (1003, "the " * 50000, None, None), (None, "theing er", "aa", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language.predict_languages(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in got if i is not None)
    held = [(got[i].lang_pred, lang) for i, _, lang, _ in rows if got[i].held_out]
    assert len(held) > 40 and sum(a == b for a, b in held) / len(held) > 0.95
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and got[1003].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].rejected for i, *_ in rows) < 4


def test_foreign_text_is_rejected(spark, rows):
    models = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    docs = spark.createDataFrame([(1, "ξψω ζηθ " * 40), (2, rows[0][1])], "doc_id long, text string")
    got = {r.doc_id: r.rejected for r in language.identify(docs, models).collect()}
    assert got == {1: True, 2: False}


def test_odd_calibration_texts_do_not_widen_the_limit():
    # Made-up cross-entropies under "aa" and "bb": 200 texts of "aa", two of "bb" labelled "aa", and one in neither language.
    rng = np.random.default_rng(3)
    usual = np.stack([rng.normal(1.3, 0.05, 200), rng.normal(3.2, 0.05, 200)], axis=1)
    entropies = np.concatenate([usual, [[3.2, 1.3], [3.1, 1.3], [4.3, 4.6]]])
    models = language.LanguageModels(["aa", "bb"], [], [], [], [], np.zeros(2))
    language.calibrate(models, np.array(["aa"] * len(entropies)), entropies, np.full(len(entropies), 400))
    surplus = (entropies[:, 0] - models.expected[0]) * 20
    assert surplus[:200].max() < models.limits[0] < surplus[200:].min()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.predict_languages(docs).count() == 0
