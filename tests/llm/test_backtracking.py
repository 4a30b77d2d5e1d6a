"""The encoder against the tokenizers library, on the same vocabulary file."""

import hashlib
import os
import pickle
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from biblioscope.llm import backtracking

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PUBLIC = Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return backtracking.read_vocabulary(spark, f"file://{FILE}")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return backtracking.BacktrackingEncoder(vocabulary)


def check(encoder, texts):
    got = encoder.encode([x.encode() for x in texts])
    assert [x.tolist() for x in got] == [x.ids for x in PUBLIC.encode_batch(texts, add_special_tokens=False)]


def test_odd_texts(encoder):
    check(encoder, [
        "", "a", " ", "they're'd  x", "tab\t\tx", "end  ", "日本語 テキスト", "🙂🙂 x🙂", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 50,
        "a<|endoftext|>b  <|endoftext|>  c", "<|endoftext|>", "<|endoftext|><|endoftext|> ", "<|endoftext|", "\x00\x1c\x85 　 ﻿",
        " " * 3000 + "x", "=" * 777, "antidisestablishmentarianism" * 9, "0" * 500,
    ])


def test_every_character_is_classified_alike(encoder):
    characters = [chr(x) for x in range(0x110000) if not 0xD800 <= x < 0xE000]
    check(encoder, ["".join(f"a{x}1{x}.{x} {x}" for x in characters[low:low + 4000]) for low in range(0, 0x30000, 4000)])


def test_random_words(encoder):
    # Few letters make long runs of overlapping entries, so tokens are often taken back.
    rng = random.Random(5)
    check(encoder, ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for letters in ("abe", "ein", "the", "-=", "aA", "äöü", "stream") for _ in range(800)])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'streвvmld1.! é<|>"), st.characters(exclude_categories=["Cs"])), max_size=40), min_size=1, max_size=5))
def test_random_texts(encoder, texts):
    check(encoder, texts)


def test_time_grows_with_length(encoder):
    piece = ("ab" * 40 + "ba" * 30).encode() * 2000
    calls = 0

    class Counted(backtracking.CompatiblePairs):
        def __getitem__(self, pair):
            nonlocal calls
            calls += 1
            return super().__getitem__(pair)

    fits = encoder.fits
    encoder.fits = Counted(fits.made, fits.parts, fits.joined)
    try:
        ids = encoder.encode_piece(piece)
    finally:
        encoder.fits = fits
    assert calls < 10 * len(piece) and sum(encoder.lengths[x] for x in ids) == len(piece)


def test_round_trip_with_odd_rows(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "héllo wörld " * 3000, None), (4, "a'll<|endoftext|>", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = backtracking.decode_documents(backtracking.encode_documents(docs, vocabulary), vocabulary).collect()
    assert sorted((r.decoded, r.token_ids) for r in got) == sorted((x or "", PUBLIC.encode(x or "", add_special_tokens=False).ids) for _, x, _ in rows)
    want = sorted((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((x or "").encode()).hexdigest())
                  for _, x, _ in rows for ids in [PUBLIC.encode(x or "", add_special_tokens=False).ids])
    assert sorted(tuple(r)[1:] for r in backtracking.token_digests(docs, vocabulary).collect()) == want
    assert backtracking.token_digests(docs.limit(0), vocabulary).count() == 0


def test_ids_outside_the_vocabulary_are_an_error(vocabulary):
    decoder = backtracking.OffsetDecoder(vocabulary)
    with pytest.raises(ValueError, match="outside"):
        decoder.decode(np.array([60000]), np.array([0, 1]))
    assert decoder.decode(np.zeros(0, int), np.array([0, 0])) == [""]


def test_tokenizers_of_another_kind_are_refused():
    definition = {"model": {"type": "WordPiece"}, "added_tokens": [], "normalizer": None}
    with pytest.raises(ValueError, match="byte-level"):
        backtracking.Vocabulary(definition)


def test_a_copy_encodes_alike(vocabulary):
    copy = pickle.loads(pickle.dumps(backtracking.BacktrackingEncoder(vocabulary)))
    check(copy, ["Copies of an encoder reach every task.", " restlessnesses"])
