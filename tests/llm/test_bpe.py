"""The encoder against tiktoken, on the same ranks and split pattern."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from biblioscope.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
RANKS = {base64.b64decode(a): int(b) for a, b in map(str.split, open(RANK_FILE))}
PUBLIC = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return bpe.BytePairEncoder(RANKS)


def check(encoder, texts):
    got = encoder.encode([x.encode() for x in texts])
    assert [x.tolist() for x in got] == [PUBLIC.encode_ordinary(x) for x in texts]


def test_split_rules(encoder):
    check(encoder, [
        "", "a", " ", "  ", "it's 's  's\n's we'll've !'s ''s 'sale 're 'r 'v", "they're'd  x", "'", "'s", "x'", "x 'll",
        "a\n\nb", "a \n b", "tab\t\tx", "end  ", "\n", "1234 5 ½ ²", "naïve Straße ñandú", "日本語 テキスト", "🙂🙂 x🙂",
        "<|endoftext|>", "\x1c\x1d a\x85b c d　e", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 50, "'S 'T", "don't",
    ])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'streвvmld1.! é"), st.characters(exclude_categories=["Cs"])), max_size=40), min_size=1, max_size=5))
def test_random_texts(encoder, texts):
    check(encoder, texts)


def test_every_vocabulary_entry_has_its_slot(encoder):
    assert len(set(encoder.whole.index.tolist())) == len(RANKS)
    assert (encoder.whole.find(np.array([1, 2, 3], np.uint64)) == -1).all()


def test_round_trip_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "héllo wörld " * 3000, None), (4, "a'll", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = bpe.decode_documents(bpe.encode_documents(docs, bpe.read_ranks(spark, RANK_FILE)), RANKS).collect()
    assert sorted((bytes(r.decoded).decode(), r.token_ids) for r in got) == sorted(
        (text or "", PUBLIC.encode_ordinary(text or "")) for _, text, _ in rows)
    assert bpe.token_digests(docs.limit(0), RANKS).count() == 0
