"""Resampling against a plain statement of it, feature by feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from biblioscope.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, seed, longest):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    corpus, wanted = (Counter(bucket(x) for text in texts for x in features(text, longest)[1]) for texts in ([t for _, t in docs], target))
    size, wanted_size = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (wanted_size + 10_000))))
    rows = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(gain(bucket(x)) for x in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((x for x in rows if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    ranks = {x[0]: i + 1 for i, x in enumerate(able[:percent * len(able) // 100])}
    return sorted((x[0], *x[2:], ranks.get(x[0])) for x in rows)


def test_equals_the_plain_statement(spark):
    rng = np.random.default_rng(3)
    words = ["Graph", "naïve", "x1", "日本", "the", "THE", "proof", "lemma", "cat", "dog's", "a-b", "0"]
    text = lambda n: "".join(str(words[i]) + [" ", "\n", ", ", "--"][i % 4] for i in rng.integers(0, len(words), n))
    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(300)] + [(300, None), (301, ""), (302, "... --"), (303, "long " * 40_000), (304, text(30))]
    target = ["graph proof lemma " * 5, None, "The lemma, naïve", ""]
    table = spark.createDataFrame([(i, t, "other", i) for i, t in docs], "doc_id long, text string, weight string, place int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = importance.resample(table, wanted, 10, 2024, longest)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect())) == plain_resample(docs, target, 10, 2024, longest)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 30)] * 20, "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs, 10).count() == 0
    got = importance.resample(docs, docs.limit(0), 10).collect()
    assert len(got) == 20 and sorted(r.rank for r in got if r.rank) == [1, 2]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="ab A-é", max_size=30), min_size=1, max_size=6), st.integers(1, 3), st.sampled_from([0, 1, 7]))
def test_colliding_keys_keep_features_apart(texts, longest, mask):
    runs = importance.word_runs([x.encode() for x in texts], longest)
    table = importance.FeatureTable(runs, key=lambda span: hash(bytes(span)) & mask)
    spans = [runs.data[a:b].decode() for a, b in zip(runs.starts, runs.ends)]
    assert Counter(spans) == Counter(x for text in texts for x in features(text, longest)[1])
    assert len(set(zip(table.slots.tolist(), spans))) == len(set(spans)) == len(set(table.slots.tolist()))
    assert all(table.counts[slot] == spans.count(span) for slot, span in zip(table.slots, spans))
