import random

import pytest

from biblioscope.llm import mixing, sharding


def targets_of(sizes):
    """Share by weight, cut at twice the size, share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while open_ and left > 1e-6:
        unit = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in names)
        open_ -= {s for s in names if target[s] >= 2 * sizes[s]}
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(rng.choice([0, 3, 40, 500, 3000]))), rng.choice(["a", "a", "a", "b", "é", "Z", None])) for i in range(300)]
    return rows + [(None, "no id", "b"), (None, None, "b"), (500, " x\ty ", "single"), (501, "again", "b"), (501, "again", "b")]


def test_targets_and_limits(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_sizes(docs, 4).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows if i is not None}
    sizes = {}
    for _, text, s in rows:
        sizes[s] = sizes.get(s, 0) + len((text or "").split())
    want, taken = targets_of(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        s = source.get(r.doc_id, "b")
        taken[s] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-3
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_sizes(docs.repartition(3), 4).collect()))
    assert mixing.mixed_sizes(docs.limit(0), 4).count() == 0


def test_shards_hold_whole_blocks_of_each_source(spark, rows):
    long = [(2000 + i, "word " * 20_000, "a" if i % 3 else "b") for i in range(60)]
    docs = spark.createDataFrame(rows + long, "doc_id long, text string, source string")
    got = mixing.mixed_sizes(docs, 4).collect()
    slots, targets = {}, {r.source_no: r.target for r in got}
    for r in got:
        assert r.taken == sum(p.n_words for p in r.pieces)
        for p in r.pieces:
            slots.setdefault((r.source_no, p["pass"], p.slot, p.shard), []).append((p.slot_word, p.n_words))
    assert len({key[:3] for key in slots}) == len(slots)
    for parts in slots.values():
        end = 0
        for place, size in sorted(parts):
            assert place == end
            end += size
        assert end <= mixing.BLOCK_WORDS
    for source_no, target in targets.items():
        counts = [sum(key[0] == source_no and key[3] == shard for key in slots) for shard in range(4)]
        # Multinomial counts lie within five standard deviations of an even share.
        mean = sum(counts) / 4
        assert abs(sum(counts) - target / mixing.BLOCK_WORDS) <= 2 * mixing.PASSES
        assert all(abs(n - mean) <= 5 * (mean * 3 / 4) ** 0.5 + 1 for n in counts)
    assert {key[3] for key in slots} == set(range(4))
    assert {p.shard for r in mixing.mixed_sizes(docs, 2).collect() for p in r.pieces} == {0, 1}


def test_mixed_texts_have_the_words_taken(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs, 4)
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixed.collect():
        words = (r.text or "").split()
        assert words
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(words)
    want = {}
    for r in mixing.mixed_sizes(docs, 4).collect():
        want[r.doc_id] = want.get(r.doc_id, 0) + r.taken
    assert taken == {i: n for i, n in want.items() if n}


def test_shards_are_near_equal_and_keep_copies_together(spark, rows):
    copies = [(1000 + i, "copy of one text", "a") for i in range(200)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, size string")
    got = sharding.assign_shards(docs, 5).collect()
    assert len(got) == len(rows) + 200
    sizes, slots = [0] * 5, [[] for _ in range(5)]
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    assert all(sorted(x) == list(range(len(x))) for x in slots)
    assert len({r.shard for r in got if (r.doc_id or 0) >= 1000}) == 1
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0
