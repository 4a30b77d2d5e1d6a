"""First-wins dedup equals a sequential model of the ingest loop."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from biblioscope.operators.ingest import dedup_first_wins, first_wins
from biblioscope.sources.tables import read_table


def sequential(items):
    """Take items in seq order; keep one unless a kept item shares a key."""
    dois, titles, kept = set(), set(), {}
    for seq, d, t in sorted(items):
        dup = (d is not None and d in dois) or (t is not None and t in titles)
        kept[seq] = not dup
        if not dup:
            if d is not None:
                dois.add(d)
            if t is not None:
                titles.add(t)
    return kept


def run(spark, items):
    df = spark.createDataFrame(items, "seq bigint, dkey string, tkey string")
    return {r.seq: r.kept for r in first_wins(df).collect()}


def test_examples(spark):
    # (d1, x), (d2, x), (d2, y) keeps the first and third
    assert run(spark, [(1, "d1", "x"), (2, "d2", "x"), (3, "d2", "y")]) == {1: True, 2: False, 3: True}
    assert run(spark, [(1, "d1", "x"), (2, "d1", "y"), (3, "d2", "y")]) == {1: True, 2: False, 3: True}
    # no keys at all: kept; a chain resolves alternately
    chain = [(i, f"d{(i + 1) // 2}", f"t{i // 2}") for i in range(1, 12)]
    assert run(spark, chain + [(99, None, None)]) == sequential(chain + [(99, None, None)])


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, keys), min_size=1, max_size=25))
def test_equals_sequential_model(spark, pairs):
    items = [(i * 7 % 101 + 1000 * i, d, t) for i, (d, t) in enumerate(pairs)]
    assert run(spark, items) == sequential(items)


def test_on_raw_items(spark, sf001):
    raw = read_table(spark, sf001, "raw_items")
    got = {r.seq: r.kept for r in dedup_first_wins(raw).collect()}
    rows = raw.select("seq", "doi", "title").collect()
    model = sequential([(r.seq, r.doi if r.doi and not r.doi.startswith("local:") else None, r.title)
                        for r in rows])
    assert got == model


def test_repartitioning_changes_nothing(spark, sf001):
    raw = read_table(spark, sf001, "raw_items")
    a = {r.seq: r.kept for r in dedup_first_wins(raw).collect()}
    b = {r.seq: r.kept for r in dedup_first_wins(raw.repartition(5, F.rand(3))).collect()}
    assert a == b


def test_long_revision_chains(spark):
    # two chains of versions, each version sharing its DOI with the next
    # version's title; they settle by pointer jumping after the first round
    chain = [(i, f"d{(i + 1) // 2}", f"t{i // 2}") for i in range(1, 66)]
    other = [(1000 + i, f"e{i // 2}", f"u{(i + 1) // 2}") for i in range(1, 30)]
    items = chain + other
    assert run(spark, items) == sequential(items)
    # a key shared by three items blocks only the chain that reaches it
    wide = [(1, "a", "x"), (2, "b", "x"), (3, "b", "y"), (4, "c", "y"), (5, "c", "z"), (6, "d", "y")]
    assert run(spark, wide) == sequential(wide)
    blocked = chain[:41] + other + [(5000, "d3", "zz"), (5001, None, "t20"), (5002, "e9", None)]
    assert run(spark, blocked) == sequential(blocked)


chain_keys = st.one_of(st.none(), st.integers(0, 12).map(str))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(chain_keys, chain_keys), min_size=3, max_size=30))
def test_chain_like_inputs(spark, pairs):
    items = [(i + 1, None if d is None else "d" + d, None if t is None else "t" + t)
             for i, (d, t) in enumerate(pairs)]
    assert run(spark, items) == sequential(items)
