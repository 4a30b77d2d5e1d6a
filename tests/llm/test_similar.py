import random

import pytest

from biblioscope.llm import similar
from biblioscope.operators.components import connected_components


def sets_of(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Components and link counts by comparing every pair."""
    sets = [sets_of(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), smallest[find(i)], links[i]) for i, (doc_id, _) in enumerate(rows)}


def copies_with_edits(seed, bases=12, copies=14):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(bases):
        base = rng.choices(words, k=rng.choice([3, 6, 20, 80, 300]))
        for _ in range(copies):
            text = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            texts.append(" ".join(text) + rng.choice(["", "\n", " end"]))
    texts += ["", "  ", "One TWO", "one two", "ÀB c", "àb c"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("cell", [similar.CELL_SHINGLES, 700])
def test_same_links_as_comparing_every_pair(spark, monkeypatch, cell):
    monkeypatch.setattr(similar, "CELL_SHINGLES", cell)
    rows = copies_with_edits(cell)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar.join_similar(docs).collect()}
    want = expected(rows)
    assert got == want
    alone = {r.doc_id: r.component_id for r in similar.join_similar(docs, count_links=False).collect()}
    assert alone == {doc_id: component for doc_id, (_, component, _) in want.items()}


def test_parts_of_a_large_group_are_sent_in_proportion(spark, monkeypatch):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    edits = [" ".join(base[:i] + ["x"] + base[i + 1 :]) for i in rng.sample(range(200), 160)]
    monkeypatch.setattr(similar, "CELL_SHINGLES", 4000)
    sent = []
    compare = similar.compare_documents
    monkeypatch.setattr(similar, "compare_documents", lambda known, meetings: sent.append(
        meetings.selectExpr("inline(meetings)").selectExpr("max(parts)", "sum(size(cells)) / count(*)").first()) or compare(known, meetings))
    docs = spark.createDataFrame(list(enumerate(edits)), "doc_id long, text string")
    assert {r.component_id for r in similar.join_similar(docs, count_links=False).collect()} == {0}
    assert sent[0][0] > 10 and sent[0][1] < 2.5


def test_rest_of_a_large_group_meets_all_of_it(spark, monkeypatch):
    monkeypatch.setattr(similar, "CELL_SHINGLES", 20)
    rows = [(i, 10, 1, [(7, 4, i % 4, [])]) for i in range(12)] + [(i, 10, 1, [(8, 1, 0, [])]) for i in (20, 21)]
    meetings = spark.createDataFrame(rows, f"doc_id long, n_shingles long, copies long, meetings {similar.MEETINGS}")
    linked = spark.createDataFrame([(i, 0) for i in range(7)] + [(8, 7), (7, 7)], "node long, component long")
    cells = {}
    for row in similar.meetings_of_rest(meetings, linked).selectExpr("doc_id", "inline(meetings)").collect():
        assert row.group == 7 and len(set(row.cells)) == len(row.cells)
        for cell in row.cells:
            cells.setdefault(cell, set()).add(row.doc_id)
    for i in range(12):
        for j in range(7, 12):
            assert any({i, j} <= members for members in cells.values()), (i, j)


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "y"), (None, None, "y"), (2, None, None), (3, text + " " + "long text " * 40000, "z"), (4, text, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in similar.join_similar(docs).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (1, 1, 2), (1, 1, 2), (2, 2, 0), (3, 3, 0), (4, 1, 2)]
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 2, 3]
    assert similar.join_similar(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (1, "a b c d e f"), (1, None), (2, "a b c d e f"), (3, "a b c d e f")]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, ""), (1, "a b c d e f"), (1, "g h i j k l"), (2, "a b c d e f")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(59, 300), (400, 400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [*range(5, 60), 300]}}


def test_filter_keeps_all_wanted_and_few_others(spark):
    docs = spark.range(-1000, 30000).selectExpr("id as doc_id", "'x' as text").union(spark.sql("select null, 'x'"))
    wanted = {x for x in range(-1000, 30000) if x % 7 == 0}
    got = {r.doc_id for r in similar.drop_most_others(docs, spark.createDataFrame([(x,) for x in wanted], "doc_id long")).collect()}
    assert wanted <= got and len(got) < len(wanted) + 100
