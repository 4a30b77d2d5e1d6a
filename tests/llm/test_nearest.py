import random

import numpy as np
import pytest

from biblioscope.llm import nearest


def expected(rows, queries, k):
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_per_tree", [20_000, 90])
def test_same_as_scoring_every_row(spark, monkeypatch, rows_per_tree):
    monkeypatch.setattr(nearest, "TREE_ROWS", rows_per_tree)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 10)
    monkeypatch.setattr(nearest, "LEAF", 8)
    monkeypatch.setattr(nearest, "PIVOTS", 20)
    rng = random.Random(4)
    spots = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(spots)]) for i in range(500)] + [(i, spots[0]) for i in range(500, 800)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = nearest.quantize(table, "embedding", 256)
    got = nearest.top_products(whole, whole.filter("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == expected(rows, range(0, 800, 50), 5)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (None, [1.0, 1.0]), (4, [float("inf"), 1.0]), (5, [0.5, 2.0]), (6, [0.5, -2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = nearest.quantize(table, "embedding", 256)
    got = nearest.top_products(whole, whole.filter("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, 256 * 128), (0, 2, 6, 256 * 128)]
    assert nearest.top_products(whole.limit(0), whole).count() == 0


def test_large_products_are_exact():
    a, b = np.array([[2**30 + 1, 3]]), np.array([[2**30 - 1, 5]])
    assert nearest.products(a, b)[0, 0] == (2**30 + 1) * (2**30 - 1) + 15
