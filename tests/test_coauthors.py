"""Author pairs against a plain count of every publication's pairs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from biblioscope.operators import coauthors


def plain_top(rows, k):
    pairs = Counter(p for _, names in rows for p in itertools.combinations(sorted({n for n in names or [] if n and n != "Unknown"}), 2))
    return sorted(((a, b, n) for (a, b), n in pairs.items()), key=lambda x: (-x[2], x[0], x[1]))[:k]


@pytest.mark.parametrize("busiest", [1, 5, 2000])
def test_equals_a_plain_count(spark, busiest):
    rng = random.Random(busiest)
    people = [f"Author {i}" for i in range(60)] + ["É", "é", " padded ", "Z", "𝒜", "Unknown", "", None]
    rows = [(i, rng.choices(people, weights=[1 / (1 + n) for n in range(len(people))], k=rng.randrange(0, 9))) for i in range(400)]
    rows += [(1000, None), (1001, []), (1002, ["Alone"]), (1003, ["Twice", "Twice"])]
    table = spark.createDataFrame(rows, "seq long, authors array<string>")
    got = coauthors.top_coauthors(coauthors.publication_authors(table), 20, busiest)
    assert list(map(tuple, got.collect())) == plain_top(rows, 20)
    assert coauthors.top_coauthors(coauthors.publication_authors(table.limit(0))).count() == 0


def test_a_list_of_thousands_is_counted_whole_and_in_parts(spark):
    names = [f"Member {i:04}" for i in range(2500)]
    rows = [(1, names), (2, names[:70]), (3, names[100:165]), (4, names[:3])]
    links = coauthors.publication_authors(spark.createDataFrame(rows, "seq long, authors array<string>"))
    pairs = coauthors.count_pairs(links)
    expected = sum(len(names) * (len(names) - 1) // 2 for _, names in rows)
    assert pairs.agg(F.sum("publications")).first()[0] == expected
    assert list(map(tuple, coauthors.top_coauthors(links, 5).collect())) == plain_top(rows, 5)
