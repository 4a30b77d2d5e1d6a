"""Title prefixes against a comparison with every earlier title."""

import random

import pytest
from pyspark.sql import functions as F

from biblioscope.operators import ingest


def plain_flags(rows, n):
    flags, earlier = {}, []
    for seq, title in sorted(rows):
        title = title.lower() if title is not None else None
        flags[seq] = bool(title) and any(x.startswith(title[:n]) for x in earlier)
        if title is not None:
            earlier.append(title)
    return flags


@pytest.mark.parametrize("seed, n", [(1, 4), (2, 6), (3, 30), (4, 1)])
def test_equals_comparing_all_pairs(spark, seed, n):
    # Two letters and short titles: most titles begin others, across many small ranges.
    rng = random.Random(seed)
    rows = [(i, "".join(rng.choices("aAbé𝒜 ", weights=[6, 2, 4, 1, 1, 1], k=rng.randrange(0, 9)))) for i in range(500)]
    rows += [(i, rng.choice(["aa", "a", None, "", "A shared title of more than thirty letters", "a shared title"])) for i in range(500, 900)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "seq long, title string").repartition(7)
    got = {r.seq: r.flagged for r in ingest.flag_title_prefix_matches(table, n).collect()}
    assert got == plain_flags(rows, n)


def test_a_prefix_over_several_ranges(spark):
    rows = [(9000, "ab")] + [(i, f"ab{i:04}") for i in range(3000, 5000)] + [(7, "ac"), (2, "ab9")]
    got = {r.prefix: r.first_seq for r in ingest.earliest_titles(spark.createDataFrame([(t, s) for s, t in rows], "prefix string, seq long"), 30).collect()}
    assert got["ab"] == 2 and got["ac"] == 7 and got["ab3000"] == 3000


def test_an_empty_table(spark):
    assert ingest.flag_title_prefix_matches(spark.createDataFrame([], "seq long, title string").filter(F.lit(True))).count() == 0
