"""Reports that only read what is new, against the same reports over the whole store."""

import math
import random
from collections import Counter

import pytest

from biblioscope import schema
from biblioscope.operators import approx, reports
from biblioscope.plans import jobs, summaries
from biblioscope.sources import io
from biblioscope.sources.tables import read_table, scratch_dir


def check_reports(spark, store, summary):
    base = reports.analysis_base(io.read_store(spark, store))
    table = summaries.read_summary(spark, summary, "totals")
    got, want = summaries.publications_by_year(table).collect(), reports.publications_by_year(base).collect()
    assert [(r.year, r["count"]) for r in got] == [(r.year, r["count"]) for r in want]
    assert [r.avg_citations for r in got] == [pytest.approx(r.avg_citations) if r.avg_citations is not None else None for r in want]
    assert summaries.temporal_evolution(table).collect() == reports.temporal_evolution(base).collect()
    check_sketches(base, *[summaries.read_summary(spark, summary, name) for name in ("author_counts", "distinct_authors", "citations")])


def check_sketches(base, counts, distinct, citations):
    rows = base.select("year", "authors", "citations").collect()
    mentions = Counter(name for r in rows for name in r.authors or [])
    total, top = sum(mentions.values()), {r.author: r.estimate for r in approx.top_authors(counts).collect()}
    assert len(top) <= 20 and all(abs(n - mentions[name]) <= 0.001 * total for name, n in top.items())
    limit = sorted(mentions.values(), reverse=True)[:20][-1] if mentions else 0
    assert all(name in top for name, n in mentions.items() if n > limit + 0.002 * total)
    names, values = {}, {}
    for r in rows:
        names.setdefault(r.year, set()).update(n for n in r.authors or [] if n is not None)
        if r.citations is not None:
            values.setdefault(r.year, []).append(r.citations)
    found = {r.year: r.distinct_authors for r in approx.distinct_authors_by_year(distinct).collect()}
    assert found.keys() == names.keys() and all(abs(n - len(names[y])) <= 0.05 * len(names[y]) for y, n in found.items())
    found = {r.year: r for r in approx.citation_percentiles_by_year(citations).collect()}
    assert found.keys() == values.keys()
    for year, row in found.items():
        ordered = sorted(values[year])
        for q, value in zip(approx.QUANTILES, (row.p50, row.p90, row.p99)):
            first, last = ordered.index(value) + 1, len(ordered) - ordered[::-1].index(value)
            aim, slack = math.ceil(round(q * len(ordered), 6)), 0.01 * len(ordered)
            assert first - slack <= aim <= last + slack


def test_several_batches_a_replay_and_a_merge(spark, sf001):
    store, summary = scratch_dir(spark, "store"), scratch_dir(spark, "summary")
    io.seed_store(read_table(spark, sf001, "publications"), store)
    raw = read_table(spark, sf001, "raw_items")
    assert summaries.refresh_summary(spark, store, summary) and not summaries.refresh_summary(spark, store, summary)
    for part in range(3):
        jobs.ingest_batch(raw.filter(f"pmod(xxhash64(seq), 3) = {part}"), store, part)
        if part == 1:  # the next refresh meets one folder with old and new rows
            io.merge_commits(spark, store)
        if part != 0:
            assert summaries.refresh_summary(spark, store, summary)
    jobs.ingest_batch(raw.filter("pmod(xxhash64(seq), 3) = 1"), store, 1)
    assert not summaries.refresh_summary(spark, store, summary)
    check_reports(spark, store, summary)


def test_small_years_are_exact_and_odd_rows_count(spark):
    rng = random.Random(5)
    rows = [(2000 + n, "X", rng.choice([None, *range(9)]), rng.choices(["A", "B", None, "Unknown"], k=rng.randrange(4))) for n in range(40) for _ in range(n)]
    rows += [(1990, "X", None, None), (1991, "X", 3, []), (None, "X", 3, ["C"]), (1991, None, 3, ["C"])]
    base = reports.analysis_base(spark.createDataFrame(rows, "year int, country string, citations int, authors array<string>"))
    check_sketches(base, approx.author_counts(base), approx.distinct_authors(base), approx.citations(base))


def test_an_empty_store(spark):
    base = reports.analysis_base(spark.createDataFrame([], schema.STORE))
    for name, (make, merge) in summaries.TABLES.items():
        assert merge(make(base).unionByName(make(base))).count() <= 1, name
    assert approx.approx_top_authors(base).count() == 0
