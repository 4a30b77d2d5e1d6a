"""Ingest, store, warehouse and approximate reports over the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from biblioscope.operators import approx, ingest, reports, warehouse
from biblioscope.plans import catalog, jobs
from biblioscope.sources import io
from biblioscope.sources.tables import read_table, scratch_dir


def test_ingest_counts_and_replay(spark, sf001):
    raw = read_table(spark, sf001, "raw_items")
    store = scratch_dir(spark, "test-store")
    io.seed_store(read_table(spark, sf001, "publications"), store)
    out = jobs.ingest_batch(raw, store, 1)
    stats = ingest.ingest_stats(out).first()
    assert stats.inserted + stats.duplicate + stats.invalid == stats.total == raw.count()
    assert io.read_store(spark, store).count() == 700 + stats.inserted
    # a replay of the same batch id reaches the same outcomes and adds nothing
    again = jobs.ingest_batch(raw, store, 1)
    assert sorted(again.collect()) == sorted(out.collect())
    assert io.read_store(spark, store).count() == 700 + stats.inserted
    # a second run as a new batch makes every valid item a duplicate
    second = jobs.ingest_batch(raw, store, 2)
    assert second.filter(F.col("outcome") == "inserted").count() == 0
    assert second.filter(F.col("outcome") == "invalid").count() == stats.invalid


def test_ingest_in_two_batches_equals_one(spark, sf001):
    raw = read_table(spark, sf001, "raw_items")
    whole = {r.seq: r.outcome for r in catalog.ingest_batch(spark, sf001).collect()}
    cut = raw.agg(F.percentile_approx("seq", 0.5)).first()[0]
    store = scratch_dir(spark, "test-store")
    io.seed_store(read_table(spark, sf001, "publications"), store)
    first = jobs.ingest_batch(raw.filter(F.col("seq") <= cut), store, 1)
    second = jobs.ingest_batch(raw.filter(F.col("seq") > cut), store, 2)
    parts = {r.seq: r.outcome for r in first.unionByName(second).collect()}
    assert parts == whole


def test_reports_after_ingest_equal_store_report(spark, sf001):
    a = catalog.reports_after_ingest(spark, sf001).collect()
    out, store = catalog._ingested(spark, sf001)
    b = reports.publications_by_year(reports.analysis_base(io.read_store(spark, store))).collect()
    assert a == b


def test_warehouse_invariants(spark, sf001):
    tables = warehouse.build_star(read_table(spark, sf001, "publications"))
    checks = {(r.table, r.rule): r.violations for r in warehouse.check_star(tables).collect()}
    assert all(v == 0 for (t, rule), v in checks.items() if rule != "length")
    assert tables["f_publications"].count() == catalog.analysis_base(spark, sf001).count()
    by_year = {r.year: r["count"] for r in catalog.publications_by_year(spark, sf001).collect()}
    summary = {r.annee: r.publications for r in warehouse.star_summary(tables).collect()}
    assert by_year == summary


def test_surrogate_keys_have_gaps(spark):
    # three made-up store rows: a repeated year, a city with two coordinates,
    # a repeated author and 'Unknown'
    store = spark.createDataFrame(
        [(1, "a", 2020, "X", "c1", ["A", "A", "Unknown"], 1.0, 1.0),
         (2, "b", 2020, "X", "c1", [], 2.0, 2.0),
         (3, "c", 2021, "X", None, ["B"], None, None)],
        "seq bigint, title string, year int, country string, city string, authors array<string>, "
        "latitude double, longitude double")
    tables = warehouse.build_star(store)
    assert sorted(tuple(r) for r in tables["d_temps"].collect()) == [(1, 2020), (3, 2021)]
    geo = {(r.pays, r.ville): (r.id_geo, r.latitude) for r in tables["d_geographie"].collect()}
    assert geo == {("X", "c1"): (1, 1.0), ("X", "Inconnu"): (3, 0.0)}
    assert sorted(tuple(r) for r in tables["d_auteurs"].collect()) == [(1, "A"), (3, "B")]
    assert sorted(tuple(r) for r in tables["f_publications_auteurs"].collect()) == [(1, 1), (3, 3)]


def test_approximate_bounds(spark, sf001):
    base = catalog.analysis_base(spark, sf001)
    mentions = base.select(F.explode("authors").alias("author"))
    m = mentions.count()
    exact = {r.author: r["count"] for r in mentions.groupBy("author").count().collect()}
    top = approx.approx_top_authors(base).collect()
    assert len(top) <= 20
    assert all(abs(r.estimate - exact[r.author]) <= 0.001 * m for r in top)
    kth = sorted(exact.values(), reverse=True)[19]
    must = {a for a, c in exact.items() if c > kth + 0.002 * m}
    assert must <= {r.author for r in top}
    distinct = {r.year: r.distinct_authors for r in approx.approx_distinct_authors_by_year(base).collect()}
    truth = {r.year: r.n for r in base.select("year", F.explode_outer("authors").alias("a"))
             .groupBy("year").agg(F.countDistinct("a").alias("n")).collect()}
    assert all(abs(distinct[y] - truth[y]) <= 0.05 * truth[y] for y in truth)
    pct = approx.approx_citation_percentiles_by_year(base).collect()
    for r in pct:
        vals = sorted(x.citations for x in base.filter((F.col("year") == r.year) & F.col("citations").isNotNull())
                      .select("citations").collect())
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_export_round_trip(spark, sf001):
    pubs = read_table(spark, sf001, "publications")
    back = catalog.export_store_jsonl(spark, sf001)
    assert sorted(back.collect()) == sorted(pubs.collect())


def test_run_reports_files(spark, sf001):
    out = scratch_dir(spark, "test-reports")
    summary, stats, counts = jobs.run_reports(read_table(spark, sf001, "publications"), out)
    first = jobs.latest_version(spark, out)
    jobs.run_reports(read_table(spark, sf001, "publications"), out)
    out = jobs.latest_version(spark, out)
    assert out > first
    rows = {r.report: r.rows for r in summary.collect()}
    assert len(rows) == 11 and rows["global_data"] == counts.first().analysed
    import json
    by_year = json.loads("".join(r.value for r in spark.read.text(f"{out}/publications_by_year.json",
                                                                    wholetext=True).collect()))
    assert [d["year"] for d in by_year] == [r.year for r in catalog.publications_by_year(spark, sf001).collect()]
    labs = json.loads(spark.read.text(f"{out}/top_laboratories.json", wholetext=True).first().value)
    assert len(labs) == rows["top_laboratories"] and set(labs[0]) == {"laboratory", "publications"}


def test_export_lines_job(spark, tmp_path):
    # made-up export lines, including a truncated line, an array line and an empty line
    lines = ['{"_id": {"$oid": "a1"}, "title": "T", "authors": "X, Y", "year": 2021.0, "citations": "3",'
             ' "scraped_at": {"$date": "2025-01-02T03:04:05.678Z"}}',
             '{"_id": {"$oid": "a2"}, "year": 0, "latitude": -33.2900, "authors": ["A", "B"]',
             '[{"_id": {"$oid": "a3"}}]', '', '{"year": "2019.0", "longitude": "20.5"}']
    src = tmp_path / "exports.jsonl"
    src.write_text("\n".join(lines) + "\n")
    from biblioscope.sources.tables import scratch_dir
    out = scratch_dir(spark, "test-exports")
    parsed = jobs.read_exports(io.export_lines(spark, str(src)), f"{out}/items", f"{out}/rejects")
    rows = {r.line_no: r for r in parsed.collect()}
    assert [rows[i].status for i in range(1, 6)] == ["ok", "reject", "reject", "reject", "ok"]
    assert rows[1].authors == ["X, Y"] and rows[1].year == "2021" and rows[1].citations == "3"
    assert str(rows[1].scraped_at) == "2025-01-02 03:04:05.678000"
    assert rows[5].year == "2019.0" and rows[5].longitude == "20.5" and rows[5].title is None
    rejects = spark.read.parquet(f"{out}/rejects").orderBy("line_no").collect()
    assert [r.line_no for r in rejects] == [2, 3, 4]


def test_title_prefix_flags_brute_force(spark, sf001):
    got = {r.seq: r.flagged for r in catalog.flag_title_prefix_matches(spark, sf001).collect()}
    from biblioscope.operators import quality
    rows = (read_table(spark, sf001, "raw_items").select("seq", quality.clean_title(F.col("title")).alias("t"))
            .orderBy("seq").collect())
    earlier = []
    for r in rows:
        t = r.t.lower() if r.t is not None else None
        want = bool(t) and any(e.startswith(t[:30]) for e in earlier)
        assert got[r.seq] == want, r.seq
        if t is not None:
            earlier.append(t)


def test_crawl_coverage_matches_parts(spark, sf001):
    cov = catalog.crawl_coverage_by_term(spark, sf001).collect()
    assert sum(r.items for r in cov) <= catalog.extract_listings(spark, sf001).count()
    pages = read_table(spark, sf001, "listing_pages")
    terms = {r.term for r in read_table(spark, sf001, "search_terms").collect()}
    assert sum(r.pages for r in cov) == pages.filter(F.col("keyword").isin(*terms)).count()
    by_kw = {r.keyword: r["count"] for r in catalog.extract_listings(spark, sf001).groupBy("keyword").count().collect()}
    assert {r.term: r.items for r in cov if r.items} == {k: v for k, v in by_kw.items() if k in terms}


def test_json_array_round_trip(spark, sf001):
    out = scratch_dir(spark, "test-array")
    report = catalog.top_authors(spark, sf001)
    io.write_json_array(report, f"{out}/top_authors.json")
    back = io.read_records_json(spark, f"{out}/top_authors.json", report.schema)
    assert back.collect() == report.collect()
    import pytest
    with pytest.raises(FileNotFoundError):
        io.read_records_json(spark, f"{out}/missing.json", report.schema)


def test_export_line_numbers_across_splits(spark, tmp_path):
    # made-up lines; small splits force one file to be read by many tasks
    src = tmp_path / "many.jsonl"
    src.write_text("".join(f'{{"n": {i}, "pad": "{"x" * (i % 7)}"}}\n' for i in range(1, 301)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = io.export_lines(spark, str(src)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    import json
    assert sorted(r.line_no for r in rows) == list(range(1, 301))
    assert all(json.loads(r.line)["n"] == r.line_no for r in rows)
