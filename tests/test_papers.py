"""Merged paper versions and crawl states against plain Python versions."""

from pyspark.sql import functions as F

from biblioscope import schema
from biblioscope.operators import extract, papers
from biblioscope.plans import catalog
from biblioscope.sources.tables import read_table


def plain_papers(items):
    """Papers of (seq, title, doi, year, keyword) rows, joined key by key."""
    parent = {r.seq: r.seq for r in items}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for r in items:
        doi = r.doi if r.doi and not r.doi.startswith("local:") else None
        title = "".join({"İ": "i", "Σ": "σ"}.get(c, c.lower()) for c in r.title)
        for key in (("doi", doi), ("title", title)):
            if key[1]:
                a, b = root(first.setdefault(key, r.seq)), root(r.seq)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for r in sorted(items, key=lambda r: r.seq):
        groups.setdefault(root(r.seq), []).append(r)
    return {
        paper: (len(rows), rows[0].title, next((r.doi for r in rows if r.doi and not r.doi.startswith("local:")), None),
                next((r.year for r in rows if r.year is not None), None), sorted({r.keyword for r in rows if r.keyword is not None}))
        for paper, rows in groups.items()}


def test_merged_papers_equal_a_plain_version(spark, sf001):
    valid = catalog.validate_items(spark, sf001).filter("valid").select("seq")
    items = catalog.clean_items(spark, sf001).select("seq", "title", "year").join(valid, "seq")
    items = items.join(read_table(spark, sf001, "raw_items").select("seq", "doi", "keyword"), "seq").collect()
    got = {r.paper: tuple(r)[1:] for r in catalog.merge_paper_versions(spark, sf001).collect()}
    assert got == plain_papers(items) and max(r[0] for r in got.values()) > 50


def test_papers_of_odd_titles_and_of_no_rows(spark):
    rows = [(1, "ΟΔΟΣ of roads", None), (2, "οδοσ OF ROADS", None), (3, "οδος of roads", None), (4, "İstanbul maps", "local:1"), (5, "istanbul Maps", "local:1"),
            (6, "Other title", "local:1"), (7, "First version", "10.1/x"), (8, "Second version", "10.1/x"), (9, "SECOND VERSION", "")]
    raw = spark.createDataFrame([(seq, title, doi, "arXiv", "2020") for seq, title, doi in rows], "seq long, title string, doi string, source string, year string")
    raw = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.RAW_ITEM.fields])
    assert {r.paper: r["items"] for r in papers.merge_paper_versions(raw).collect()} == {1: 2, 3: 1, 4: 2, 6: 1, 7: 3}
    assert papers.merge_paper_versions(raw.limit(0)).count() == 0


def plain_crawl(terms, pages):
    out = {}
    for term in terms:
        if term.active:
            state = ("complete", None)
            for offset in range(0, 351, 50):
                valid = [p.valid for p in pages if p.keyword == term.term and p.offset == offset]
                if not valid or min(valid) == 0:
                    state = ("dry", None) if valid else ("fetch", offset)
                    break
            out[term.term_id] = state
    return out


def test_crawl_states_equal_a_plain_version(spark, sf001):
    terms, pages = read_table(spark, sf001, "search_terms"), read_table(spark, sf001, "listing_pages")
    yields = extract.page_yield(pages).collect()
    urls = {(r.term_id, r.offset): r.url for r in extract.build_search_plan(terms).collect()}
    for kept in (pages, pages.filter("offset <> 100"), pages.limit(0)):
        ids = {r.page_id for r in kept.select("page_id").collect()}
        got = extract.resume_search_crawl(terms, kept).collect()
        assert {r.term_id: (r.state, r.next_offset) for r in got} == plain_crawl(terms.collect(), [p for p in yields if p.page_id in ids])
        assert all(r.url == urls.get((r.term_id, r.next_offset)) for r in got)


def test_complete_and_dry_crawls(spark, sf001):
    page = extract.page_yield(read_table(spark, sf001, "listing_pages")).filter("valid > 0").first().page_id
    html = read_table(spark, sf001, "listing_pages").filter(F.col("page_id") == page).first().html
    terms = spark.createDataFrame([(1, "full", True), (2, "void", True), (3, "full ", True), (4, "full", False)], "term_id long, term string, active boolean")
    rows = [(i, "full", i * 50, html) for i in range(8)] + [(10, "void", 0, html), (11, "void", 0, None), (12, "void", 50, html)]
    got = extract.resume_search_crawl(terms, spark.createDataFrame(rows, "page_id long, keyword string, offset int, html string"))
    assert {r.term_id: (r.state, r.next_offset) for r in got.collect()} == {1: ("complete", None), 2: ("dry", None), 3: ("fetch", 0)}
