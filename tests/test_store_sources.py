"""Stores and warehouses fed from exports and article pages, against plain Python versions."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from biblioscope.operators import quality
from biblioscope.plans import catalog, jobs
from biblioscope.sources import io
from biblioscope.sources.tables import read_table, scratch_dir


def local_doi(title):
    return "local:" + str(int(hashlib.md5(title.encode()).hexdigest()[:15], 16))


def outcomes(items, known_dois=(), known_titles=()):
    """(outcome, title, doi) of cleaned items (reason, title, doi) taken one at a time."""
    dois, titles, result = set(known_dois), set(known_titles), []
    for reason, title, doi in items:
        if reason:
            result.append(("invalid", None, None))
            continue
        doi = doi or local_doi(title)
        real = None if doi.startswith("local:") else doi
        known = real in dois or title in titles
        if not known:
            titles.add(title)
            if real:
                dois.add(real)
        result.append(("duplicate" if known else "inserted", title, doi))
    return result


@pytest.fixture(scope="module")
def exported(spark, sf001):
    lines = read_table(spark, sf001, "item_exports")
    parsed = io.parse_export_lines(lines, whole_record=True).filter("status = 'ok'")
    clean = parsed.withColumns({"reason": quality.reject_reason(F.col("title"), F.col("source"), F.col("year")),
                                "clean_title": quality.clean_title(F.col("title")), "clean_year": quality.clean_year(F.col("year"))})
    return lines, sorted(clean.collect(), key=lambda r: (r.file.encode(), r.line_no))


def test_restored_store(spark, exported):
    lines, items = exported
    store, out = scratch_dir(spark, "store-test"), scratch_dir(spark, "store-test")
    got = sorted(jobs.restore_store(lines, store, f"{out}/rejects").collect(), key=lambda r: (r.file.encode(), r.line_no))
    want = outcomes([(r.reason, r.clean_title, r.doi) for r in items])
    # a line that was loaded twice gives equal rows, of which either may come first
    assert sorted((r.file, r.line_no, str((r.outcome, r.title, r.doi))) for r in got) == sorted((r.file, r.line_no, str(w)) for r, w in zip(items, want))
    source = {(r.file, r.line_no): r for r in items}
    for r in got:
        exported_row = source[r.file, r.line_no]
        inserted = r.outcome == "inserted"
        assert (r.keyword, r.country, r.city, r.year) == ((exported_row.keyword, exported_row.country, exported_row.city, exported_row.clean_year) if inserted else (None,) * 4)
    stored = {r.title: r for r in io.read_store(spark, store).collect()}
    assert len(stored) == sum(r.outcome == "inserted" for r in got)
    by_title = {}
    for r, w in zip(items, want):
        if w[0] == "inserted":
            by_title[w[1]] = r
    assert all((s.affiliation, s.institution, s.scraped_at, s.impact_factor) == (by_title[t].affiliation, by_title[t].institution, by_title[t].scraped_at, by_title[t].impact_factor)
               for t, s in stored.items())
    again = jobs.restore_store(lines, store, f"{out}/more", batch_id="again")
    assert again.filter("outcome = 'inserted'").isEmpty()
    assert spark.read.parquet(f"{out}/rejects").count() == lines.count() - len(items)


def test_warehouse_from_exports(spark, sf001, exported):
    _, items = exported
    rows, seen = [], set()
    for r in items:
        text = re.sub(r"\.[0-9]+\Z", "", (r.year or "").strip())
        if (r.file, r.line_no) in seen or r.country is None or not re.fullmatch(r"[+-]?[0-9]+", text, re.ASCII) or abs(int(text)) >= 2**31:
            continue
        seen.add((r.file, r.line_no))
        rows.append((r, int(text)))
    first, want = {}, []
    for number, (r, year) in enumerate(rows, 1):
        keys = [("year", year), ("place", r.country, "Inconnu" if r.city is None else r.city),
                ("keyword", "Non spécifié" if r.keyword is None else r.keyword), ("source", "Autre" if r.source is None else r.source)]
        want.append((number, r.file, r.line_no, "Sans titre" if r.title is None else r.title, *(first.setdefault(k, number) for k in keys), 1))
    got = sorted(map(tuple, catalog.load_warehouse_from_exports(spark, sf001).collect()))
    assert rows and [r[:9] for r in got] == want


def test_article_titles(spark, sf001):
    pages = {r.page_id: r for r in read_table(spark, sf001, "detail_pages").drop("html").collect()}
    details = catalog.extract_detail(spark, sf001).withColumns({
        "reason": quality.reject_reason(F.col("title"), F.col("source"), F.lit(None).cast("string")), "clean": quality.clean_title(F.col("title"))})
    items = sorted((r for r in details.collect() if "document" in pages[r.page_id].url), key=lambda r: (pages[r.page_id].fetched_at, r.page_id))
    known = read_table(spark, sf001, "publications").select("doi", "title").collect()
    want = outcomes([(r.reason, r.clean, None) for r in items], {r.doi for r in known}, {r.title for r in known})
    got = {r.page_id: (r.outcome, r.title, r.doi, r.reason, r.keyword) for r in catalog.detail_to_store(spark, sf001).collect()}
    assert got == {r.page_id: (*w, r.reason, r.keyword) for r, w in zip(items, want)}


def test_links_to_fetch(spark, sf001):
    pages = {r.page_id: r for r in read_table(spark, sf001, "detail_pages").drop("html").collect()}
    listed = {}
    for r in catalog.discover_links(spark, sf001).collect():
        for link in {x if x.startswith("http") else catalog.LIBRARY_HOST + x for x in r.links}:
            listed.setdefault(link, []).append((pages[r.page_id].fetched_at, r.page_id))
    urls = {r.url for r in pages.values()}
    want = {link: (pages[min(seen)[1]].keyword, len(seen), min(seen)[0]) for link, seen in listed.items() if link not in urls}
    got = {r.link: (r.keyword, r.pages, r.first_seen) for r in catalog.links_to_fetch(spark, sf001).collect()}
    assert got == want and got
