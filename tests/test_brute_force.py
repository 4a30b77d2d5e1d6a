"""Queries without reference SQL, against straightforward Python versions."""

import datetime as dt
import json
import urllib.parse

from pyspark.sql import functions as F

from biblioscope.plans import catalog
from biblioscope.sources.tables import read_table


def test_search_plan_urls(spark, sf001):
    terms = read_table(spark, sf001, "search_terms").collect()
    got = {(r.term_id, r.offset): r.url for r in catalog.build_search_plan(spark, sf001).collect()}
    want = {}
    for t in terms:
        if t.active:
            q = urllib.parse.quote_plus(t.term, safe="").replace("~", "%7E")
            for off in range(0, 351, 50):
                want[(t.term_id, off)] = (f"https://arxiv.org/search/?query={q}"
                                          f"&searchtype=all&source=header&start={off}")
    assert got == want


def _loose(v, zero_null=False):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    if isinstance(v, str):
        return v
    if zero_null and v == 0:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return repr(v) if isinstance(v, float) else str(v)


def test_export_lines_against_json_module(spark, sf001):
    got = catalog.read_item_exports(spark, sf001).collect()
    lines = read_table(spark, sf001, "item_exports").collect()
    assert len(got) == len(lines)
    want = {}
    for r in lines:
        try:
            d = json.loads(r.line)
        except ValueError:
            d = None
        want.setdefault((r.file, r.line_no), []).append(d if isinstance(d, dict) else None)
    for g in got:
        d = want[(g.file, g.line_no)][0]
        if d is None:
            assert g.status == "reject"
            continue
        assert g.status == "ok"
        assert g.oid == (d.get("_id") or {}).get("$oid")
        for k in ("title", "doi", "source", "keyword"):
            assert getattr(g, k) == d.get(k), k
        a = d.get("authors")
        assert g.authors == ([a] if isinstance(a, str) else a)
        assert g.year == _loose(d.get("year"), zero_null=True)
        assert g.citations == _loose(d.get("citations"))
        assert g.latitude == _loose(d.get("latitude")) and g.longitude == _loose(d.get("longitude"))
        date = (d.get("scraped_at") or {}).get("$date")
        if isinstance(date, str):
            want_ts = dt.datetime.fromisoformat(date.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
            assert g.scraped_at.replace(tzinfo=None) == want_ts.replace(tzinfo=None)


def test_ingest_against_sequential_model(spark, sf001):
    """Validation and cleaning come from their own (SQL-checked) queries; the
    store lookups and first-wins choice are replayed here one item at a time."""
    reasons = {r.seq: r.reason for r in catalog.validate_items(spark, sf001).collect()}
    titles = {r.seq: r.title for r in catalog.clean_items(spark, sf001).collect()}
    dois = {r.seq: r.doi for r in catalog.fill_local_doi(spark, sf001).collect()}
    store = read_table(spark, sf001, "publications").select("doi", "title").collect()
    known_d = {r.doi for r in store if r.doi is not None}
    known_t = {r.title for r in store if r.title is not None}
    seen_d, seen_t, want = set(), set(), {}
    for seq in sorted(reasons):
        if reasons[seq] is not None:
            want[seq] = ("invalid", None, None)
            continue
        t, d = titles[seq], dois[seq]
        dk = None if d.startswith("local:") else d
        dup = (dk is not None and (dk in known_d or dk in seen_d)) or t in known_t or t in seen_t
        if not dup:
            if dk is not None:
                seen_d.add(dk)
            seen_t.add(t)
        want[seq] = ("duplicate" if dup else "inserted", t, d)
    got = {r.seq: (r.outcome, r.title, r.doi) for r in catalog.ingest_batch(spark, sf001).collect()}
    assert got == want


def test_crawl_to_store_against_sequential_model(spark, sf001):
    """Extracted items (tested on their own) replayed one at a time in arrival
    order against the store, with the equal-weight location draw by DOI."""
    import hashlib

    from biblioscope.functions.text import WS_CHARS

    def collapse(t):
        return " ".join(t.split()) if t is not None else None

    pages = read_table(spark, sf001, "listing_pages").select("page_id", "fetched_at")
    items = (catalog.extract_listings(spark, sf001).join(pages, "page_id")
             .orderBy("fetched_at", "page_id", "position").collect())
    store = read_table(spark, sf001, "publications").select("doi", "title").collect()
    inst = sorted(read_table(spark, sf001, "institutions").collect(), key=lambda r: r.affiliation)
    known_d = {r.doi for r in store if r.doi is not None}
    known_t = {r.title for r in store if r.title is not None}
    seen_d, seen_t, want = set(), set(), {}
    for it in items:
        title = collapse(it.title)
        assert title.strip(WS_CHARS) == title
        doi = it.doi or "local:" + str(int(hashlib.md5(title.encode()).hexdigest()[:15], 16))
        dk = None if doi.startswith("local:") else doi
        dup = (dk is not None and (dk in known_d or dk in seen_d)) or title in known_t or title in seen_t
        loc = (None, None, None)
        if not dup:
            if dk is not None:
                seen_d.add(dk)
            seen_t.add(title)
            k = int(hashlib.md5(f"42:location:{doi}".encode()).hexdigest()[:8], 16)
            row = inst[k * len(inst) // 2 ** 32]
            loc = (row.affiliation, row.country, row.city)
        want[(it.page_id, it.position)] = ("duplicate" if dup else "inserted", title, doi) + loc
    got = {(r.page_id, r.position): (r.outcome, r.title, r.doi, r.affiliation, r.country, r.city)
           for r in catalog.crawl_to_store(spark, sf001).collect()}
    assert got == want
