"""Named queries over a folder of tables (``<root>/<table>.parquet``).

Each function takes a SparkSession and the folder, reads the tables it needs
with their declared schemas and returns the result DataFrame.  Queries that
write (reports, store appends, warehouse loads) write under a new folder in
the shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioscope.operators import enrich, extract, ingest, quality, reports, warehouse
from biblioscope.operators import approx, coauthors, papers
from biblioscope.plans import jobs, summaries
from biblioscope.sources import io
from biblioscope.sources.tables import read_table, scratch_dir


def _pubs(spark, root) -> DataFrame:
    return read_table(spark, root, "publications")


def _base(spark, root) -> DataFrame:
    return reports.analysis_base(_pubs(spark, root))


def _raw(spark, root) -> DataFrame:
    return read_table(spark, root, "raw_items")


# ---------------------------------------------------------------- reports

def analysis_base(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root)


def global_stats(spark, root):
    return reports.global_stats(_base(spark, root))


def publications_by_year(spark, root):
    return reports.publications_by_year(_base(spark, root))


def publications_by_country(spark, root):
    return reports.publications_by_country(_base(spark, root))


def publications_by_keyword(spark, root):
    return reports.publications_by_keyword(_base(spark, root))


def publications_by_city(spark, root):
    return reports.publications_by_city(_base(spark, root))


def top_keywords(spark, root):
    return reports.top_keywords(_base(spark, root))


def trending_title_words(spark, root):
    return reports.trending_title_words(_base(spark, root))


def country_keyword_matrix(spark, root):
    return reports.country_keyword_matrix(_base(spark, root))


def temporal_evolution(spark, root):
    return reports.temporal_evolution(_base(spark, root))


def quartiles_distribution(spark, root):
    return reports.quartiles_distribution(_base(spark, root))


def top_authors(spark, root):
    return reports.top_authors(_base(spark, root))


def top_laboratories(spark, root):
    return reports.top_laboratories(_base(spark, root))


def row_counts(spark, root):
    return reports.row_counts(_pubs(spark, root))


def inspect_store(spark, root):
    return io.inspect_store(_pubs(spark, root))


def read_publications(spark, root):
    return io.read_publications(spark, f"{root}/publications.parquet")


def global_export(spark, root):
    """The full export, written as JSON lines with nulls kept, then read back."""
    pubs = _pubs(spark, root)
    exported = reports.global_export(pubs.filter(F.col("year").isNotNull() & F.col("country").isNotNull()))
    path = f"{scratch_dir(spark, 'global-export')}/global_data.json"
    io.export_json_lines(exported, path)
    return io.read_json_lines(spark, path, exported.schema)


def export_slim(spark, root, keyword: str | None = None):
    """The slim export for one keyword (or all), written apart from the full export."""
    slim = reports.export_slim(_pubs(spark, root), keyword)
    path = f"{scratch_dir(spark, 'slim-export')}/global_data_slim.json"
    io.export_json_lines(slim, path)
    return io.read_json_lines(spark, path, slim.schema)


def run_reports(spark, root):
    summary, _, _ = jobs.run_reports(_pubs(spark, root), scratch_dir(spark, "reports"))
    return summary


def export_store_jsonl(spark, root):
    pubs = _pubs(spark, root)
    path = f"{scratch_dir(spark, 'store-export')}/publications.jsonl"
    io.export_json_lines(pubs, path)
    return io.read_json_lines(spark, path, pubs.schema)


# ---------------------------------------------------------------- quality

def validate_items(spark, root):
    return quality.validate_items(_raw(spark, root))


def validate_items_strict(spark, root):
    return quality.validate_items_strict(_raw(spark, root))


def quality_flags(spark, root):
    return quality.quality_flags(_raw(spark, root))


def clean_items(spark, root):
    return quality.clean_items(_raw(spark, root)).select(
        "seq", "title", "year", "abstract", "authors", "quartile", "citations", "latitude", "longitude")


def clean_items_light(spark, root):
    return quality.clean_items_light(_raw(spark, root))


def rejects_by_reason(spark, root):
    return quality.rejects_by_reason(_raw(spark, root))


STAMP_AT = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def stamp_provenance(spark, root):
    return quality.stamp_provenance(_raw(spark, root), "arxiv", STAMP_AT).select("seq", "scraped_at", "spider_name")


def fill_local_doi(spark, root):
    raw = _raw(spark, root)
    return quality.fill_local_doi(raw.withColumn("title", quality.clean_title(F.col("title")))).select("seq", "doi")


# ---------------------------------------------------------------- ingest

def drop_known_doi(spark, root):
    return ingest.drop_known_doi(_raw(spark, root), _pubs(spark, root)).select("seq", "doi")


def drop_known_title(spark, root):
    raw = _raw(spark, root).withColumn("title", quality.clean_title(F.col("title")))
    return ingest.drop_known_title(raw, _pubs(spark, root)).select("seq", "title")


def dedup_first_wins(spark, root):
    return ingest.dedup_first_wins(_raw(spark, root))


def flag_title_prefix_matches(spark, root):
    raw = _raw(spark, root).withColumn("title", quality.clean_title(F.col("title")))
    return ingest.flag_title_prefix_matches(raw)


def _ingested(spark, root):
    """Run the batch ingest against a fresh store seeded from the publications table."""
    store = scratch_dir(spark, "store")
    io.seed_store(_pubs(spark, root), store)
    out = jobs.ingest_batch(_raw(spark, root), store, batch_id=1)
    return out, store


def ingest_batch(spark, root):
    return _ingested(spark, root)[0]


def ingest_stats(spark, root):
    return ingest.ingest_stats(ingest.ingest(_raw(spark, root), _pubs(spark, root)))


def append_publications(spark, root):
    out, store = _ingested(spark, root)
    return io.read_store(spark, store).select("seq", "title", "doi", "year", "keyword", "citations")


def reports_after_ingest(spark, root):
    """The year report before and after a batch ingest; the second run reads only what the batch added."""
    store, summary = scratch_dir(spark, "store"), scratch_dir(spark, "summary")
    io.seed_store(_pubs(spark, root), store)
    summaries.refresh_summary(spark, store, summary)
    jobs.ingest_batch(_raw(spark, root), store, batch_id=1)
    summaries.refresh_summary(spark, store, summary)
    return summaries.publications_by_year(summaries.read_summary(spark, summary, "totals"))


def merge_paper_versions(spark, root):
    """All crawled versions of a paper as one record with every search term that found it."""
    return papers.merge_paper_versions(_raw(spark, root))


# ---------------------------------------------------------------- enrichment

def enrich_location(spark, root):
    out = enrich.enrich_location(_pubs(spark, root), read_table(spark, root, "institutions"))
    return out.select("seq", "affiliation", "institution", "country", "city", "latitude", "longitude", "filled")


def assign_weighted_quartile(spark, root):
    return enrich.assign_weighted(_pubs(spark, root)).select("seq", "quartile", "imputed")


def assign_weighted_location(spark, root):
    """Publications whose missing locations are drawn from the institutions, by how often each is named."""
    pubs, institutions = _pubs(spark, root), read_table(spark, root, "institutions")
    filled = enrich.enrich_location(pubs, institutions).drop("filled")
    out = enrich.assign_weighted_location(filled, enrich.affiliation_weights(pubs, institutions))
    return out.select("seq", "country", "city", "latitude", "longitude", "imputed")


def impute_by_tier(spark, root):
    return enrich.impute_by_tier(_pubs(spark, root)).select("seq", "quartile", "citations", "impact_factor", "imputed")


# ---------------------------------------------------------------- extraction

def _listing(spark, root):
    return read_table(spark, root, "listing_pages")


def _detail(spark, root):
    return read_table(spark, root, "detail_pages")


def build_search_plan(spark, root):
    return extract.build_search_plan(read_table(spark, root, "search_terms"))


def resume_search_crawl(spark, root):
    """Where each active search term's crawl stands, and which page to fetch next."""
    return extract.resume_search_crawl(read_table(spark, root, "search_terms"), _listing(spark, root))


def split_listing(spark, root):
    e = extract.split_listing(_listing(spark, root).select("page_id", "keyword", "offset", "html"))
    return e.select("page_id", "position", "keyword", "offset", F.col("e.href").alias("href"),
                    F.col("e.author_links").alias("author_links"))


def _entries(spark, root):
    e = extract.split_listing(_listing(spark, root).select("page_id", "html"))
    return e.select("page_id", "position", "e", *[v.alias(k) for k, v in extract.entry_fields(F.col("e")).items()])


def extract_title(spark, root):
    return _entries(spark, root).select("page_id", "position", "title")


def extract_year(spark, root):
    return _entries(spark, root).select("page_id", "position", "year", "year_defaulted", "skipped")


def extract_authors(spark, root):
    return _entries(spark, root).select("page_id", "position", "authors")


def extract_abstract(spark, root):
    return _entries(spark, root).select("page_id", "position", "abstract")


def extract_identifier(spark, root):
    return _entries(spark, root).select("page_id", "position", "doi", "url")


def page_yield(spark, root):
    return extract.page_yield(_listing(spark, root))


def extract_listings(spark, root):
    return extract.extract_listings(_listing(spark, root)).select(*extract.ITEM_COLUMNS)


def discover_links(spark, root):
    return extract.discover_links(_detail(spark, root))


def first_link(spark, root):
    return extract.first_link(extract.discover_links(_detail(spark, root)))


def extract_detail(spark, root):
    return extract.extract_detail(_detail(spark, root))


LIBRARY_HOST = "https://library.example.org"


def links_to_fetch(spark, root, base: str = LIBRARY_HOST):
    """Article links found on stored pages but not fetched yet."""
    return extract.links_to_fetch(_detail(spark, root), base)


def detail_to_store(spark, root):
    """Titles of stored article pages, ingested into the store of publications."""
    store = scratch_dir(spark, "store")
    io.seed_store(_pubs(spark, root), store)
    return jobs.detail_to_store(_detail(spark, root), store, batch_id=1)


def crawl_coverage_by_term(spark, root):
    """Pages, in-scope pages, extracted items and stored rows per search term.

    All pages are counted, but only those within the crawl's offsets are parsed,
    once; a page's valid entries are its items.
    """
    terms = read_table(spark, root, "search_terms").select("term_id", "term")
    listing = _listing(spark, root).select("page_id", "keyword", "offset", "html")
    pages = listing.groupBy("keyword").agg(F.count(F.lit(1)).alias("pages"))
    parsed = extract.parse_pages(listing, extract.MAX_OFFSET).drop("entries")
    yields = extract.with_scope(parsed).filter("in_scope").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("in_scope_pages"), F.sum("valid").alias("items"))
    stored = _pubs(spark, root).groupBy("keyword").agg(F.count(F.lit(1)).alias("stored"))
    out = terms
    for t in (pages, yields, stored):
        out = out.join(t, out["term"] == t["keyword"], "left").drop("keyword")
    return out.select("term_id", "term", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ("pages", "in_scope_pages", "items", "stored")])


def crawl_to_store(spark, root):
    store = scratch_dir(spark, "store")
    io.seed_store(_pubs(spark, root), store)
    out = jobs.crawl_to_store(_listing(spark, root), store, read_table(spark, root, "institutions"), batch_id=1)
    return out.select("page_id", "position", "outcome", "title", "doi", "affiliation", "country", "city")


# ---------------------------------------------------------------- warehouse

def _rows(spark, root):
    return warehouse.warehouse_rows(_pubs(spark, root))


def warehouse_defaults(spark, root):
    return _rows(spark, root)


def dim_time(spark, root):
    return warehouse.dim_time(_rows(spark, root))


def dim_geography(spark, root):
    return warehouse.dim_geography(_rows(spark, root))


def dim_subject(spark, root):
    return warehouse.dim_subject(_rows(spark, root))


def dim_source(spark, root):
    return warehouse.dim_source(_rows(spark, root))


def dim_author(spark, root):
    return warehouse.dim_author(warehouse.author_mentions(_rows(spark, root)))


def fact_publications(spark, root):
    rows = _rows(spark, root)
    return warehouse.fact_publications(rows, warehouse.core_dims(rows), quality=False)


def fact_publications_quality(spark, root):
    rows = _rows(spark, root)
    return warehouse.fact_publications(rows, warehouse.core_dims(rows), quality=True)


def bridge_publication_author(spark, root):
    star = warehouse.build_star(_pubs(spark, root), with_quality=True, write_facts=False)
    return star["f_publications_auteurs"]


def check_star(spark, root):
    return warehouse.check_star(warehouse.build_star(_pubs(spark, root), with_quality=True))


def star_summary(spark, root, by=None):
    rows = _rows(spark, root)
    tables = warehouse.core_dims(rows)
    tables["f_publications"] = warehouse.fact_publications(rows, tables, quality=True)
    return warehouse.star_summary(tables, by)


def star_summary_by_country_keyword(spark, root):
    """Publications, citations and mean impact factor by country and search keyword."""
    return star_summary(spark, root, ["pays", "mot_cle"])


def load_warehouse(spark, root):
    return jobs.load_warehouse(_pubs(spark, root), scratch_dir(spark, "warehouse"), with_quality=True)


def load_warehouse_v1(spark, root):
    return jobs.load_warehouse(_pubs(spark, root), scratch_dir(spark, "warehouse"), with_quality=False)


def extend_warehouse(spark, root):
    """Publications that a batch adds to an existing warehouse, whose keys all stay."""
    store, target = scratch_dir(spark, "store"), scratch_dir(spark, "warehouse")
    io.seed_store(_pubs(spark, root), store)
    jobs.load_store_warehouse(spark, store, target)
    return jobs.ingest_to_warehouse(_raw(spark, root), store, target, batch_id=1)


def author_profiles(spark, root):
    """Publications, citations, h-index, active years and number of coauthors of every author."""
    return coauthors.author_profiles(_base(spark, root))


def top_coauthors(spark, root):
    """The pairs of authors who published together most often."""
    return coauthors.top_coauthors(coauthors.publication_authors(_base(spark, root)))


def pages_to_warehouse(spark, root):
    """End to end: pages to items, ingest with locations, reports, then the warehouse."""
    store = scratch_dir(spark, "store")
    io.seed_store(_pubs(spark, root), store)
    jobs.crawl_to_store(_listing(spark, root), store, read_table(spark, root, "institutions"), batch_id=1)
    current = io.read_store(spark, store)
    jobs.run_reports(current, scratch_dir(spark, "reports"))
    return jobs.load_warehouse(current, scratch_dir(spark, "warehouse"), with_quality=True)


def read_item_exports(spark, root):
    """Parsed export lines; the items and the rejected lines are written apart."""
    out = scratch_dir(spark, "exports")
    return jobs.read_exports(read_table(spark, root, "item_exports"), f"{out}/items", f"{out}/rejects")


def read_item_exports_to_store(spark, root):
    """A new store restored from export lines; one row per exported document."""
    return jobs.restore_store(read_table(spark, root, "item_exports"), scratch_dir(spark, "store"), scratch_dir(spark, "rejects"))


def load_warehouse_from_exports(spark, root):
    """Facts of a warehouse loaded straight from export lines."""
    return jobs.load_exported_warehouse(read_table(spark, root, "item_exports"), scratch_dir(spark, "warehouse"), scratch_dir(spark, "rejects"))


# ---------------------------------------------------------------- approximate

def approx_top_authors(spark, root):
    return approx.approx_top_authors(_base(spark, root))


def approx_distinct_authors_by_year(spark, root):
    return approx.approx_distinct_authors_by_year(_base(spark, root))


def approx_citation_percentiles_by_year(spark, root):
    return approx.approx_citation_percentiles_by_year(_base(spark, root))
