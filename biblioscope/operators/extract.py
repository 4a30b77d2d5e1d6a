"""Extraction of publication items from stored search-result pages.

Pages are parsed once, on the executors, by an Arrow-batched pandas UDF that
returns the raw strings of each entry; everything after that is a native
expression.  Only ``html`` crosses into Python, so the scan reads nothing
else for that step.  Pages past the crawl's last offset are filtered out
before parsing.  The crawl's stop rule (no page of a term after the first one
with zero valid entries) needs per-term minima only, so it is an aggregate
plus a join rather than a window over all pages of a term, which would put a
hot term in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioscope.functions import html as H
from biblioscope.functions.text import strip

ENTRY = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("author_links", T.IntegerType()),
    T.StructField("title_node", T.StringType()),
    T.StructField("date_node", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("full_nodes", T.ArrayType(T.StringType())),
    T.StructField("short_nodes", T.ArrayType(T.StringType())),
])
DETAIL = T.StructType([
    T.StructField("h2_links", T.ArrayType(T.StringType())),
    T.StructField("all_links", T.ArrayType(T.StringType())),
    T.StructField("h1_text", T.StringType()),
    T.StructField("doc_title_text", T.StringType()),
])

ARXIV_HOST = "https://arxiv.org"
DEFAULT_YEAR, YEAR_LO, YEAR_HI = 2024, 2015, 2026
MAX_OFFSET = 350


@F.pandas_udf(T.ArrayType(ENTRY))
def _listing_entries(html: pd.Series) -> pd.Series:
    return html.map(H.listing_entries)


@F.pandas_udf(T.ArrayType(ENTRY))
def _listing_entries_all_text(html: pd.Series) -> pd.Series:
    return html.map(lambda h: H.listing_entries(h, all_text=True))


def _entries_udf(text: str):
    """``text='direct'`` reads direct text nodes (the crawler's rule); ``'all'`` whole element text."""
    if text not in ("direct", "all"):
        raise ValueError("text must be 'direct' or 'all'")
    return _listing_entries if text == "direct" else _listing_entries_all_text


@F.pandas_udf(DETAIL)
def _detail_fields(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([H.detail_fields(h) for h in html], columns=[f.name for f in DETAIL.fields])


def build_search_plan(terms: DataFrame, step: int = 50, max_offset: int = MAX_OFFSET) -> DataFrame:
    """One search URL per active term and offset 0, step, ... max_offset.

    The term is form-encoded (space as '+', unreserved ASCII kept, every other
    UTF-8 byte as %XX) with Spark's ``url_encode``; it keeps '*', which the
    form-encoding rule escapes, so that one character is adjusted.
    """
    enc = F.replace(F.url_encode(F.col("term")), F.lit("*"), F.lit("%2A"))
    return (terms.filter(F.col("active"))
            .select("term_id", F.col("term").alias("keyword"), enc.alias("q"),
                    F.explode(F.sequence(F.lit(0), F.lit(max_offset), F.lit(step))).alias("offset"))
            .select("term_id", "keyword", "offset",
                    F.concat(F.lit("https://arxiv.org/search/?query="), F.col("q"),
                             F.lit("&searchtype=all&source=header&start="),
                             F.col("offset").cast("string")).alias("url")))


def split_listing(pages: DataFrame, text: str = "direct") -> DataFrame:
    """One row per result entry: page columns, ``position`` from 1 and ``e``, the raw entry."""
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, F.posexplode(_entries_udf(text)("html")).alias("pos", "e")) \
        .withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def entry_title(e: Column) -> Column:
    return F.nullif(strip(e["title_node"]), F.lit(""))


def entry_year_match(e: Column) -> Column:
    from biblioscope.functions.text import ascii_digits
    return ascii_digits(F.regexp_substr(e["date_node"], F.lit(r"(?:19|20)\p{Nd}{2}"))).cast("int")


def entry_fields(e: Column, default: int = DEFAULT_YEAR, lo: int = YEAR_LO, hi: int = YEAR_HI) -> dict:
    """All derived fields of a raw entry, as expressions."""
    m = entry_year_match(e)
    skipped = m.isNotNull() & ~m.between(lo, hi)
    names = F.filter(F.transform(e["names"], strip), lambda x: x != "")
    ident = F.regexp_substr(e["href"], F.lit(r"\p{Nd}{4}\.\p{Nd}{4,5}"))
    href = e["href"]
    return {
        "title": entry_title(e),
        "year": F.when(m.isNull(), F.lit(default)).when(~skipped, m),
        "year_defaulted": m.isNull(),
        "skipped": F.coalesce(skipped, F.lit(False)),
        "authors": F.when(F.size(names) > 0, names).otherwise(F.array(F.lit("Unknown"))),
        "abstract": (F.when(F.size(e["full_nodes"]) > 0, strip(F.array_join(e["full_nodes"], " ")))
                     .when(F.size(e["short_nodes"]) > 0, strip(F.array_join(e["short_nodes"], " ")))
                     .otherwise(F.lit("No abstract available"))),
        "doi": F.when(ident.isNotNull(), F.concat(F.lit("10.48550/arXiv."), ident)),
        "url": (F.when(ident.isNotNull(), F.concat(F.lit("https://arxiv.org/abs/"), ident))
                .when(href.startswith("http"), href)
                .when(href.isNotNull(), F.concat(F.lit(ARXIV_HOST), href))),
    }


def entry_valid(e: Column) -> Column:
    f = entry_fields(e)
    return f["title"].isNotNull() & ~f["skipped"]


def parse_pages(pages: DataFrame, max_offset: int | None = None, text: str = "direct") -> DataFrame:
    """Parse each page once: page columns, ``entries`` (raw entry structs), valid and skipped counts.

    The counts are computed on the entry array of each page, so they need no
    shuffle.  The result is written once to the checkpoint folder: the crawl
    scope and the items both read it, and the HTML is never parsed twice.
    With ``max_offset``, pages past it are filtered out before parsing.
    """
    from biblioscope.sources.tables import materialize
    if max_offset is not None:
        pages = pages.filter(F.col("offset") <= max_offset)
    cols = [c for c in ("page_id", "keyword", "offset", "fetched_at") if c in pages.columns]
    entries = F.coalesce(_entries_udf(text)("html"), F.array().cast(T.ArrayType(ENTRY)))
    parsed = pages.select(*cols, entries.alias("entries"))
    valid = F.size(F.filter("entries", entry_valid)).cast("int")
    parsed = parsed.select(*cols, "entries", valid.alias("valid"),
                           (F.size("entries") - valid).cast("int").alias("skipped"))
    return materialize(parsed, "parsed-pages")


def page_yield(pages: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """page_id, keyword, offset, valid, skipped, in_scope for every page.

    Every page is parsed, so valid and skipped are reported for all of them.
    """
    per_page = parse_pages(pages.select("page_id", "keyword", "offset", "html")).drop("entries")
    return with_scope(per_page, max_offset)


def with_scope(per_page: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Add ``in_scope``: offset within range and no earlier empty page of the term.

    The first zero-yield offset per keyword is a partial aggregate (one row per
    term), joined back on keyword.
    """
    stop = (per_page.filter(F.col("valid") == 0).groupBy("keyword")
            .agg(F.min("offset").alias("stop_offset")))
    scoped = per_page.join(stop, "keyword", "left")
    in_scope = (F.col("offset") <= max_offset) & (
        F.col("stop_offset").isNull() | (F.col("offset") <= F.col("stop_offset")))
    return scoped.select(*per_page.columns, in_scope.alias("in_scope"))


def resume_search_crawl(terms: DataFrame, pages: DataFrame, step: int = 50, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Where each active term's crawl stands: 'fetch' with the next page, 'dry' or 'complete'.

    A crawl stands at the first offset of its plan whose page was never fetched
    or has no valid entry in one of its copies.  Only planned pages are parsed.
    """
    plan = build_search_plan(terms, step, max_offset)
    planned = pages.select("page_id", "keyword", "offset", "html").join(plan, ["keyword", "offset"], "left_semi")
    fetched = parse_pages(planned).groupBy("keyword", "offset").agg(F.min(F.coalesce("valid", F.lit(0))).alias("valid"))
    stands = F.coalesce(F.col("valid") == 0, F.lit(True))
    stop = F.min(F.when(stands, F.struct("offset", "valid", "url"))).alias("stop")
    return plan.join(fetched, ["keyword", "offset"], "left").groupBy("term_id", "keyword").agg(stop).select(
        "term_id", "keyword", F.when(F.col("stop").isNull(), "complete").when(F.col("stop.valid") == 0, "dry").otherwise("fetch").alias("state"),
        *[F.when(F.col("stop.valid").isNull(), F.col(f"stop.{name}")).alias(out) for name, out in (("offset", "next_offset"), ("url", "url"))])


ITEM_COLUMNS = ["page_id", "position", "keyword", "title", "year", "authors", "abstract",
                "doi", "url", "source", "journal", "quartile", "citations"]


def stamp_listing_source(df: DataFrame) -> DataFrame:
    """Constant provenance of listing items: arXiv preprints, 0 citations."""
    return df.withColumns({
        "source": F.lit("arXiv"), "journal": F.lit("arXiv preprint"),
        "quartile": F.lit(None).cast("string"), "citations": F.lit(0),
    })


def valid_items(parsed: DataFrame) -> DataFrame:
    """One row per valid entry of parsed pages, with all derived fields."""
    keep = [c for c in parsed.columns if c not in ("entries", "valid", "skipped")]
    entries = parsed.select(*keep, F.posexplode("entries").alias("pos", "e"))
    fields = entry_fields(F.col("e"))
    out = entries.select(*keep, (F.col("pos") + 1).cast("int").alias("position"),
                         *[v.alias(k) for k, v in fields.items()])
    return out.filter(F.col("title").isNotNull() & ~F.col("skipped"))


def extract_listings(pages: DataFrame, max_offset: int = MAX_OFFSET, text: str = "direct") -> DataFrame:
    """One publication item per valid entry of an in-scope page.

    Pages past ``max_offset`` are dropped before parsing; the scope rule then
    needs only the per-page counts, so items are exploded from in-scope pages.
    ``text='all'`` reads whole element text, so inline markup no longer cuts
    titles, drops abstract words or hides a date.
    """
    parsed = parse_pages(pages, max_offset, text)
    items = valid_items(with_scope(parsed, max_offset).filter("in_scope").drop("in_scope"))
    extra = ["fetched_at"] if "fetched_at" in pages.columns else []
    return stamp_listing_source(items).select(*ITEM_COLUMNS, *extra)


def discover_links(pages: DataFrame, contains: str = "document", keep: tuple[str, ...] = ()) -> DataFrame:
    """page_id, links: hrefs under h2, else every href containing ``contains``; and the page's columns ``keep``."""
    d = pages.select("page_id", *keep, _detail_fields("html").alias("d"))
    fallback = F.filter(F.col("d.all_links"), lambda h: h.contains(contains))
    links = F.when(F.size("d.h2_links") > 0, F.col("d.h2_links")).otherwise(F.coalesce(fallback, F.array().cast("array<string>")))
    return d.select("page_id", links.alias("links"), *keep)


def first_link(links: DataFrame, n: int = 1, base: str = "https://ieeexplore.ieee.org") -> DataFrame:
    """page_id, rank, link: the first n links, host-prefixed unless they start with 'http'."""
    kept = links.select("page_id", F.posexplode(F.slice("links", 1, n)).alias("pos", "href"))
    return kept.select("page_id", (F.col("pos") + 1).cast("int").alias("rank"), absolute(F.col("href"), base).alias("link"))


def absolute(href: Column, base: str) -> Column:
    return F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base), href))


def links_to_fetch(pages: DataFrame, base: str = "https://ieeexplore.ieee.org") -> DataFrame:
    """link, keyword, pages, first_seen: article links on stored pages that are no stored page's url.

    ``pages`` counts those that list the link, and ``keyword`` is that of the
    earliest one.  Links are counted before they meet the stored urls, so a link
    that every page carries is one row by then.
    """
    found = extract_links(pages, base)
    earliest = F.struct("fetched_at", "page_id")
    listed = found.groupBy("link").agg(
        F.min_by("keyword", earliest).alias("keyword"), F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_seen"))
    return listed.join(pages.select(F.col("url").alias("link")), "link", "left_anti").select("link", "keyword", "pages", "first_seen")


def extract_links(pages: DataFrame, base: str) -> DataFrame:
    """One row for each page and distinct absolute link on it."""
    links = discover_links(pages, keep=("keyword", "fetched_at"))
    whole = F.array_distinct(F.transform("links", lambda href: absolute(href, base)))
    return links.select("page_id", "keyword", "fetched_at", F.explode(whole).alias("link"))


def extract_detail(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title of each detail page (h1 text, else .document-title span), tagged IEEE; and the page's columns ``keep``."""
    d = pages.select("page_id", "keyword", *keep, _detail_fields("html").alias("d"))
    return d.select(
        "page_id",
        F.coalesce(F.col("d.h1_text"), F.col("d.doc_title_text")).alias("title"),
        "keyword",
        F.lit("IEEE").alias("source"),
        F.lit(None).cast("array<string>").alias("authors"),
        F.lit(None).cast("int").alias("year"),
        *keep,
    )
