"""Validation and normalisation of raw crawled items.

Validation judges the raw values, before any cleaning, and reports the first
rule an item breaks.  Cleaning normalises each field.  Every rule is a
native column expression, so a batch of any size is checked in one
narrow (shuffle-free) stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioscope.functions import sqltext as S
from biblioscope.functions.text import (
    blank, collapse, is_int_text, md5_local_id, parse_double, parse_int,
    parse_long, strip,
)

YEAR_MIN, YEAR_MAX = 1950, 2030
QUARTILES = ["Q1", "Q2", "Q3", "Q4"]


def _year_reason(year: Column) -> Column:
    value = parse_long(year)
    return (F.when(blank(year), None)
            .when(~is_int_text(year), F.lit("bad_year"))
            .when(value.isNull() | (value < YEAR_MIN) | (value > YEAR_MAX),
                  F.lit("year_out_of_range")))


def reject_reason(title: Column, source: Column, year: Column) -> Column:
    """First failing ingest rule, or null: checked on raw values."""
    return (F.when(blank(title), F.lit("missing_title"))
            .when(blank(source), F.lit("missing_source"))
            .when(F.length(title) < 5, F.lit("short_title"))
            .otherwise(_year_reason(year)))


def validate_items(raw: DataFrame) -> DataFrame:
    """seq, valid, reason: the ingest's validation of each raw item."""
    reason = reject_reason(F.col("title"), F.col("source"), F.col("year"))
    return raw.select("seq", reason.isNull().alias("valid"), reason.alias("reason"))


def strict_error(title: Column, year: Column, source: Column) -> Column:
    """The schema's stricter check: required title, year and source."""
    value = parse_long(year)
    return (F.when(blank(title), F.lit("Missing required field: title"))
            .when(blank(year), F.lit("Missing required field: year"))
            .when(blank(source), F.lit("Missing required field: source"))
            .when(~is_int_text(year), F.concat(F.lit("Year must be a number, got: "), year))
            .when(value.isNull() | (value < YEAR_MIN) | (value > YEAR_MAX),
                  F.concat(F.lit("Invalid year: "), year)))


def validate_items_strict(raw: DataFrame) -> DataFrame:
    """seq, is_valid, error_message under the stricter schema rules."""
    err = strict_error(F.col("title"), F.col("year"), F.col("source"))
    return raw.select("seq", err.isNull().alias("is_valid"), err.alias("error_message"))


def quality_flags(raw: DataFrame, max_authors: int = 50, min_abstract: int = 50) -> DataFrame:
    """Three non-null warnings per item; nothing is dropped."""
    return raw.select(
        "seq",
        (~blank(F.col("country")) & blank(F.col("city"))).alias("country_without_city"),
        F.coalesce(F.size("authors") > max_authors, F.lit(False)).alias("too_many_authors"),
        F.coalesce(F.length("abstract") < min_abstract, F.lit(True)).alias("short_abstract"),
    )


def clean_title(c: Column) -> Column:
    return collapse(c)


def clean_year(c: Column) -> Column:
    return F.when(~blank(c), parse_int(c))


def clean_abstract(c: Column, limit: int = 5000) -> Column:
    t = collapse(c)
    return F.when(F.length(t) > limit, F.concat(F.substring(t, 1, limit), F.lit("..."))).otherwise(t)


def clean_authors(c: Column) -> Column:
    return F.filter(F.transform(c, strip), lambda x: x.isNotNull() & (x != ""))


def clean_quartile(c: Column) -> Column:
    up = F.upper(c)
    return F.when(c == "", F.lit("")).when(up.isin(*QUARTILES), up)


def clean_citations(c: Column) -> Column:
    return F.coalesce(parse_int(c), F.lit(0))


def clean_items(raw: DataFrame) -> DataFrame:
    """All field normalisations, without validation; keeps every column."""
    return raw.withColumns({
        "title": clean_title(F.col("title")),
        "year": clean_year(F.col("year")),
        "abstract": clean_abstract(F.col("abstract")),
        "authors": clean_authors(F.col("authors")),
        "quartile": clean_quartile(F.col("quartile")),
        "citations": clean_citations(F.col("citations")),
        "latitude": parse_double(F.col("latitude")),
        "longitude": parse_double(F.col("longitude")),
    })


def clean_items_light(raw: DataFrame) -> DataFrame:
    """Lighter variant: titles stripped only, missing citations stay missing."""
    cit = F.col("citations")
    return raw.select(
        "seq",
        strip(F.col("title")).alias("title"),
        clean_year(F.col("year")).alias("year"),
        clean_authors(F.col("authors")).alias("authors"),
        clean_quartile(F.col("quartile")).alias("quartile"),
        F.when(~blank(cit), F.coalesce(parse_int(cit), F.lit(0))).alias("citations"),
    )


def stamp_provenance(df: DataFrame, name: str, at: _dt.datetime | None = None) -> DataFrame:
    """Set scraped_at and spider_name, overwriting earlier values."""
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"scraped_at": ts, "spider_name": F.lit(name)})


def local_doi(title: Column) -> Column:
    return F.concat(F.lit("local:"), md5_local_id(F.coalesce(title, F.lit(""))))


def fill_local_doi(df: DataFrame) -> DataFrame:
    """A blank DOI becomes 'local:<md5 of the cleaned title>'; expects cleaned titles."""
    return df.withColumn("doi", F.when(blank(F.col("doi")), local_doi(F.col("title")))
                         .otherwise(F.col("doi")))


# Reference SQL (DuckDB) stating the validation and cleaning rules.
_T, _S, _Y = "title", "source", "year"
_YV = S.int_value("year")
VALIDATE_REASON_SQL = f"""CASE WHEN {S.blank(_T)} THEN 'missing_title'
 WHEN {S.blank(_S)} THEN 'missing_source'
 WHEN length(title) < 5 THEN 'short_title'
 WHEN {S.blank(_Y)} THEN NULL
 WHEN NOT {S.is_int(_Y)} THEN 'bad_year'
 WHEN {_YV} IS NULL OR {_YV} < 1950 OR {_YV} > 2030 THEN 'year_out_of_range' END"""
VALIDATE_ITEMS_SQL = f"""SELECT seq, reason IS NULL AS valid, reason
FROM (SELECT seq, {VALIDATE_REASON_SQL} AS reason FROM raw_items) r"""
VALIDATE_ITEMS_STRICT_SQL = f"""SELECT seq, e IS NULL AS is_valid, e AS error_message FROM (SELECT seq,
 CASE WHEN {S.blank(_T)} THEN 'Missing required field: title'
 WHEN {S.blank(_Y)} THEN 'Missing required field: year'
 WHEN {S.blank(_S)} THEN 'Missing required field: source'
 WHEN NOT {S.is_int(_Y)} THEN 'Year must be a number, got: ' || year
 WHEN {_YV} IS NULL OR {_YV} < 1950 OR {_YV} > 2030 THEN 'Invalid year: ' || year END AS e
FROM raw_items) r"""
QUALITY_FLAGS_SQL = f"""SELECT seq,
 (NOT {S.blank('country')}) AND {S.blank('city')} AS country_without_city,
 coalesce(len(authors) > 50, false) AS too_many_authors,
 coalesce(length(abstract) < 50, true) AS short_abstract FROM raw_items"""
_CLEAN_ABS = S.collapse("abstract")
_CLEAN_AUTHORS = f"list_filter(list_transform(authors, lambda x: {S.strip('x')}), lambda x: x IS NOT NULL AND x <> '')"
_CLEAN_QUARTILE = "CASE WHEN quartile = '' THEN '' WHEN upper(quartile) IN ('Q1','Q2','Q3','Q4') THEN upper(quartile) END"


def _float_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({S.int_text(c)}, "
            f"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({S.int_text(c)} AS DOUBLE) END")


CLEAN_ITEMS_SQL = f"""SELECT seq, {S.collapse('title')} AS title,
 CASE WHEN {S.blank(_Y)} THEN NULL ELSE {S.int_value('year', 'INTEGER')} END AS year,
 CASE WHEN length({_CLEAN_ABS}) > 5000 THEN substr({_CLEAN_ABS}, 1, 5000) || '...' ELSE {_CLEAN_ABS} END AS abstract,
 {_CLEAN_AUTHORS} AS authors, {_CLEAN_QUARTILE} AS quartile,
 coalesce({S.int_value('citations', 'INTEGER')}, 0) AS citations,
 {_float_sql('latitude')} AS latitude, {_float_sql('longitude')} AS longitude FROM raw_items"""
CLEAN_ITEMS_LIGHT_SQL = f"""SELECT seq, {S.strip('title')} AS title,
 CASE WHEN {S.blank(_Y)} THEN NULL ELSE {S.int_value('year', 'INTEGER')} END AS year,
 {_CLEAN_AUTHORS} AS authors, {_CLEAN_QUARTILE} AS quartile,
 CASE WHEN {S.blank('citations')} THEN NULL ELSE coalesce({S.int_value('citations', 'INTEGER')}, 0) END AS citations
FROM raw_items"""
STAMP_PROVENANCE_SQL = """SELECT seq, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS scraped_at, 'arxiv' AS spider_name
FROM raw_items"""
_LOCAL = f"'local:' || CAST(('0x' || substr(md5(coalesce({S.collapse('title')}, '')), 1, 15))::BIGINT AS VARCHAR)"
FILL_LOCAL_DOI_SQL = f"""SELECT seq, CASE WHEN {S.blank('doi')} THEN {_LOCAL} ELSE doi END AS doi FROM raw_items"""


def rejects_by_reason(raw: DataFrame) -> DataFrame:
    """Invalid raw items per reason and search keyword, most frequent first.

    A crawl-quality view of the ingest's validation: which rule rejects how
    many items of which search term.  Partial aggregation keeps a hot term
    map-side.
    """
    reason = reject_reason(F.col("title"), F.col("source"), F.col("year"))
    judged = raw.select(reason.alias("reason"), "keyword").filter(F.col("reason").isNotNull())
    return (judged.groupBy("reason", "keyword").agg(F.count(F.lit(1)).alias("items"))
            .orderBy(F.desc("items"), F.col("reason").asc(), F.col("keyword").asc_nulls_last()))


REJECTS_BY_REASON_SQL = f"""SELECT reason, keyword, count(*) AS items
FROM (SELECT {VALIDATE_REASON_SQL} AS reason, keyword FROM raw_items) r WHERE reason IS NOT NULL
GROUP BY reason, keyword ORDER BY items DESC, reason, keyword NULLS LAST"""
