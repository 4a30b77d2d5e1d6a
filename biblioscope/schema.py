"""Declared schemas of the publication record and the stored tables.

Reads always use these schemas instead of inference: inference costs an
extra pass over the data and can change types from one file to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
A = T.ArrayType(T.StringType())


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The full publication record: every declared field, plus the arrival
# position ``seq`` that orders dedup and warehouse keys.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("seq", L), ("title", S), ("doi", S), ("url", S), ("source", S),
    ("abstract", S), ("keyword", S), ("keywords", A), ("authors", A),
    ("affiliation", S), ("institution", S), ("year", I), ("journal", S),
    ("issn", S), ("quartile", S), ("citations", I), ("impact_factor", D),
    ("country", S), ("city", S), ("latitude", D), ("longitude", D),
    ("scraped_at", TS), ("spider_name", S), ("pdf_url", S), ("references", A),
    ("figures_count", I), ("tables_count", I), ("pages", I), ("language", S),
    ("open_access", T.BooleanType()),
]
RECORD = _struct(RECORD_FIELDS)

# The publication store as persisted.
STORE_FIELDS = [
    ("seq", L), ("title", S), ("doi", S), ("url", S), ("source", S),
    ("abstract", S), ("keyword", S), ("authors", A), ("affiliation", S),
    ("institution", S), ("year", I), ("journal", S), ("quartile", S),
    ("citations", I), ("impact_factor", D), ("country", S), ("city", S),
    ("latitude", D), ("longitude", D), ("scraped_at", TS), ("spider_name", S),
    ("language", S),
]
STORE = _struct(STORE_FIELDS)
STORE_COLUMNS = [n for n, _ in STORE_FIELDS]

# A raw crawled item: the record with year, citations and coordinates as text.
_RAW_TEXT = {"year", "citations", "latitude", "longitude"}
RAW_ITEM = _struct([(n, S if n in _RAW_TEXT else t) for n, t in RECORD_FIELDS])

LISTING_PAGE = _struct([
    ("page_id", L), ("url", S), ("html", S), ("keyword", S), ("offset", I),
    ("fetched_at", TS),
])
DETAIL_PAGE = _struct([
    ("page_id", L), ("url", S), ("html", S), ("keyword", S), ("fetched_at", TS),
])
SEARCH_TERM = _struct([
    ("term_id", L), ("term", S), ("added_at", TS), ("active", T.BooleanType()),
])
INSTITUTION = _struct([
    ("affiliation", S), ("institution", S), ("country", S), ("city", S),
    ("latitude", D), ("longitude", D),
])
EXPORT_LINE = _struct([("file", S), ("line_no", L), ("line", S)])
