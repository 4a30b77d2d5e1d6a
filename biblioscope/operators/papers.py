"""One record per paper, from all versions of it that were crawled.

Versions of a paper share a real DOI or a title, directly or through other
versions.  Every item is linked with the first one that has its DOI and the
first one that has its title, so a key that many items share gives one link per
item; connected components of these links are the papers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioscope.operators import quality
from biblioscope.operators.components import connected_components
from biblioscope.operators.ingest import real_doi_key
from biblioscope.sources.tables import materialize


def folded_title(title: Column) -> Column:
    """The title in lower case, letter by letter; null if it is empty.

    ``lower`` treats two capitals by their surroundings or as two characters.
    """
    return F.nullif(F.lower(F.translate(title, "Σİ", "σi")), F.lit(""))


def _links(items: DataFrame, key: str) -> DataFrame:
    """(a, b): every item with the first one of the same key, itself included."""
    keyed = items.filter(F.col(key).isNotNull())
    first = materialize(keyed.groupBy(key).agg(F.min("seq").alias("b")), "first-items")
    return keyed.join(first, key).select(F.col("seq").alias("a"), "b")


def merge_paper_versions(raw: DataFrame) -> DataFrame:
    """paper, items, title, doi, year and keywords of each paper among the valid items.

    ``paper`` is the lowest ``seq`` of its items.  Title, DOI and year come from
    the first item that has them; ``keywords`` lists every search term that found it.
    """
    valid = raw.filter(quality.reject_reason(F.col("title"), F.col("source"), F.col("year")).isNull())
    items = quality.clean_items(valid).select("seq", "title", "year", "keyword", real_doi_key(F.col("doi")).alias("doi"))
    items = materialize(items.withColumn("title_key", folded_title(F.col("title"))), "paper-versions")
    papers = connected_components(_links(items, "doi").unionByName(_links(items, "title_key")))
    named = items.join(papers, F.col("seq") == F.col("node"), "left").withColumn("paper", F.coalesce("component", "seq"))
    first = lambda name: F.min(F.when(F.col(name).isNotNull(), F.struct("seq", name)))[name].alias(name)
    return named.groupBy("paper").agg(
        F.count(F.lit(1)).alias("items"), first("title"), first("doi"), first("year"),
        F.array_sort(F.collect_set("keyword")).alias("keywords"))
