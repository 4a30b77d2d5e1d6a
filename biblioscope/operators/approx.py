"""Author and citation statistics for very large stores, from sketches that can be stored and merged.

A sketch has a fixed size whatever the number of rows, and merging those of two
parts of a store gives one for both.  So each part is read once, when it
arrives.  The error bounds hold after any number of merges:

* ``author_counts`` (frequent items): a name's mentions are off by at most
  0.03 % of all mentions.
* ``distinct_authors`` (HyperLogLog): a standard error below 1 %.
* ``citations`` (KLL quantiles): ranks are off by about 0.1 % of the rows, and
  every value returned occurs in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that a frequent-items sketch follows.
NAMES = 10_000
#: Binary logarithm of a HyperLogLog sketch's registers.
REGISTERS = 14
#: Accuracy of a quantile sketch: values that its lowest level holds.
QUANTILE_K = 4000
QUANTILES = (0.5, 0.9, 0.99)


def author_counts(base: DataFrame) -> DataFrame:
    """One row: a sketch of how often each name is mentioned."""
    return base.select(F.explode("authors").alias("author")).agg(F.expr(f"approx_top_k_accumulate(author, {NAMES})").alias("names"))


def merge_author_counts(parts: DataFrame) -> DataFrame:
    return parts.agg(F.expr(f"approx_top_k_combine(names, {NAMES})").alias("names"))


def top_authors(sketch: DataFrame, k: int = 20) -> DataFrame:
    found = sketch.select(F.explode(F.expr(f"approx_top_k_estimate(names, {k})")).alias("found"))
    return found.select(F.col("found.item").alias("author"), F.col("found.count").alias("estimate")).orderBy(F.desc("estimate"), F.asc_nulls_last("author"))


def distinct_authors(base: DataFrame) -> DataFrame:
    """year and a sketch of its distinct names; years without names have an empty one."""
    return base.select("year", F.explode_outer("authors").alias("author")).groupBy("year").agg(F.hll_sketch_agg("author", REGISTERS).alias("names"))


def merge_distinct_authors(parts: DataFrame) -> DataFrame:
    return parts.groupBy("year").agg(F.hll_union_agg("names").alias("names"))


def distinct_authors_by_year(sketches: DataFrame) -> DataFrame:
    return sketches.select("year", F.hll_sketch_estimate("names").alias("distinct_authors")).orderBy("year")


def citations(base: DataFrame) -> DataFrame:
    """year and a sketch of its citations; years without citations have no row."""
    known = base.filter(F.col("citations").isNotNull()).select("year", F.col("citations").cast("long").alias("citations"))
    return known.groupBy("year").agg(F.kll_sketch_agg_bigint("citations", F.lit(QUANTILE_K)).alias("citations"))


def merge_citations(parts: DataFrame) -> DataFrame:
    return parts.groupBy("year").agg(F.kll_merge_agg_bigint("citations", F.lit(QUANTILE_K)).alias("citations"))


def citation_percentiles_by_year(sketches: DataFrame) -> DataFrame:
    values = F.kll_sketch_get_quantile_bigint("citations", F.array(*map(F.lit, QUANTILES)))
    return sketches.select("year", values.alias("p")).select(
        "year", *[F.col("p")[i].cast("int").alias(f"p{round(100 * q)}") for i, q in enumerate(QUANTILES)]).orderBy("year")


def approx_top_authors(base: DataFrame, k: int = 20) -> DataFrame:
    return top_authors(author_counts(base), k)


def approx_distinct_authors_by_year(base: DataFrame) -> DataFrame:
    return distinct_authors_by_year(distinct_authors(base))


def approx_citation_percentiles_by_year(base: DataFrame) -> DataFrame:
    return citation_percentiles_by_year(citations(base))
