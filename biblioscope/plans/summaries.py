"""Reports that are kept up to date: each run reads only what the store gained since the last one.

A store's summary holds counts and citation sums per year and search term, and
the sketches of ``operators.approx``.  All of them can be added up, so a run
summarises the new commits and merges the result with the last summary, whose
size depends on the number of years and terms, not on that of publications.
Each run writes a whole new summary; a run that stops early changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioscope.operators import approx, reports
from biblioscope.sources import io
from biblioscope.sources.commits import attempt_path, commits, pieces, publish, span

COLUMNS = ["year", "keyword", "citations", "country", "authors"]


def totals(base: DataFrame) -> DataFrame:
    """Publications, citations and publications with known citations, per year and search term."""
    return base.groupBy("year", "keyword").agg(
        F.count(F.lit(1)).alias("count"), F.sum("citations").alias("citation_sum"), F.count("citations").alias("citation_n"))


def merge_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("year", "keyword").agg(*[F.sum(c).alias(c) for c in ("count", "citation_sum", "citation_n")])


#: For each table of a summary, how to make it from analysis rows and how to merge several.
TABLES = {
    "totals": (totals, merge_totals),
    "author_counts": (approx.author_counts, approx.merge_author_counts),
    "distinct_authors": (approx.distinct_authors, approx.merge_distinct_authors),
    "citations": (approx.citations, approx.merge_citations),
}


def refresh_summary(spark: SparkSession, store: str, summary: str) -> bool:
    """Bring the summary up to the store's last commit; return whether there was anything new."""
    done = commits(spark, summary)
    # merged folders may mix new rows with those that are counted already, so later runs read the commits themselves
    fresh = [commit for commit in commits(spark, store) if commit.number > done[-1].number] if done else pieces(spark, store)
    if not fresh:
        return False
    base = reports.analysis_base(io.read_commits(spark, store, fresh), COLUMNS)

    def write(folder: str) -> None:
        for name, (make, merge) in TABLES.items():
            table = make(base)
            if done:
                table = merge(table.unionByName(spark.read.schema(table.schema).parquet(f"{attempt_path(summary, done[-1])}/{name}")))
            table.write.parquet(f"{folder}/{name}")

    newest = span(fresh[-1])[1]
    return publish(spark, summary, f"through-{newest}", "", write, number=newest)


def read_summary(spark: SparkSession, summary: str, name: str) -> DataFrame:
    """One table of the latest summary (see ``TABLES``)."""
    done = commits(spark, summary)
    if not done:
        raise FileNotFoundError(f"no summary in {summary}")
    return spark.read.parquet(f"{attempt_path(summary, done[-1])}/{name}")


def publications_by_year(table: DataFrame) -> DataFrame:
    """Count and mean citations per year, from ``totals``."""
    return table.groupBy("year").agg(F.sum("count").alias("count"), (F.sum("citation_sum") / F.nullif(F.sum("citation_n"), F.lit(0))).alias("avg_citations")).orderBy("year")


def temporal_evolution(table: DataFrame) -> DataFrame:
    """Publications per year and search term, from ``totals``."""
    return table.select("year", "keyword", "count").orderBy("year", F.asc_nulls_last("keyword"))
