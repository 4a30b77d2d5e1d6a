"""Who publishes together: exact counts of author pairs.

A pair can't have more publications than either of its authors.  So the pairs of
the busiest authors are counted first; the k-th best of them is a lower bound for
the answer, and every author with fewer publications is left out of the full count.

A list of n names has n * (n - 1) / 2 pairs.  Long lists are cut into blocks, and
every two blocks of a list are a row of their own, so the pairs of one
publication with thousands of authors are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.operators.warehouse import named
from biblioscope.sources.tables import materialize

#: Names in a block of a long list.
BLOCK = 64
#: Authors whose pairs give the first bound.
BUSIEST = 2000


def publication_authors(rows: DataFrame, key: str = "seq") -> DataFrame:
    """Distinct named authors of every row, as (publication, author)."""
    return rows.select(F.col(key).alias("publication"), F.explode(F.array_distinct("authors")).alias("author")).filter(named("author"))


def _pairs(low: Column, high: Column) -> Column:
    """Every name of ``low`` with every name of ``high`` that comes after it."""
    return F.flatten(F.transform(low, lambda a: F.transform(
        F.filter(high, lambda b: b > a), lambda b: F.struct(a.alias("author_a"), b.alias("author_b")))))


def count_pairs(links: DataFrame) -> DataFrame:
    """author_a, author_b, publications for all pairs in (publication, author), which has no row twice."""
    lists = materialize(links.groupBy("publication").agg(F.array_sort(F.collect_list("author")).alias("names"))
                        .filter(F.size("names") > 1), "author-lists")
    short = lists.filter(F.size("names") <= BLOCK).select(F.explode(_pairs(F.col("names"), F.col("names"))).alias("pair"))
    cut = lambda start: F.slice("names", start * BLOCK + 1, BLOCK)
    last = F.expr(f"(size(names) - 1) div {BLOCK}").cast("int")
    blocks = (lists.filter(F.size("names") > BLOCK)
              .select("publication", "names", F.explode(F.sequence(F.lit(0), last)).alias("first"))
              .select("publication", "names", "first", F.explode(F.sequence(F.col("first"), last)).alias("second"))
              .select("publication", "first", "second", cut(F.col("first")).alias("low"), cut(F.col("second")).alias("high"))
              .repartition("publication", "first", "second"))
    long = blocks.select(F.explode(_pairs(F.col("low"), F.col("high"))).alias("pair"))
    return short.unionAll(long).groupBy("pair.author_a", "pair.author_b").agg(F.count(F.lit(1)).alias("publications"))


def top_coauthors(links: DataFrame, k: int = 20, busiest: int = BUSIEST) -> DataFrame:
    """The k pairs of authors with the most common publications; ties go by name.

    ``links`` has (publication, author) without repeated rows, for example from
    ``publication_authors`` or a warehouse's bridge.  The first count, over about
    ``busiest`` authors, only sets the bound for the second one: the result is
    exact whatever its value.
    """
    links = materialize(links.select("publication", "author"), "author-links")
    authors = materialize(links.groupBy("author").agg(F.count(F.lit(1)).alias("n")), "author-counts")

    def best(least: int) -> DataFrame:
        kept = authors.filter(F.col("n") >= least).select("author")
        return (count_pairs(links.join(kept, "author", "left_semi"))
                .orderBy(F.desc("publications"), "author_a", "author_b").limit(k))

    # the k-th best pair of any authors is no better than that of all authors
    counts = [row.n for row in authors.orderBy(F.desc("n")).select("n").limit(busiest).collect()]
    start = counts[-1] if counts else 1
    first = materialize(best(start), "first-pairs")
    found = [row.publications for row in first.select("publications").collect()]
    bound = min(found) if len(found) == k else 1
    # authors below the start can't be in a pair that reaches it
    result = first if bound >= start else best(bound)
    return result.orderBy(F.desc("publications"), "author_a", "author_b")


def author_profiles(base: DataFrame) -> DataFrame:
    """One row per author: publications, citations, h-index, first and last year, and number of coauthors.

    Publications are counted per author and citation count first, so an author
    of very many publications is no large group: the h-index follows from how many
    publications have at least c citations, for each c that occurs.  Unknown
    citations count as 0.
    """
    links = base.select("seq", "year", F.coalesce("citations", F.lit(0)).cast("long").alias("c"), F.explode(F.array_distinct("authors")).alias("author"))
    links = materialize(links.filter(named("author")), "author-links")
    counts = links.groupBy("author", "c").agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
    at_least = F.sum("n").over(Window.partitionBy("author").orderBy(F.desc("c")))
    profiles = counts.withColumn("h", F.greatest(F.least("c", at_least), F.lit(0))).groupBy("author").agg(
        F.sum("n").alias("publications"), F.sum(F.col("n") * F.col("c")).alias("citations"), F.max("h").cast("int").alias("h_index"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"))
    pairs = count_pairs(links.select(F.col("seq").alias("publication"), "author"))
    others = pairs.select(F.explode(F.array("author_a", "author_b")).alias("author")).groupBy("author").agg(F.count(F.lit(1)).alias("coauthors"))
    return profiles.join(others, "author", "left").withColumn("coauthors", F.coalesce("coauthors", F.lit(0)))


# Reference SQL (DuckDB); its text order is that of code points.
TOP_COAUTHORS_SQL = """WITH l AS (SELECT DISTINCT seq, author FROM (
  SELECT seq, unnest(authors) AS author FROM publications WHERE year IS NOT NULL AND country IS NOT NULL) m
  WHERE author NOT IN ('', 'Unknown'))
SELECT a.author AS author_a, b.author AS author_b, count(*) AS publications
FROM l a JOIN l b ON a.seq = b.seq AND a.author < b.author
GROUP BY ALL ORDER BY publications DESC, author_a, author_b LIMIT 20"""
AUTHOR_PROFILES_SQL = """WITH l AS (SELECT seq, year, coalesce(citations, 0) AS c, author FROM (
  SELECT seq, year, citations, unnest(list_distinct(authors)) AS author FROM publications WHERE year IS NOT NULL AND country IS NOT NULL) m
  WHERE author NOT IN ('', 'Unknown')),
r AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY c DESC) AS place FROM l),
o AS (SELECT a.author, count(DISTINCT b.author) AS coauthors FROM l a JOIN l b ON a.seq = b.seq AND a.author <> b.author GROUP BY a.author)
SELECT author, count(*) AS publications, sum(c)::BIGINT AS citations, count(*) FILTER (WHERE c >= place)::INT AS h_index,
min(year) AS first_year, max(year) AS last_year, coalesce(any_value(coauthors), 0) AS coauthors
FROM r LEFT JOIN o USING (author) GROUP BY author"""
