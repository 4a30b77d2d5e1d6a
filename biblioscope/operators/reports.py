"""Dashboard reports over the analysis rows of the publication store.

Every report reads ``analysis_base``: store rows with a year and a country.
Grouping uses partial (map-side) aggregation, so a hot key such as one
dominant search term is combined inside each task before the shuffle, and
top-k reports plan as ``TakeOrderedAndProject`` instead of a full sort.
Ties are always broken by the group keys, so every report has one answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.functions.sqltext import BASE as _B

ANALYSIS_COLUMNS = [
    "seq", "title", "year", "citations", "country", "city", "keyword",
    "source", "quartile", "authors",
]


def analysis_base(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a non-null year and country; values unchanged.

    Both filters are plain ``IS NOT NULL`` tests on stored columns, so they
    reach the Parquet scan as pushed filters.
    """
    cols = columns or [c for c in ANALYSIS_COLUMNS if c in df.columns]
    return df.filter(F.col("year").isNotNull() & F.col("country").isNotNull()).select(*cols)


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def global_stats(base: DataFrame) -> DataFrame:
    """One row: total, mean of non-null citations, first and last year."""
    return base.agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("citations").alias("avg_citations"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def publications_by_year(base: DataFrame) -> DataFrame:
    """Count and mean citations per year, by year ascending."""
    return (base.groupBy("year")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("citations").alias("avg_citations"))
            .orderBy(_asc("year")))


def publications_by_country(base: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most rows."""
    return (base.groupBy("country").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), _asc("country")).limit(k))


def publications_by_keyword(base: DataFrame) -> DataFrame:
    """Rows per search keyword, most frequent first; no limit."""
    return (base.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), _asc("keyword")))


def publications_by_city(base: DataFrame, k: int = 10) -> DataFrame:
    """The k (city, country) groups with the most rows."""
    return (base.groupBy("city", "country").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), _asc("city"), _asc("country")).limit(k))


def top_keywords(base: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent title words of four or more ASCII letters.

    Titles are lower-cased and split on single spaces only, and a token
    counts only when it is entirely ``[a-z]{4,}``.  Words are extracted on
    the map side and pre-aggregated before the shuffle.
    """
    words = (base.select(F.explode(F.split(F.lower("title"), " ", -1)).alias("word"))
             .filter(F.col("word").rlike(r"\A[a-z]{4,}\z")))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), _asc("word")).limit(k))


def trending_title_words(base: DataFrame, k: int = 10) -> DataFrame:
    """For each year, the k title words whose share of publications rose most against the year before.

    Words are those of ``top_keywords``, once per publication.  Years without a
    predecessor are left out.  Within a year all rises have the same denominator,
    so they are ordered by their exact numerators.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("title"), " ", -1), lambda word: word.rlike(r"\A[a-z]{4,}\z")))
    counts = base.select("year", F.explode(words).alias("word")).groupBy("year", "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = base.groupBy("year").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.join(sizes.select((F.col("year") + 1).alias("year"), F.col("size").alias("size_before")), "year")
    earlier = Window.partitionBy("word").orderBy("year").rangeBetween(-1, -1)
    n_before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    numerator = F.col("n").cast("decimal(19,0)") * F.col("size_before") - F.col("n_before").cast("decimal(19,0)") * F.col("size")
    risen = counts.withColumn("n_before", n_before).join(sizes, "year").withColumn("numerator", numerator).filter("numerator > 0")
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("numerator"), "word"))
    share = F.col("n") / F.col("size")
    return risen.withColumn("rank", place).filter(F.col("rank") <= k).select(
        "year", "rank", "word", F.col("n").alias("publications"), share.alias("share"), (share - F.col("n_before") / F.col("size_before")).alias("rise"))


def country_keyword_matrix(base: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (country, keyword) pairs, in long form."""
    return (base.groupBy("country", "keyword").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), _asc("country"), _asc("keyword")).limit(k))


def temporal_evolution(base: DataFrame) -> DataFrame:
    """Rows per (year, keyword), for trend charts; gaps are not filled."""
    return (base.groupBy("year", "keyword").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(_asc("year"), _asc("keyword")))


def quartiles_distribution(base: DataFrame) -> DataFrame:
    """Rows per stored quartile value, null as its own group."""
    return (base.groupBy("quartile").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(_asc("quartile")))


def author_mentions(base: DataFrame) -> DataFrame:
    """One row per element of every authors list (repeats and nulls kept)."""
    return base.select(F.explode("authors").alias("author"))


def top_authors(base: DataFrame, k: int = 20, exclude: list[str] | None = None) -> DataFrame:
    """The k author names with the most mentions.

    Mentions are exploded on the map side and counted with a partial
    aggregate, so a very common name never gathers its rows in one task.
    """
    mentions = author_mentions(base)
    if exclude:
        mentions = mentions.filter(F.col("author").isNull() | ~F.col("author").isin(*exclude))
    return (mentions.groupBy("author").agg(F.count(F.lit(1)).alias("publications"))
            .orderBy(F.desc("publications"), _asc("author")).limit(k))


def top_laboratories(base: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (city, country) groups, labelled '<city> Research Center'."""
    groups = (base.groupBy("city", "country").agg(F.count(F.lit(1)).alias("publications"))
              .orderBy(F.desc("publications"), _asc("city"), _asc("country")).limit(k))
    return groups.select(
        F.concat(F.col("city"), F.lit(" Research Center")).alias("laboratory"),
        "publications",
    )


def counts() -> list[Column]:
    """Rows loaded from the store and rows left for analysis, as aggregates."""
    return [F.count(F.lit(1)).alias("loaded"), F.count_if(F.col("year").isNotNull() & F.col("country").isNotNull()).alias("analysed")]


def row_counts(store: DataFrame) -> DataFrame:
    """Rows loaded from the store and rows left for analysis, in one pass."""
    return store.agg(*counts())


def global_export(base: DataFrame) -> DataFrame:
    """The ten dashboard columns of every analysis row."""
    return base.select("title", "year", "country", "city", "keyword", "source",
                       "authors", "abstract", "doi", "url")


def resolve_year(df: DataFrame) -> DataFrame:
    """Use the ``year`` column when it exists, else ``date_pub`` as an integer.

    This is a decision on the schema, not a per-row fallback.
    """
    if "year" in df.columns:
        return df
    from biblioscope.functions.text import parse_int
    return df.withColumn("year", parse_int(F.col("date_pub")))


def export_slim(df: DataFrame, keyword: str | None = None) -> DataFrame:
    """The slim dashboard table, optionally for one exact keyword."""
    df = resolve_year(df)
    out = df.filter(F.col("year").isNotNull() & F.col("country").isNotNull())
    if keyword is not None:
        out = out.filter(F.col("keyword") == F.lit(keyword))
    return out.select("title", F.col("year").cast("int").alias("year"), "country",
                      "city", "keyword", "source")


# Reports that are written as files by ``run_reports``, in file-name order.
WRITTEN_REPORTS = {
    "publications_by_year": publications_by_year,
    "publications_by_country": publications_by_country,
    "publications_by_keyword": publications_by_keyword,
    "publications_by_city": publications_by_city,
    "top_keywords": top_keywords,
    "country_keyword_matrix": country_keyword_matrix,
    "temporal_evolution": temporal_evolution,
    "quartiles_distribution": quartiles_distribution,
    "top_authors": top_authors,
    "top_laboratories": top_laboratories,
}


# Reference SQL (DuckDB, over views named after the tables) stating each report.
ANALYSIS_BASE_SQL = f"""SELECT seq, title, year, citations, country, city, keyword, source, quartile, authors
FROM {_B} b"""
GLOBAL_STATS_SQL = f"""SELECT count(*) AS total, avg(citations) AS avg_citations, min(year) AS min_year,
max(year) AS max_year FROM {_B} b"""
PUBLICATIONS_BY_YEAR_SQL = f"""SELECT year, count(*) AS count, avg(citations) AS avg_citations
FROM {_B} b GROUP BY year ORDER BY year"""
PUBLICATIONS_BY_COUNTRY_SQL = f"""SELECT country, count(*) AS count FROM {_B} b GROUP BY country
ORDER BY count DESC, country LIMIT 10"""
PUBLICATIONS_BY_KEYWORD_SQL = f"""SELECT keyword, count(*) AS count FROM {_B} b GROUP BY keyword
ORDER BY count DESC, keyword NULLS LAST"""
PUBLICATIONS_BY_CITY_SQL = f"""SELECT city, country, count(*) AS count FROM {_B} b GROUP BY city, country
ORDER BY count DESC, city NULLS LAST, country LIMIT 10"""
TOP_KEYWORDS_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM {_B} b) w
WHERE regexp_full_match(word, '[a-z]{{4,}}') GROUP BY word ORDER BY count DESC, word LIMIT 50"""
TRENDING_TITLE_WORDS_SQL = f"""WITH w AS (SELECT year, word, count(*) AS n FROM (
  SELECT year, unnest(list_distinct(string_split(lower(title), ' '))) AS word FROM {_B} b) t
  WHERE regexp_full_match(word, '[a-z]{{4,}}') GROUP BY ALL),
s AS (SELECT year, count(*) AS size FROM {_B} b GROUP BY year),
r AS (SELECT w.year, w.word, w.n, w.n / s.size AS share, w.n / s.size - coalesce(v.n, 0) / p.size AS rise,
  w.n::HUGEINT * p.size - coalesce(v.n, 0)::HUGEINT * s.size AS numerator
  FROM w JOIN s ON s.year = w.year JOIN s p ON p.year = w.year - 1
  LEFT JOIN w v ON v.year = w.year - 1 AND v.word = w.word)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY numerator DESC, word) AS rank, word, n AS publications, share, rise
FROM r WHERE numerator > 0 QUALIFY rank <= 10"""
COUNTRY_KEYWORD_MATRIX_SQL = f"""SELECT country, keyword, count(*) AS count FROM {_B} b
GROUP BY country, keyword ORDER BY count DESC, country, keyword NULLS LAST LIMIT 20"""
TEMPORAL_EVOLUTION_SQL = f"""SELECT year, keyword, count(*) AS count FROM {_B} b GROUP BY year, keyword
ORDER BY year, keyword NULLS LAST"""
QUARTILES_DISTRIBUTION_SQL = f"""SELECT quartile, count(*) AS count FROM {_B} b GROUP BY quartile
ORDER BY quartile NULLS LAST"""
TOP_AUTHORS_SQL = f"""SELECT author, count(*) AS publications
FROM (SELECT unnest(authors) AS author FROM {_B} b) m GROUP BY author
ORDER BY publications DESC, author NULLS LAST LIMIT 20"""
TOP_LABORATORIES_SQL = f"""SELECT city || ' Research Center' AS laboratory, publications FROM (
SELECT city, country, count(*) AS publications FROM {_B} b GROUP BY city, country
ORDER BY publications DESC, city NULLS LAST, country LIMIT 20) g
ORDER BY publications DESC, city NULLS LAST, country"""
ROW_COUNTS_SQL = """SELECT count(*) AS loaded,
count(*) FILTER (WHERE year IS NOT NULL AND country IS NOT NULL) AS analysed FROM publications"""
INSPECT_STORE_SQL = """SELECT count(*) AS documents, min(seq) AS first_seq, arg_min(title, seq) AS first_title,
arg_min(doi, seq) AS first_doi FROM publications"""
GLOBAL_EXPORT_SQL = f"""SELECT title, year, country, city, keyword, source, authors, abstract, doi, url
FROM {_B} b"""
EXPORT_SLIM_SQL = f"""SELECT title, year, country, city, keyword, source FROM {_B} b"""
