"""Star-schema warehouse built from the analysis rows of the store.

Dimensions are "insert if absent" tables whose surrogate key is the number of
the first row that carried the value, so each is one grouped ``min`` over the
numbered rows (partial aggregation, no per-row lookups).  Facts join the rows
to the dimensions on natural keys.  Numbering uses ``number_rows``, which
never gathers rows into one task.  ``check_star`` recounts the key, unique,
not-null, reference and length rules a relational target would enforce.
"""

from __future__ import annotations

from functools import reduce
from operator import add as add_up, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioscope.functions.joins import left_lookup
from biblioscope.operators.numbering import number_rows
from biblioscope.operators.reports import analysis_base
from biblioscope.sources.tables import materialize

DEFAULTS = {
    "title": "Sans titre", "city": "Inconnu", "country": "Inconnu",
    "keyword": "Non spécifié", "source": "Autre",
}
ROW_COLUMNS = ["id_pub", "seq", "title", "year", "country", "city", "keyword", "source",
               "latitude", "longitude", "authors", "quartile", "citations", "impact_factor"]
LENGTH_LIMITS = {
    "d_geographie": {"pays": 100, "ville": 100},
    "d_sujet": {"mot_cle": 100},
    "d_source": {"nom_source": 100},
    "d_auteurs": {"nom_auteur": 200},
    "f_publications": {"quartile": 2},
}


def warehouse_rows(store: DataFrame, last: int = 0) -> DataFrame:
    """Analysis rows numbered ``id_pub`` from ``last`` + 1 on in seq order, with defaults for nulls.

    Written once to the checkpoint folder: every dimension and fact reads it.
    """
    cols = [c for c in ROW_COLUMNS if c != "id_pub"]
    base = analysis_base(store, [c for c in cols if c in store.columns])
    for c in cols:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None))
    numbered = number_rows(base, ["seq"], "id_pub")
    filled = numbered.withColumns({
        "id_pub": F.col("id_pub") + last,
        **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in DEFAULTS.items()},
        "latitude": F.coalesce(F.col("latitude"), F.lit(0.0)),
        "longitude": F.coalesce(F.col("longitude"), F.lit(0.0)),
        "authors": F.coalesce(F.col("authors"), F.array().cast("array<string>")),
    })
    return materialize(filled.select(*ROW_COLUMNS), "warehouse-rows")


def dim_time(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("year").alias("annee")).agg(F.min("id_pub").alias("id_temps"))
            .select("id_temps", "annee"))


def dim_geography(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("latitude", "longitude"), F.col("id_pub"))
    return (rows.groupBy(F.col("country").alias("pays"), F.col("city").alias("ville"))
            .agg(F.min("id_pub").alias("id_geo"), first.alias("c"))
            .select("id_geo", "pays", "ville", F.col("c.latitude").alias("latitude"),
                    F.col("c.longitude").alias("longitude")))


def dim_subject(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("keyword").alias("mot_cle")).agg(F.min("id_pub").alias("id_sujet"))
            .select("id_sujet", "mot_cle"))


def dim_source(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("source").alias("nom_source")).agg(F.min("id_pub").alias("id_source"))
            .select("id_source", "nom_source"))


def named(author: str) -> Column:
    """Whether a column holds an author's name, not a gap or placeholder."""
    return F.col(author).isNotNull() & ~F.col(author).isin("", "Unknown")


def author_mentions(rows: DataFrame, last: int = 0) -> DataFrame:
    """Named mentions numbered from ``last`` + 1 on in (id_pub, list position) order."""
    m = (rows.select("id_pub", F.posexplode("authors").alias("pos", "nom_auteur"))
         .filter(named("nom_auteur")))
    return number_rows(m, ["id_pub", "pos"], "mention_no").withColumn("mention_no", F.col("mention_no") + last)


def dim_author(mentions: DataFrame) -> DataFrame:
    return (mentions.groupBy("nom_auteur").agg(F.min("mention_no").alias("id_auteur"))
            .select("id_auteur", "nom_auteur"))


def fact_publications(rows: DataFrame, dims: dict[str, DataFrame], quality: bool = False) -> DataFrame:
    """One fact per row with its four dimension keys (and the quality columns in v2)."""
    f = (rows.join(dims["d_temps"], rows["year"] == dims["d_temps"]["annee"], "left")
         .join(dims["d_geographie"].select("id_geo", "pays", "ville"),
               (F.col("country") == F.col("pays")) & (F.col("city") == F.col("ville")), "left")
         .join(dims["d_sujet"], F.col("keyword") == F.col("mot_cle"), "left")
         .join(dims["d_source"], F.col("source") == F.col("nom_source"), "left"))
    cols = [F.col("id_pub"), F.col("title").alias("titre"), "id_temps", "id_geo", "id_sujet",
            "id_source", F.lit(1).alias("nb_publications")]
    if quality:
        cols += ["quartile", F.col("citations").alias("nb_citations"), "impact_factor"]
    return f.select(*cols)


def bridge_publication_author(mentions: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (id_pub, id_auteur) pairs; a repeated name in a paper counts once."""
    pairs = mentions.select("id_pub", "nom_auteur").distinct()
    return pairs.join(authors, "nom_auteur").select("id_pub", "id_auteur")


def core_dims(rows: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions every fact row refers to, each written once.

    Facts, bridge and checks all read them, and each is at most one row per
    distinct value.
    """
    return {
        "d_temps": materialize(dim_time(rows), "warehouse-dim"),
        "d_geographie": materialize(dim_geography(rows), "warehouse-dim"),
        "d_sujet": materialize(dim_subject(rows), "warehouse-dim"),
        "d_source": materialize(dim_source(rows), "warehouse-dim"),
    }


def build_star(store: DataFrame, with_quality: bool = True, write_facts: bool = True) -> dict[str, DataFrame]:
    """The 5 tables of the first schema, or the 7 of the second.

    Dimensions are always written once to the checkpoint folder.  With
    ``write_facts`` the fact and bridge tables are too, for callers that read
    them several times; a loader that writes them to their target anyway
    passes ``False``.
    """
    rows = warehouse_rows(store)
    dims = core_dims(rows)
    if with_quality:
        mentions = materialize(author_mentions(rows), "warehouse-mentions")
        dims["d_auteurs"] = materialize(dim_author(mentions), "warehouse-dim")
    tables = dict(dims)
    tables["f_publications"] = fact_publications(rows, dims, quality=with_quality)
    if with_quality:
        tables["f_publications_auteurs"] = bridge_publication_author(mentions, dims["d_auteurs"])
        tables[COUNTERS] = last_numbers(rows, mentions)
    if write_facts:
        for name in ("f_publications", "f_publications_auteurs"):
            if name in tables:
                tables[name] = materialize(tables[name], "warehouse-fact")
    return tables


#: One row beside the seven tables: the last numbers given to publications and author mentions.
COUNTERS = "counters"


def last_numbers(rows: DataFrame, mentions: DataFrame, publications: int = 0, named: int = 0) -> DataFrame:
    """The last id_pub and mention_no, or those given where there are no new ones."""
    return rows.agg(F.coalesce(F.max("id_pub"), F.lit(publications)).cast("bigint").alias("publications")).crossJoin(
        mentions.agg(F.coalesce(F.max("mention_no"), F.lit(named)).cast("bigint").alias("mentions")))


def continue_dimension(fresh: DataFrame, existing: DataFrame, name: str) -> DataFrame:
    """The values of new rows, with their key in ``existing`` where they have one; ``added`` marks the others.

    ``existing`` is first narrowed down to these values, so Spark can send the
    few new ones to a large dimension instead of shuffling it.
    """
    key, natural = PRIMARY_KEYS[name][0], NATURAL_KEYS[name]
    known = existing.select(*natural, F.col(key).alias("_known")).join(fresh.select(*natural), natural)
    return (fresh.join(known, natural, "left").withColumns({key: F.coalesce("_known", key), "added": F.col("_known").isNull()})
            .select(*fresh.columns, "added"))


def extend_star(store_rows: DataFrame, existing: dict[str, DataFrame], publications: int, mentions: int) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """What new store rows add to the seven tables, and the same with all dimension rows that they refer to.

    ``publications`` and ``mentions`` are the last numbers given so far, and new
    ones continue from them.  A value that a dimension holds keeps its key; a new
    value takes the number of the first new row that carries it.  So rows that
    come after all others give the tables that a full load would give.
    ``arrivals`` has the seq of every new publication.
    """
    rows = warehouse_rows(store_rows, publications)
    named = materialize(author_mentions(rows, mentions), "warehouse-mentions")
    fresh = {"d_temps": dim_time(rows), "d_geographie": dim_geography(rows), "d_sujet": dim_subject(rows),
             "d_source": dim_source(rows), "d_auteurs": dim_author(named)}
    used = {name: materialize(continue_dimension(values, existing[name], name), "warehouse-dim") for name, values in fresh.items()}
    added = {name: values.filter("added").drop("added") for name, values in used.items()}
    facts = {"f_publications": materialize(fact_publications(rows, used, quality=True), "warehouse-fact"),
             "f_publications_auteurs": materialize(bridge_publication_author(named, used["d_auteurs"]), "warehouse-fact")}
    more = {COUNTERS: last_numbers(rows, named, publications, mentions), "arrivals": rows.select("id_pub", "seq")}
    return added | facts | more, used | facts


PRIMARY_KEYS = {
    "d_temps": ["id_temps"], "d_geographie": ["id_geo"], "d_sujet": ["id_sujet"],
    "d_source": ["id_source"], "d_auteurs": ["id_auteur"], "f_publications": ["id_pub"],
    "f_publications_auteurs": ["id_pub", "id_auteur"],
}
NATURAL_KEYS = {
    "d_temps": ["annee"], "d_geographie": ["pays", "ville"], "d_sujet": ["mot_cle"],
    "d_source": ["nom_source"], "d_auteurs": ["nom_auteur"],
}
NOT_NULL = {"d_temps": "annee", "d_sujet": "mot_cle", "d_source": "nom_source", "d_auteurs": "nom_auteur"}
FOREIGN_KEYS = {
    "f_publications": [("id_temps", "d_temps"), ("id_geo", "d_geographie"),
                       ("id_sujet", "d_sujet"), ("id_source", "d_source")],
    "f_publications_auteurs": [("id_pub", "f_publications"), ("id_auteur", "d_auteurs")],
}


def _dup_or_null(df: DataFrame, keys: list[str], null_counts: bool) -> DataFrame:
    """Rows whose key repeats (every copy counts), plus rows with a null key part."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.sum(F.when((F.col("n") > 1) & ~any_null, F.col("n")).otherwise(0))
    nulls = F.sum(F.when(any_null, F.col("n")).otherwise(0))
    total = repeated + nulls if null_counts else repeated
    return g.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("violations"))


def check_star(tables: dict[str, DataFrame]) -> DataFrame:
    """table, rule, violations: one row per table and rule that applies, zeros included."""
    parts = []

    def add(table: str, rule: str, counted: DataFrame):
        parts.append(counted.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                                    F.col("violations")))

    for t, keys in PRIMARY_KEYS.items():
        if t in tables:
            add(t, "primary_key", _dup_or_null(tables[t], keys, True))
    for t, keys in NATURAL_KEYS.items():
        if t in tables:
            add(t, "unique", _dup_or_null(tables[t], keys, False))
    for t, c in NOT_NULL.items():
        if t in tables:
            add(t, "not_null", tables[t].agg(F.count_if(F.col(c).isNull()).cast("bigint").alias("violations")))
    for t, refs in FOREIGN_KEYS.items():
        if t not in tables or any(d not in tables for _, d in refs):
            continue
        facts = tables[t]
        for col, dim in refs:
            known = tables[dim].select(F.col(PRIMARY_KEYS[dim][0]).alias(f"_{col}"))
            known = known.filter(F.col(f"_{col}").isNotNull()).distinct()
            facts = left_lookup(facts, known, col, f"_{col}")
        bad = reduce(or_, (F.col(col).isNotNull() & F.col(f"_{col}").isNull() for col, _ in refs))
        add(t, "foreign_key", facts.agg(F.count_if(bad).cast("bigint").alias("violations")))
    for t, limits in LENGTH_LIMITS.items():
        if t in tables:
            # every string counts, so a row can hold several
            over = [F.count_if(F.length(c) > lim) for c, lim in limits.items() if c in tables[t].columns]
            add(t, "length", tables[t].agg(reduce(add_up, over, F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_summary(tables: dict[str, DataFrame], by: list[str] | None = None) -> DataFrame:
    """Publications, citations and mean impact factor by dimension attributes (default: annee)."""
    by = by or ["annee"]
    f = tables["f_publications"]
    attr_dims = {"annee": "d_temps", "pays": "d_geographie", "ville": "d_geographie",
                 "mot_cle": "d_sujet", "nom_source": "d_source"}
    fk = {"d_temps": "id_temps", "d_geographie": "id_geo", "d_sujet": "id_sujet", "d_source": "id_source"}
    for dim in dict.fromkeys(attr_dims[b] for b in by):
        cols = [fk[dim]] + [b for b in by if attr_dims[b] == dim]
        f = f.join(tables[dim].select(*cols), fk[dim], "left")
    agg = f.groupBy(*by).agg(
        F.sum("nb_publications").cast("bigint").alias("publications"),
        F.sum("nb_citations").cast("bigint").alias("citations"),
        F.avg("impact_factor").alias("avg_impact_factor"),
    )
    return agg.orderBy(*[F.col(b).asc_nulls_last() for b in by])


# Reference SQL (DuckDB) for the warehouse tables.
WAREHOUSE_DEFAULTS_SQL = """SELECT row_number() OVER (ORDER BY seq) AS id_pub, seq,
 coalesce(title, 'Sans titre') AS title, year, coalesce(country, 'Inconnu') AS country,
 coalesce(city, 'Inconnu') AS city, coalesce(keyword, 'Non spécifié') AS keyword,
 coalesce(source, 'Autre') AS source, coalesce(latitude, 0.0) AS latitude, coalesce(longitude, 0.0) AS longitude,
 coalesce(authors, []::VARCHAR[]) AS authors, quartile, citations, impact_factor
FROM publications WHERE year IS NOT NULL AND country IS NOT NULL"""
_W = f"({WAREHOUSE_DEFAULTS_SQL}) w"
DIM_TIME_SQL = f"SELECT min(id_pub) AS id_temps, year AS annee FROM {_W} GROUP BY year"
DIM_GEOGRAPHY_SQL = f"""SELECT min(id_pub) AS id_geo, country AS pays, city AS ville,
 arg_min(latitude, id_pub) AS latitude, arg_min(longitude, id_pub) AS longitude FROM {_W} GROUP BY country, city"""
DIM_SUBJECT_SQL = f"SELECT min(id_pub) AS id_sujet, keyword AS mot_cle FROM {_W} GROUP BY keyword"
DIM_SOURCE_SQL = f"SELECT min(id_pub) AS id_source, source AS nom_source FROM {_W} GROUP BY source"
_MENTIONS = f"""(SELECT id_pub, nom_auteur, row_number() OVER (ORDER BY id_pub, pos) AS mention_no
 FROM (SELECT id_pub, unnest(authors) AS nom_auteur, unnest(range(len(authors))) AS pos FROM {_W}) e
 WHERE nom_auteur IS NOT NULL AND nom_auteur <> '' AND nom_auteur <> 'Unknown') m"""
DIM_AUTHOR_SQL = f"SELECT min(mention_no) AS id_auteur, nom_auteur FROM {_MENTIONS} GROUP BY nom_auteur"
FACT_PUBLICATIONS_SQL = f"""SELECT w.id_pub, w.title AS titre, t.id_temps, g.id_geo, s.id_sujet, o.id_source,
 1 AS nb_publications FROM {_W}
 JOIN ({DIM_TIME_SQL}) t ON w.year = t.annee
 JOIN ({DIM_GEOGRAPHY_SQL}) g ON w.country = g.pays AND w.city = g.ville
 JOIN ({DIM_SUBJECT_SQL}) s ON w.keyword = s.mot_cle
 JOIN ({DIM_SOURCE_SQL}) o ON w.source = o.nom_source"""
FACT_PUBLICATIONS_QUALITY_SQL = f"""SELECT f.*, w.quartile, w.citations AS nb_citations, w.impact_factor
FROM ({FACT_PUBLICATIONS_SQL}) f JOIN {_W} ON f.id_pub = w.id_pub"""
BRIDGE_PUBLICATION_AUTHOR_SQL = f"""SELECT DISTINCT m.id_pub, a.id_auteur FROM {_MENTIONS}
 JOIN ({DIM_AUTHOR_SQL}) a ON m.nom_auteur = a.nom_auteur"""
STAR_SUMMARY_SQL = f"""SELECT t.annee, CAST(sum(f.nb_publications) AS BIGINT) AS publications,
 CAST(sum(f.nb_citations) AS BIGINT) AS citations, avg(f.impact_factor) AS avg_impact_factor
FROM ({FACT_PUBLICATIONS_QUALITY_SQL}) f JOIN ({DIM_TIME_SQL}) t ON f.id_temps = t.id_temps
GROUP BY t.annee ORDER BY t.annee"""
