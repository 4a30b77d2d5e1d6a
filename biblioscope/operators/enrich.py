"""Enrichment from caller-supplied lookup tables.

Nothing here invents data at random.  Locations come from an institutions
lookup, by affiliation or by a repeatable hash draw, and missing quality
metrics are filled by a repeatable draw keyed by DOI.  Only nulls are filled,
and rows filled by a draw are flagged, so imputed values are never mistaken
for observed ones.  Draws depend on the key alone, never on partitioning or
row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.functions.joins import left_lookup
from biblioscope.functions.text import unit_draw, whole_draw
from biblioscope.operators.numbering import number_rows
from biblioscope.sources.tables import materialize

LOCATION_COLUMNS = ["institution", "country", "city", "latitude", "longitude"]

# Warehouse quartile draw: Q1 1/3, Q2 1/3, Q3 1/6, Q4 1/6, in that order.
QUARTILE_WEIGHTS = [("Q1", 1 / 3), ("Q2", 1 / 3), ("Q3", 1 / 6), ("Q4", 1 / 6)]
# Inclusive ranges per quartile: citations, and impact factor in hundredths.
TIER_RANGES = {
    "Q1": ((50, 500), (300, 1000)),
    "Q2": ((20, 100), (150, 400)),
    "Q3": ((0, 30), (10, 200)),
    "Q4": ((0, 30), (10, 200)),
}


def enrich_location(df: DataFrame, locations: DataFrame, on: str = "affiliation") -> DataFrame:
    """Fill null location columns from the lookup row with the same ``on`` value.

    The lookup has one row per key, so the join never multiplies rows.  The
    planner broadcasts it when its measured size is small and otherwise
    shuffles both sides (adaptive skew handling splits a hot affiliation);
    rows without an affiliation skip the join.
    """
    lookup = locations.select(F.col(on).alias("_k"), *[F.col(c).alias(f"_l_{c}") for c in LOCATION_COLUMNS])
    joined = left_lookup(df, lookup, on, "_k")
    filled = F.lit(False)
    for c in LOCATION_COLUMNS:
        filled = filled | (F.col(c).isNull() & F.col(f"_l_{c}").isNotNull())
    out = joined.withColumn("filled", filled)
    for c in LOCATION_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_l_{c}")))
    return out.drop("_k", *[f"_l_{c}" for c in LOCATION_COLUMNS])


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """The first choice whose cumulative weight exceeds ``u``."""
    expr, cum = None, 0.0
    for value, weight in choices[:-1]:
        cum += weight
        expr = (F.when(u < cum, F.lit(value)) if expr is None else expr.when(u < cum, F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def assign_weighted(df: DataFrame, column: str = "quartile", key: str = "doi",
                    choices: list[tuple[str, float]] | None = None, seed: int = 42) -> DataFrame:
    """Fill null ``column`` with a repeatable weighted draw keyed by ``key``; flag filled rows."""
    choices = choices or QUARTILE_WEIGHTS
    u = unit_draw(seed, column, F.col(key))
    missing = F.col(column).isNull()
    return df.withColumns({
        "imputed": missing,
        column: F.when(missing, weighted_choice(u, choices)).otherwise(F.col(column)),
    })


def impute_by_tier(df: DataFrame, key: str = "doi", seed: int = 42,
                   ranges: dict | None = None) -> DataFrame:
    """Fill null citations and impact factors within the quartile's range.

    Quartiles are filled first by ``assign_weighted``.  Citations become
    ``lo + floor(u * (hi - lo + 1))``; impact factors are drawn the same way in
    whole hundredths, then divided by 100.
    """
    ranges = ranges or TIER_RANGES
    q = assign_weighted(df, "quartile", key, seed=seed).drop("imputed")
    uc = unit_draw(seed, "citations", F.col(key))
    ui = unit_draw(seed, "impact_factor", F.col(key))

    def by_tier(pick):
        expr = None
        for tier, r in ranges.items():
            v = pick(r)
            expr = F.when(F.col("quartile") == tier, v) if expr is None else expr.when(F.col("quartile") == tier, v)
        return expr

    cit = by_tier(lambda r: (F.lit(r[0][0]) + F.floor(uc * (r[0][1] - r[0][0] + 1))).cast("int"))
    imp = by_tier(lambda r: (F.lit(r[1][0]) + F.floor(ui * (r[1][1] - r[1][0] + 1))) / F.lit(100.0))
    miss_c = F.col("citations").isNull()
    miss_i = F.col("impact_factor").isNull()
    return q.withColumns({
        "imputed": miss_c | miss_i,
        "citations": F.when(miss_c, cit).otherwise(F.col("citations")),
        "impact_factor": F.when(miss_i, imp).otherwise(F.col("impact_factor")),
    })


def assign_location(df: DataFrame, locations: DataFrame, key: str = "doi", seed: int = 42,
                    column: str = "location", order: str = "affiliation") -> DataFrame:
    """Give each row one lookup row, all equally weighted, by a hash draw on ``key``.

    Lookup rows are numbered 0..N-1 in ``order`` (code-point order), and a row
    takes number ``floor(u * N)``, computed in integers from the 32-bit draw.
    The numbered lookup is joined on that number.
    """
    numbered = number_rows(locations, [order], "_idx")
    # the lookup size as a scalar subquery: evaluated once by Spark, no driver round trip
    n = locations.select(F.count(F.lit(1))).scalar()
    k = whole_draw(seed, column, F.col(key))
    drawn = df.withColumn("_idx", F.floor(k * n / F.lit(4294967296)) + 1)
    cols = [c for c in locations.columns]
    look = numbered.select("_idx", *[F.col(c).alias(f"_loc_{c}") for c in cols])
    out = drawn.join(look, "_idx", "left").drop("_idx")
    for c in cols:
        out = out.withColumn(c, F.col(f"_loc_{c}")).drop(f"_loc_{c}")
    return out


PLACE_COLUMNS = ["country", "city", "latitude", "longitude"]


def affiliation_weights(df: DataFrame, locations: DataFrame) -> DataFrame:
    """``locations`` with ``weight``, the number of rows with a country that name the affiliation."""
    named = df.filter("country is not null and affiliation is not null").groupBy("affiliation").agg(F.count(F.lit(1)).alias("weight"))
    return locations.join(named, "affiliation", "left").withColumn("weight", F.coalesce("weight", F.lit(0)))


def cumulative_ranges(weighted: DataFrame, order: str) -> tuple[DataFrame, int, int]:
    """``weighted`` with its part of the line from 0 to the total weight: low, high and the cells it touches.

    Rows follow ``order``.  Cells are as long as the mean weight, so all rows
    together touch at most twice as many cells as there are rows.  Also returns
    the total weight and a cell's length.
    """
    rows = materialize(number_rows(weighted.filter("weight > 0"), [order], "_no"), "weighted-rows")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    length = max(1, -(-total // max(1, count)))
    # sums of blocks first, so no task adds up the whole table
    block = F.floor(F.col("_no") / 10_000)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_block").orderBy("_no")
    blocks = rows.groupBy(block.alias("_block")).agg(F.sum("weight").alias("_sum")).select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    placed = rows.withColumn("_block", block).join(blocks, "_block").withColumn("high", F.col("_start") + F.sum("weight").over(within))
    low = F.col("high") - F.col("weight")
    cells = F.expr(f"sequence((high - weight) div {length}, (high - 1) div {length})")
    return placed.withColumn("low", low).withColumn("cell", F.explode(cells)).drop("_no", "_block", "_start"), total, length


def assign_weighted_location(df: DataFrame, weighted: DataFrame, key: str = "doi", seed: int = 42, column: str = "location") -> DataFrame:
    """Give rows without any location one whole row of ``weighted``, drawn by its weight; flag them as ``imputed``.

    The draw depends on ``key`` alone.  It points at a place on the line of all
    weights, and rows meet the ranges in the cell of that place, so a table of any
    size is searched by an equi-join.  With no weight at all nothing is drawn.
    """
    ranges, total, length = cumulative_ranges(weighted, "affiliation")
    missing = F.lit(True)
    for c in PLACE_COLUMNS:
        missing = missing & F.col(c).isNull()
    if not total:
        return df.withColumn("imputed", F.lit(False))
    exact = whole_draw(seed, column, F.col(key)).cast("decimal(38,0)") * F.lit(total).cast("decimal(19,0)")
    point = F.when(missing, F.floor(exact / F.lit(2**32).cast("decimal(10,0)")).cast("bigint"))
    drawn = df.withColumn("_point", point).withColumn("_cell", F.expr(f"_point div {length}"))
    rows = ranges.select("cell", "low", "high", *[F.col(c).alias(f"_{c}") for c in PLACE_COLUMNS])
    # rows that draw nothing skip the join
    hit = (drawn.filter("_point is not null").join(rows, (F.col("_cell") == F.col("cell")) & (F.col("_point") >= F.col("low")) & (F.col("_point") < F.col("high")))
           .withColumns({c: F.col(f"_{c}") for c in PLACE_COLUMNS}))
    kept = drawn.filter("_point is null")
    return (hit.select(*df.columns, F.lit(True).alias("imputed")).unionByName(kept.select(*df.columns, F.lit(False).alias("imputed"))))


# Reference SQL (DuckDB) for the lookups and draws.
ENRICH_LOCATION_SQL = """SELECT p.seq, p.affiliation,
 coalesce(p.institution, i.institution) AS institution, coalesce(p.country, i.country) AS country,
 coalesce(p.city, i.city) AS city, coalesce(p.latitude, i.latitude) AS latitude,
 coalesce(p.longitude, i.longitude) AS longitude,
 coalesce((p.institution IS NULL AND i.institution IS NOT NULL) OR (p.country IS NULL AND i.country IS NOT NULL)
  OR (p.city IS NULL AND i.city IS NOT NULL) OR (p.latitude IS NULL AND i.latitude IS NOT NULL)
  OR (p.longitude IS NULL AND i.longitude IS NOT NULL), false) AS filled
FROM publications p LEFT JOIN institutions i ON p.affiliation = i.affiliation"""


def _u_sql(column: str) -> str:
    return f"(('0x' || substr(md5('42:{column}:' || coalesce(doi, '')), 1, 8))::BIGINT / 4294967296.0)"


_Q_SQL = f"""coalesce(quartile, CASE WHEN {_u_sql('quartile')} < 1/3 THEN 'Q1' WHEN {_u_sql('quartile')} < 2/3 THEN 'Q2'
 WHEN {_u_sql('quartile')} < 5/6 THEN 'Q3' ELSE 'Q4' END)"""
ASSIGN_WEIGHTED_QUARTILE_SQL = f"""SELECT seq, {_Q_SQL} AS quartile, quartile IS NULL AS imputed FROM publications"""
IMPUTE_BY_TIER_SQL = f"""SELECT seq, q AS quartile,
 coalesce(citations, CAST(CASE WHEN q = 'Q1' THEN 50 + floor({_u_sql('citations')} * 451)
  WHEN q = 'Q2' THEN 20 + floor({_u_sql('citations')} * 81) ELSE floor({_u_sql('citations')} * 31) END AS INTEGER)) AS citations,
 coalesce(impact_factor, CASE WHEN q = 'Q1' THEN 300 + floor({_u_sql('impact_factor')} * 701)
  WHEN q = 'Q2' THEN 150 + floor({_u_sql('impact_factor')} * 251) ELSE 10 + floor({_u_sql('impact_factor')} * 191) END / 100.0) AS impact_factor,
 citations IS NULL OR impact_factor IS NULL AS imputed
FROM (SELECT *, {_Q_SQL} AS q FROM publications) p"""
