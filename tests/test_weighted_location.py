"""Weighted locations against a search through cumulative weights."""

import hashlib
from collections import Counter
from fractions import Fraction

from biblioscope.operators import enrich
from biblioscope.plans import catalog
from biblioscope.sources.tables import read_table

PLACE = ("country", "city", "latitude", "longitude")


def drawn(doi, weights):
    u = Fraction(int(hashlib.md5(f"42:location:{doi or ''}".encode()).hexdigest()[:8], 16), 2**32)
    total, high = sum(w for _, w in weights), 0
    for name, weight in weights:
        high += weight
        if Fraction(high, total) > u:
            return name


def test_equals_a_search_in_order(spark, sf001):
    pubs = read_table(spark, sf001, "publications")
    places = {r.affiliation: r for r in read_table(spark, sf001, "institutions").collect()}
    named = Counter(r.affiliation for r in pubs.filter("country is not null").collect())
    weights = [(a, named[a]) for a in sorted(places, key=str.encode)]
    filled = {r.seq: r for r in catalog.enrich_location(spark, sf001).collect()}
    dois = {r.seq: r.doi for r in pubs.select("seq", "doi").collect()}
    got = catalog.assign_weighted_location(spark, sf001).collect()
    assert len(got) == len(filled) and any(r.imputed for r in got)
    for r in got:
        source = filled[r.seq]
        missing = all(source[c] is None for c in PLACE)
        if missing:
            source = places[drawn(dois[r.seq], weights)]
        assert r.imputed == missing and all(r[c] == source[c] for c in PLACE)


def test_shares_follow_the_weights_and_no_weight_draws_nothing(spark):
    rows = [(i, f"d{i}", None, None, None, None) for i in range(20_000)]
    df = spark.createDataFrame(rows, "seq long, doi string, country string, city string, latitude double, longitude double")
    table = spark.createDataFrame([("a", "A", 1), ("b", "B", 0), ("c", "C", 996), ("d", "D", 3)], "affiliation string, country string, weight long")
    table = table.selectExpr("*", "country as city", "1.0D as latitude", "2.0D as longitude")
    found = {r.country: r["count"] for r in enrich.assign_weighted_location(df, table).groupBy("country").count().collect()}
    assert set(found) == {"A", "C", "D"} and sum(found.values()) == 20_000 and abs(found["C"] / 20_000 - 0.996) < 0.002
    again = enrich.assign_weighted_location(df.repartition(13), table).groupBy("country").count().collect()
    assert {r.country: r["count"] for r in again} == found
    none = enrich.assign_weighted_location(df, table.withColumn("weight", table.weight * 0))
    assert none.filter("imputed or country is not null").isEmpty() and none.count() == 20_000
