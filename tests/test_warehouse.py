"""Loads and additions of the warehouse, and the checks before them."""

import pytest
from pyspark.sql import functions as F

from biblioscope import schema
from biblioscope.operators import warehouse
from biblioscope.plans import catalog, jobs
from biblioscope.sources import io
from biblioscope.sources.commits import commits
from biblioscope.sources.tables import read_table, scratch_dir


def rows_of(tables):
    return {name: sorted(map(tuple, tables[name].collect()), key=str) for name in jobs.TABLES}


@pytest.fixture(scope="module")
def extended(spark, sf001):
    """A warehouse of the stored publications, to which two batches of raw items were added."""
    store, target = scratch_dir(spark, "store-test"), scratch_dir(spark, "warehouse-test")
    io.seed_store(read_table(spark, sf001, "publications"), store)
    jobs.load_store_warehouse(spark, store, target)
    raw = read_table(spark, sf001, "raw_items")
    middle = raw.select(F.percentile_approx("seq", 0.5)).first()[0]
    before = rows_of(jobs.read_warehouse(spark, target))
    for number, part in enumerate([raw.filter(F.col("seq") <= middle), raw.filter(F.col("seq") > middle)]):
        facts = jobs.ingest_to_warehouse(part, store, target, number)
    return store, target, before, part, facts.collect()


def test_additions_give_what_a_full_load_gives(spark, extended):
    store, target, before, _, facts = extended
    after = rows_of(jobs.read_warehouse(spark, target))
    other = scratch_dir(spark, "warehouse-test")
    jobs.load_store_warehouse(spark, store, other)
    assert after == rows_of(jobs.read_warehouse(spark, other))
    assert all(set(before[name]) <= set(after[name]) for name in jobs.TABLES)
    assert all(len(before[name]) < len(after[name]) for name in ("d_auteurs", "f_publications", "f_publications_auteurs"))
    stored = {r.seq: r for r in io.read_store(spark, store).collect()}
    numbers = sorted((r.id_pub, r.seq) for r in facts)
    assert [seq for _, seq in numbers] == sorted(seq for _, seq in numbers)
    assert [n for n, _ in numbers] == list(range(numbers[0][0], numbers[0][0] + len(numbers)))
    assert all((r.nb_citations, r.quartile) == (stored[r.seq].citations, stored[r.seq].quartile) for r in facts)


def test_a_replay_adds_nothing(spark, extended):
    store, target, _, batch, facts = extended
    before = rows_of(jobs.read_warehouse(spark, target))
    assert sorted(jobs.ingest_to_warehouse(batch, store, target, 1).collect()) == sorted(facts)
    assert jobs.extend_warehouse(spark, store, target) == []
    assert rows_of(jobs.read_warehouse(spark, target)) == before


def test_an_interrupted_addition_is_not_seen_and_goes_on(spark, sf001, monkeypatch):
    store, target = scratch_dir(spark, "store-test"), scratch_dir(spark, "warehouse-test")
    pubs = read_table(spark, sf001, "publications")
    io.append_publications(pubs.filter("seq % 2 = 0"), store, "even")
    jobs.load_store_warehouse(spark, store, target)
    before = rows_of(jobs.read_warehouse(spark, target))
    io.append_publications(pubs.filter("seq % 2 = 1"), store, "odd")

    def stopped(folder, *rest):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("biblioscope.sources.commits.write_marker", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.extend_warehouse(spark, store, target)
    assert rows_of(jobs.read_warehouse(spark, target)) == before
    assert [c.batch for c in jobs.extend_warehouse(spark, store, target)] == ["odd"]
    after = jobs.read_warehouse(spark, target)
    assert after["f_publications"].count() == pubs.filter("year is not null and country is not null").count()
    assert warehouse.check_star(after).filter("rule <> 'length' and violations > 0").isEmpty()


def test_an_empty_batch_and_a_missing_warehouse(spark, sf001):
    store, target = scratch_dir(spark, "store-test"), scratch_dir(spark, "warehouse-test")
    pubs = read_table(spark, sf001, "publications").limit(50)
    io.append_publications(pubs, store, "first")
    with pytest.raises(FileNotFoundError):
        jobs.extend_warehouse(spark, store, target)
    jobs.load_store_warehouse(spark, store, target)
    empty = spark.createDataFrame([], schema.RAW_ITEM)
    assert jobs.ingest_to_warehouse(empty, store, target, 7).count() == 0
    assert len(commits(spark, jobs.latest_version(spark, target))) == 1


def made_up_star(spark):
    """Tables that hold one or more violations of every rule."""
    long = "x" * 201
    frame = spark.createDataFrame
    return {
        "d_temps": frame([(1, 2020), (1, 2021), (None, None)], "id_temps long, annee int"),
        "d_geographie": frame([(1, long, long), (2, "a", "b"), (3, "a", "b")], "id_geo long, pays string, ville string"),
        "d_sujet": frame([(1, "k"), (2, None)], "id_sujet long, mot_cle string"),
        "d_source": frame([(1, "s" * 101), (2, "s" * 100)], "id_source long, nom_source string"),
        "d_auteurs": frame([(1, long), (2, "b"), (3, "b")], "id_auteur long, nom_auteur string"),
        "f_publications": frame([(1, 1, 1, 1, 1, "Q1"), (2, 9, 9, 1, 1, "Q10"), (2, 1, 1, 7, 1, None)],
                                "id_pub long, id_temps long, id_geo long, id_sujet long, id_source long, quartile string"),
        "f_publications_auteurs": frame([(1, 1), (1, 1), (5, 1), (1, None)], "id_pub long, id_auteur long"),
    }


def test_every_rule_finds_its_violations(spark):
    found = {(r.table, r.rule): r.violations for r in warehouse.check_star(made_up_star(spark)).collect()}
    assert found == {
        ("d_temps", "primary_key"): 3, ("d_geographie", "primary_key"): 0, ("d_sujet", "primary_key"): 0,
        ("d_source", "primary_key"): 0, ("d_auteurs", "primary_key"): 0, ("f_publications", "primary_key"): 2,
        ("f_publications_auteurs", "primary_key"): 3,
        ("d_temps", "unique"): 0, ("d_geographie", "unique"): 2, ("d_sujet", "unique"): 0, ("d_source", "unique"): 0, ("d_auteurs", "unique"): 2,
        ("d_temps", "not_null"): 1, ("d_sujet", "not_null"): 1, ("d_source", "not_null"): 0, ("d_auteurs", "not_null"): 0,
        ("f_publications", "foreign_key"): 2, ("f_publications_auteurs", "foreign_key"): 1,
        ("d_geographie", "length"): 2, ("d_sujet", "length"): 0, ("d_source", "length"): 1, ("d_auteurs", "length"): 1, ("f_publications", "length"): 1,
    }


@pytest.mark.parametrize("query, tables", [(catalog.load_warehouse, 7), (catalog.load_warehouse_v1, 5)])
def test_a_load_counts_its_tables(spark, sf001, query, tables):
    got = {r.table: (r.rows, r.violations) for r in query(spark, sf001).collect()}
    base = read_table(spark, sf001, "publications").filter("year is not null and country is not null")
    assert len(got) == tables and got["f_publications"] == (base.count(), 0)
    assert got["d_temps"] == (base.select("year").distinct().count(), 0)
    assert got["d_geographie"][0] == base.selectExpr("country", "coalesce(city, 'Inconnu')").distinct().count()


def test_a_load_with_broken_keys_is_not_published(spark, sf001, monkeypatch):
    target = scratch_dir(spark, "warehouse-test")
    pubs = read_table(spark, sf001, "publications").limit(20)
    jobs.load_warehouse(pubs, target)
    first = jobs.latest_version(spark, target)
    monkeypatch.setattr(warehouse, "build_star", lambda *args, **options: made_up_star(spark))
    with pytest.raises(ValueError, match="d_temps primary_key 3"):
        jobs.load_warehouse(pubs, target)
    assert jobs.latest_version(spark, target) == first
