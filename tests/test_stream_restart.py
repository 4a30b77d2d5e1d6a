"""Streams that stop after a batch is published, but before the engine notes it, go on without loss or repeats."""

import os

import pytest

from biblioscope import schema
from biblioscope.operators import extract, reports
from biblioscope.sources import io
from biblioscope.sources.tables import read_table, scratch_dir
from biblioscope.streaming import pipelines


def arrive(df, folder, parts=2):
    for i in range(parts):
        df.filter(f"crc32(cast({df.columns[0]} as string)) % {parts} = {i}").coalesce(1).write.mode("append").parquet(folder)


def forget_last_commit(checkpoint):
    """Take back the engine's note of the last batch, as if the run had stopped before it."""
    folder = f"{checkpoint.removeprefix('file:')}/commits"
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")


@pytest.fixture()
def base(spark):
    return scratch_dir(spark, "restart-test")


def test_year_totals(spark, sf001, base):
    pubs = read_table(spark, sf001, "publications")
    arrive(pubs, f"{base}/in")
    want = reports.publications_by_year(reports.analysis_base(pubs)).collect()
    pipelines.stream_publications_by_year(spark, f"{base}/in", f"{base}/check", f"{base}/out")
    forget_last_commit(f"{base}/check")
    pipelines.stream_publications_by_year(spark, f"{base}/in", f"{base}/check", f"{base}/out")
    assert pipelines.publications_by_year_snapshot(spark, f"{base}/out").collect() == want
    arrive(pubs, f"{base}/in", 1)
    pipelines.stream_publications_by_year(spark, f"{base}/in", f"{base}/check", f"{base}/out")
    got = pipelines.publications_by_year_snapshot(spark, f"{base}/out").collect()
    assert [(r.year, r["count"]) for r in got] == [(r.year, 2 * r["count"]) for r in want]


def test_listing_items_and_a_second_stream_into_the_same_output(spark, sf001, base):
    pages = read_table(spark, sf001, "listing_pages")
    early, late = pages.filter("page_id % 2 = 0"), pages.filter("page_id % 2 = 1")
    arrive(early, f"{base}/in")
    pipelines.stream_extract_listings(spark, f"{base}/in", f"{base}/check", f"{base}/out")
    forget_last_commit(f"{base}/check")
    pipelines.stream_extract_listings(spark, f"{base}/in", f"{base}/check", f"{base}/out")
    arrive(late, f"{base}/more")
    pipelines.stream_extract_listings(spark, f"{base}/more", f"{base}/other-check", f"{base}/out")
    want = extract.extract_listings(pages).select(*extract.ITEM_COLUMNS)
    assert sorted(map(str, pipelines.listing_items(spark, f"{base}/out").collect())) == sorted(map(str, want.collect()))


def test_ingest(spark, sf001, base):
    raw = read_table(spark, sf001, "raw_items").limit(300)
    io.seed_store(read_table(spark, sf001, "publications"), f"{base}/store")
    spark.createDataFrame(raw.collect(), schema.RAW_ITEM).coalesce(1).write.parquet(f"{base}/in")
    pipelines.ingest_stream(spark, f"{base}/in", f"{base}/store", f"{base}/check", f"{base}/out")
    outcomes, size = pipelines.ingest_outcomes(spark, f"{base}/out").collect(), io.read_store(spark, f"{base}/store").count()
    forget_last_commit(f"{base}/check")
    pipelines.ingest_stream(spark, f"{base}/in", f"{base}/store", f"{base}/check", f"{base}/out")
    assert sorted(pipelines.ingest_outcomes(spark, f"{base}/out").collect()) == sorted(outcomes)
    assert io.read_store(spark, f"{base}/store").count() == size
