"""The store loses nothing and doubles nothing."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from biblioscope.functions import html
from biblioscope.plans import jobs
from biblioscope.sources import io
from biblioscope.sources.commits import commits
from biblioscope.sources.tables import read_table, scratch_dir


@pytest.fixture()
def store(spark, sf001):
    folder = scratch_dir(spark, "store-test")
    io.seed_store(read_table(spark, sf001, "publications"), folder)
    return folder


def test_a_lower_id_is_compared_with_all_history(spark, sf001, store):
    raw = read_table(spark, sf001, "raw_items")
    first = jobs.ingest_batch(raw, store, 5).groupBy("outcome").count().collect()
    size = io.read_store(spark, store).count()
    again = jobs.ingest_batch(raw, store, 3)
    assert again.filter("outcome = 'inserted'").count() == 0 and io.read_store(spark, store).count() == size
    replay = jobs.ingest_batch(raw, store, 5).groupBy("outcome").count().collect()
    assert sorted(replay) == sorted(first) and io.read_store(spark, store).count() == size


def test_a_used_id_with_other_content_is_an_error(spark, sf001, store):
    raw = read_table(spark, sf001, "raw_items")
    jobs.ingest_batch(raw.limit(50), store, 1)
    with pytest.raises(ValueError, match="other content"):
        jobs.ingest_batch(raw.filter("seq % 2 = 0"), store, 1)


def test_leftovers_of_an_interrupted_attempt_are_not_read(spark, sf001, store):
    size = io.read_store(spark, store).count()
    read_table(spark, sf001, "publications").write.partitionBy("year").parquet(f"{store}/attempt=interrupted")
    assert io.read_store(spark, store).count() == size
    assert len(commits(spark, store)) == 1


def test_files_are_sorted_and_a_large_year_has_several(spark, sf001, store):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        io.append_publications(read_table(spark, sf001, "publications").withColumn("year", F.lit(2020)).repartition(8), store, "large")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [x.removeprefix("file:") for x in io.read_store(spark, store).inputFiles()]
    assert sum("year=2020" in x for x in files) > 2
    for name in files:
        words = [x.encode() for x in pq.ParquetFile(name).read(["keyword"])["keyword"].to_pylist() if x is not None]
        assert words == sorted(words)


def test_a_tag_cut_by_the_end_of_the_page_is_no_text():
    assert html.parse("<p>some text <a cla").children[0].children == ["some text "]
