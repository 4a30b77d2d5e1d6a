"""Merging small appends changes how many files readers read, and nothing else."""

import pytest
from pyspark.sql import functions as F

from biblioscope import schema
from biblioscope.plans import jobs
from biblioscope.sources import io
from biblioscope.sources.commits import Merge, commits, pieces
from biblioscope.sources.tables import read_table, scratch_dir


def rows(spark, store):
    return sorted(map(str, io.read_store(spark, store).collect()))


@pytest.fixture()
def store(spark, sf001):
    folder = scratch_dir(spark, "merge-test")
    pubs = read_table(spark, sf001, "publications").withColumn("year", F.when(F.col("seq") % 10 > 0, F.col("year")))
    for part in range(6):
        io.append_publications(pubs.filter(f"pmod(xxhash64(seq), 6) = {part}"), folder, part)
    return folder


def test_each_year_gets_one_file_and_keeps_its_rows(spark, store):
    before = rows(spark, store)
    layout = jobs.compact_store(spark, store).collect()
    assert rows(spark, store) == before and sum(r.publications for r in layout) == len(before)
    assert any(r.year is None for r in layout) and all(r.files_after == 1 <= r.files_before for r in layout)
    assert max(r.files_before for r in layout) == 6
    assert jobs.compact_store(spark, store).count() == len(layout) and rows(spark, store) == before


def test_batches_stay_known_and_replays_meet_their_own_history(spark, sf001, store):
    raw = read_table(spark, sf001, "raw_items").filter("seq % 4 = 0")
    first = sorted(jobs.ingest_batch(raw, store, "new").collect())
    size = io.read_store(spark, store).count()
    io.merge_commits(spark, store)
    assert sorted(jobs.ingest_batch(raw, store, "new").collect()) == first
    assert not io.append_publications(io.read_store(spark, store).limit(0), store, 3, commits(spark, store)[3].digest)
    assert io.read_store(spark, store).count() == size


def test_a_stopped_merge_and_later_appends(spark, store):
    before = rows(spark, store)
    io.read_store(spark, store).write.partitionBy("year").parquet(f"{store}/attempt=stopped")
    assert rows(spark, store) == before
    io.merge_commits(spark, store)
    late = spark.createDataFrame([(10**9, "A late title")], "seq long, title string")
    io.append_publications(late, store, "late")
    assert len(rows(spark, store)) == len(before) + 1 and len(pieces(spark, store)) == 2


def test_frequent_merges_leave_large_folders_alone(spark, store):
    io.merge_commits(spark, store)
    large = pieces(spark, store)
    for i in range(4):
        io.append_publications(spark.createDataFrame([(10**9 + i, f"Title {i}")], "seq long, title string"), store, f"small-{i}")
    assert io.merge_commits(spark, store, growth=2) == 2
    found = pieces(spark, store)
    assert found[0] == large[0] and isinstance(found[1], Merge) and io.read_store(spark, store).filter("title like 'Title _'").count() == 4


def test_an_empty_store_and_a_single_append(spark):
    folder = scratch_dir(spark, "merge-test")
    assert io.merge_commits(spark, folder) == 0 and io.merge_commits(spark, folder, growth=2) == 0
    io.append_publications(spark.createDataFrame([], schema.STORE), folder, 0)
    assert io.merge_commits(spark, folder) == 1 and jobs.compact_store(spark, folder).count() == 0
