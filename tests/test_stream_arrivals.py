"""All files that wait for a stream make one micro-batch."""

import os

from biblioscope import schema
from biblioscope.operators import reports
from biblioscope.sources import io
from biblioscope.sources.tables import read_table, scratch_dir
from biblioscope.streaming import pipelines


def micro_batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint.removeprefix('file:')}/commits"))


def test_items_are_taken_by_seq_whichever_file_came_first(spark):
    base = scratch_dir(spark, "arrivals-test")
    for seq in (3, 2, 1):  # three made-up versions of one article
        item = spark.createDataFrame([(seq, "Sorting rows at scale", "arXiv", "2020")], "seq long, title string, source string, year string")
        io.conform(item, schema.RAW_ITEM).coalesce(1).write.mode("append").parquet(f"{base}/in")
    pipelines.ingest_stream(spark, f"{base}/in", f"{base}/store", f"{base}/check", f"{base}/out")
    got = {row.seq: row.outcome for row in pipelines.ingest_outcomes(spark, f"{base}/out").collect()}
    assert got == {1: "inserted", 2: "duplicate", 3: "duplicate"}
    assert micro_batches(f"{base}/check") == 1


def test_year_totals_of_many_files(spark, sf001):
    base = scratch_dir(spark, "arrivals-test")
    pubs = read_table(spark, sf001, "publications")
    pubs.repartition(5).write.parquet(f"{base}/in")
    pipelines.stream_publications_by_year(spark, f"{base}/in", f"{base}/check", f"{base}/out")
    want = reports.publications_by_year(reports.analysis_base(pubs)).collect()
    assert pipelines.publications_by_year_snapshot(spark, f"{base}/out").collect() == want
    assert micro_batches(f"{base}/check") == 1
