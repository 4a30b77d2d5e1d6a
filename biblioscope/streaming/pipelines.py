"""Structured Streaming versions of the ingest, extraction and year report.

All three use file sources (new Parquet files in a folder) and a checkpoint
location supplied by the caller, and run with ``trigger(availableNow=True)``
by default: process everything that has arrived, then stop.
Restarting with the same checkpoint continues where the last run stopped.
All files that wait make one micro-batch, so the time of a run grows with their
rows, not with the number of files.  ``max_files_per_trigger`` sets a limit;
micro-batches then follow the files' modification times.

Exactly-once output comes from the sinks, not from the stream engine alone:
each micro-batch writes into its own ``batch_id=<n>`` folder and a committed
folder is never written again, so a replayed micro-batch writes nothing twice.

* ``ingest_stream``: the store itself is the dedup state.  A micro-batch is
  compared with the store as it stood before that batch (partition pruning on
  ``batch_id``), so a replay reaches the same outcomes, and no key inserted by
  an earlier micro-batch is ever inserted again.  A watermark or streaming
  ``dropDuplicates`` would not do: keys are never forgotten and "either key"
  is not one key.
* ``stream_extract_listings``: pages are parsed once, when they arrive; the
  crawl scope depends on pages that may arrive later (a late empty page takes
  the later pages of its term out of scope), so parsed entries and per-page
  yields are kept, and ``listing_items`` applies the scope over everything that
  has arrived.
* ``stream_publications_by_year``: a stateful streaming aggregation of counts
  and citation sums per year; the running totals live in the checkpoint's
  state store.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biblioscope import schema
from biblioscope.operators import extract, reports
from biblioscope.plans import jobs
from biblioscope.sources import io
from biblioscope.sources.commits import attempt_path, commits, pieces, write_batch
from biblioscope.sources.tables import materialize, session_setting


#: Parts of the yearly totals' state, which has one row for each year.  A checkpoint keeps the number it began with.
STATE_PARTS = 8

#: Folders of a store that a micro-batch reads before small ones are merged.
MAX_FOLDERS = 20


def _committed_batches(spark: SparkSession, root: str) -> list[str]:
    return [attempt_path(root, commit) for commit in commits(spark, root)]


def _stream_name(checkpoint: str) -> str:
    """A stream's name within its outputs, so another checkpoint never meets its batch numbers."""
    return f"stream-{zlib.crc32(checkpoint.encode()):08x}"


def _arriving(spark: SparkSession, source: str, declared: StructType, max_files: int | None) -> DataFrame:
    """Rows of the Parquet files that arrive under ``source``, by default all waiting files at once."""
    reader = spark.readStream.schema(declared)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str, once: bool = True):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    q = w.start()
    if once:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, source: str, store: str, checkpoint: str, outcomes: str,
                  max_files_per_trigger: int | None = None, spider_name: str = "arxiv", once: bool = True):
    """Ingest raw items arriving as Parquet files under ``source`` into ``store``.

    A micro-batch's store id joins its number with a hash of the checkpoint
    folder, so it never meets the id of a submitted batch or another stream.
    Within a micro-batch items are taken by ``seq``, whichever file holds them.
    Small appends are merged once the store has more than ``MAX_FOLDERS`` folders.
    """
    raw = _arriving(spark, source, schema.RAW_ITEM, max_files_per_trigger)

    def each(batch: DataFrame, epoch_id: int) -> None:
        bid = f"{_stream_name(checkpoint)}-{epoch_id}"
        out = jobs.ingest_batch(batch, store, bid, spider_name)
        write_batch(out, outcomes, bid)
        if len(pieces(spark, store)) > MAX_FOLDERS:
            io.merge_commits(spark, store, growth=2)

    return _run(raw.writeStream.foreachBatch(each), checkpoint, once)


def ingest_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """All committed micro-batch outcomes: seq, outcome, reason, title, doi."""
    paths = _committed_batches(spark, outcomes)
    cols = "seq bigint, outcome string, reason string, title string, doi string"
    if not paths:
        return spark.createDataFrame([], cols)
    return spark.read.schema(cols).parquet(*paths)


# ---------------------------------------------------------------- extraction

def stream_extract_listings(spark: SparkSession, source: str, checkpoint: str, out: str,
                            max_files_per_trigger: int | None = None, once: bool = True):
    """Parse listing pages as they arrive; keep entries and per-page yields."""
    pages = _arriving(spark, source, schema.LISTING_PAGE, max_files_per_trigger)

    def each(batch: DataFrame, epoch_id: int) -> None:
        parsed = extract.parse_pages(batch, extract.MAX_OFFSET)
        yields = parsed.select("page_id", "keyword", "offset", "valid")
        items = extract.stamp_listing_source(extract.valid_items(parsed)).select(*extract.ITEM_COLUMNS, "offset")
        bid = f"{_stream_name(checkpoint)}-{epoch_id}"
        write_batch(yields, f"{out}/pages", bid)
        write_batch(items, f"{out}/entries", bid)

    return _run(pages.writeStream.foreachBatch(each), checkpoint, once)


def listing_items(spark: SparkSession, out: str) -> DataFrame:
    """Items of every page seen so far that is in scope given every page seen so far."""
    page_paths = _committed_batches(spark, f"{out}/pages")
    entry_paths = [p for p in _committed_batches(spark, f"{out}/entries")]
    if not page_paths or not entry_paths:
        return extract.extract_listings(spark.createDataFrame([], schema.LISTING_PAGE))
    pages = spark.read.parquet(*page_paths)
    entries = spark.read.parquet(*entry_paths)
    stop = pages.filter(F.col("valid") == 0).groupBy("keyword").agg(F.min("offset").alias("stop_offset"))
    kept = (entries.join(stop, "keyword", "left")
            .filter(F.col("stop_offset").isNull() | (F.col("offset") <= F.col("stop_offset"))))
    return kept.select(*extract.ITEM_COLUMNS)


# ---------------------------------------------------------------- year report

def stream_publications_by_year(spark: SparkSession, source: str, checkpoint: str, out: str,
                                max_files_per_trigger: int | None = None, once: bool = True):
    """Running per-year counts and citation totals of store rows as they arrive."""
    rows = _arriving(spark, source, schema.STORE, max_files_per_trigger)
    totals = (reports.analysis_base(rows, ["year", "citations", "country"]).groupBy("year")
              .agg(F.count(F.lit(1)).alias("count"), F.sum("citations").alias("citation_sum"),
                   F.count("citations").alias("citation_n")))

    def each(batch: DataFrame, epoch_id: int) -> None:
        # A replayed batch has to run even if it is published: only then does Spark commit its totals.
        write_batch(materialize(batch, "year-totals"), out, f"{_stream_name(checkpoint)}-{epoch_id}")

    with session_setting(spark, "spark.sql.shuffle.partitions", str(STATE_PARTS)):
        return _run(totals.writeStream.outputMode("complete").foreachBatch(each), checkpoint, once)


def publications_by_year_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The latest committed totals, as year, count, avg_citations."""
    paths = _committed_batches(spark, out)
    if not paths:
        return spark.createDataFrame([], "year int, count bigint, avg_citations double")
    snap = spark.read.parquet(paths[-1])
    return snap.select(
        "year", F.col("count").cast("bigint").alias("count"),
        F.when(F.col("citation_n") > 0, F.col("citation_sum") / F.col("citation_n")).alias("avg_citations"),
    ).orderBy("year")
