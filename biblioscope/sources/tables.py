"""Table access: declared-schema reads of the named tables, and scratch space.

Jobs take a folder of tables (``<root>/<name>.parquet``) or explicit paths.
Intermediate results that must survive executor loss are written under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from biblioscope import schema

TABLE_SCHEMAS = {
    "publications": schema.STORE,
    "raw_items": schema.RAW_ITEM,
    "listing_pages": schema.LISTING_PAGE,
    "detail_pages": schema.DETAIL_PAGE,
    "search_terms": schema.SEARCH_TERM,
    "institutions": schema.INSTITUTION,
    "item_exports": schema.EXPORT_LINE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table with its declared schema (no inference).

    Columns the file lacks come back as nulls, so a table written by an
    older producer still conforms.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder, since a machine-local folder
    is not reachable by executors on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="biblioscope-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/biblioscope/{purpose}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, p = hadoop_fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A setting of the session that holds within this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to publish a finished output)."""
    fs, p = hadoop_fs(spark, path)
    fs.create(p, True).close()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the data once
    (a reliable RDD checkpoint computes it a second time to write it), and
    the written files survive the loss of any executor.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
