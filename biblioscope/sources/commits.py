"""Batches of a growing table that appear whole or not at all.

Every attempt to write a batch has a folder of its own.  A finished attempt is
published by one empty marker file, whose name holds the commit's number, the
batch, the attempt and a digest of the batch's content.  Readers list the
markers and read the attempts that they name, so leftovers of an interrupted
attempt are never seen.  One writer at a time may commit to a table.

Many small commits can be merged: the rows of neighbouring commits are written
to one new folder, and its marker tells readers to read that instead.  The
commits stay known, so their batches are still recognised, and a replayed batch
can still read the history that it met the first time.
"""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioscope.sources.tables import hadoop_fs, write_marker

MARKERS = "_commits"
MERGES = "_merges"


@dataclasses.dataclass(frozen=True, order=True)
class Commit:
    number: int
    batch: str
    attempt: str
    digest: str

    @property
    def marker(self) -> str:
        return f"{self.number:012d}~{self.batch}~{self.attempt}~{self.digest}"


@dataclasses.dataclass(frozen=True)
class Merge:
    """A folder with all rows of the commits numbered ``first`` to ``last``."""

    first: int
    last: int
    attempt: str


def _markers(spark: SparkSession, root: str, kind: str) -> list[list[str]]:
    fs, folder = hadoop_fs(spark, f"{root.rstrip('/')}/{kind}")
    return [status.getPath().getName().split("~") for status in fs.listStatus(folder)] if fs.exists(folder) else []


def commits(spark: SparkSession, root: str) -> list[Commit]:
    """Published batches of the table at ``root`` in commit order, from one listing."""
    return sorted(Commit(int(number), batch, attempt, digest) for number, batch, attempt, digest in _markers(spark, root, MARKERS))


def pieces(spark: SparkSession, root: str, before: Commit | None = None) -> list[Commit | Merge]:
    """The fewest folders that hold every commit, or every one earlier than ``before``, in commit order."""
    end = math.inf if before is None else before.number
    known = [commit for commit in commits(spark, root) if commit.number < end]
    # merges take in whole earlier merges, so of two that overlap the wider one holds the other
    merges = sorted((int(first), -int(last), attempt) for first, last, attempt in _markers(spark, root, MERGES))
    chosen: list[Merge] = []
    for first, last, attempt in merges:
        if -last < end and (not chosen or first > chosen[-1].last):
            chosen.append(Merge(first, -last, attempt))
    single = [commit for commit in known if not any(merge.first <= commit.number <= merge.last for merge in chosen)]
    return sorted([*chosen, *single], key=span)


def span(piece: Commit | Merge) -> tuple[int, int]:
    """Numbers of the first and the last commit in a folder."""
    return (piece.first, piece.last) if isinstance(piece, Merge) else (piece.number, piece.number)


def publish_merge(spark: SparkSession, root: str, merged: list[Commit | Merge], write: Callable[[str], None]) -> Merge:
    """Let ``write`` fill a folder with the rows of neighbouring ``merged`` ones, then let readers use it in their place."""
    merge = Merge(span(merged[0])[0], span(merged[-1])[1], uuid.uuid4().hex)
    write(attempt_path(root, merge))
    write_marker(spark, f"{root.rstrip('/')}/{MERGES}/{merge.first:012d}~{merge.last:012d}~{merge.attempt}")
    return merge


def attempt_path(root: str, commit: Commit | Merge) -> str:
    return f"{root.rstrip('/')}/attempt={commit.attempt}"


def find_commit(spark: SparkSession, root: str, batch: int | str, digest: str) -> Commit | None:
    """The commit of ``batch``, or None; an error if that batch had other content."""
    for commit in commits(spark, root):
        if commit.batch == str(batch):
            if commit.digest != digest:
                raise ValueError(f"batch {batch} of {root} was committed with other content")
            return commit
    return None


def write_batch(df: DataFrame, root: str, batch: int | str, digest: str = "", partition_by: str | None = None) -> bool:
    """Write and publish a batch, unless it is published already; return whether it was written."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    return publish(df.sparkSession, root, batch, digest, writer.parquet)


def publish(spark: SparkSession, root: str, batch: int | str, digest: str, write: Callable[[str], None], number: int | None = None) -> bool:
    """Let ``write`` fill a new attempt's folder, then publish all that it holds at once.

    Nothing happens if the batch is published already.  ``number`` is the commit's
    number, by default the next one.  Returns whether the batch was written.
    """
    if "~" in str(batch) or "/" in str(batch):
        raise ValueError(f"batch name {batch!r} holds ~ or /")
    if find_commit(spark, root, batch, digest):
        return False
    if number is None:
        done = commits(spark, root)
        number = done[-1].number + 1 if done else 0
    commit = Commit(number, str(batch), uuid.uuid4().hex, digest)
    write(attempt_path(root, commit))
    write_marker(spark, f"{root.rstrip('/')}/{MARKERS}/{commit.marker}")
    return True


def content_digest(df: DataFrame) -> str:
    """Digest of a table's rows in any order."""
    row = F.xxhash64(*(F.col(f"`{name}`") for name in df.columns))
    count, mixed, total = df.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    return f"{count:x}-{(mixed or 0) % 2**64:x}-{int(total or 0) % 2**64:x}"
