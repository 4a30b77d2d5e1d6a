"""A manifest of a dataset as a tree of SHA-256 hashes, and proofs of single rows.

Every row is a leaf.  The rows of a group, by key, form a tree: runs of 16 nodes
become one parent each until a single node is left, and these nodes of all groups
form the top tree in the same way.  A row's proof is the list of its siblings on
the way to the root; with them the root can be worked out anew from the row alone.

A parent keeps a copy of its hash state before each of its children.  When a
child is replaced, hashing resumes from the copy at its place, with the
replacement and the siblings to its right; those to its left aren't read again.

Trees are worked on in blocks of 256 nodes, whatever the size of a group.  On the
way up a block yields one node, on the way down it gets the runs above it.  So a
task holds one block and a path, and the number of passes is a logarithm.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.operators.numbering import number_rows
from biblioscope.sources.tables import materialize

RUN = 16
#: Levels of a tree that a block covers.
LEVELS = 2
BLOCK = RUN**LEVELS
DIGEST = 64
NODES = "tree long, place long, size long, digest string"
#: A node's way to the root: in each run from the lowest up, its slot and the digests of the whole run.
PATHS = "tree long, place long, subroot string, slots array<int>, runs array<string>"
PROOFS = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Parent:
    """The hash of a run of digests, with its state before each of them."""

    def __init__(self, run: str) -> None:
        self.run = run
        self.before = []
        state = hashlib.sha256()
        for start in range(0, len(run), DIGEST):
            self.before.append(state.copy())
            state.update(run[start : start + DIGEST].encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> str:
        return self.run[: slot * DIGEST] + self.run[(slot + 1) * DIGEST :]

    def fold(self, slot: int, child: str) -> str:
        """The hash if `child` stood at `slot`."""
        state = self.before[slot].copy()
        state.update((child + self.run[(slot + 1) * DIGEST :]).encode())
        return state.hexdigest()


def block_parents(digests: list[str], size: int) -> list[list[Parent]]:
    """The parents in a block, level by level; `size` is the number of nodes of the whole tree beside the block's own."""
    levels: list[list[Parent]] = []
    while len(levels) < LEVELS and (size > BLOCK or len(digests) > 1):
        levels.append([Parent("".join(digests[low : low + RUN])) for low in range(0, len(digests), RUN)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _ordered(block: pa.Table) -> tuple[pa.Table, list[str], list[list[Parent]]]:
    block = block.sort_by("place")
    digests = block["digest"].to_pylist()
    return block, digests, block_parents(digests, block["size"][0].as_py())


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def climb(nodes: DataFrame) -> DataFrame:
    """One node for each block; a tree that has a single node keeps it."""

    def top(block: pa.Table) -> pa.Table:
        block, digests, levels = _ordered(block)
        digest = levels[-1][0].digest if levels else digests[0]
        size = -(-block["size"][0].as_py() // BLOCK)
        return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() // BLOCK], "size": [size], "digest": [digest]})

    return nodes.groupBy("tree", _block()).applyInArrow(top, NODES)


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then those of every climb, up to one node for each tree; each step is stored."""
    steps, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        steps.append(materialize(climb(steps[-1]), "manifest-nodes"))
        largest = -(-largest // BLOCK)
    return steps


def _way(levels: list[list[Parent]], index: int) -> list[tuple[int, Parent]]:
    """Slot and parent of a block's node at each level."""
    way = []
    for parents in levels:
        way.append((index % RUN, parents[index // RUN]))
        index //= RUN
    return way


def descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Paths of `nodes`, given those of their blocks."""

    def extend(block: pa.Table, path: pa.Table) -> pa.Table:
        block, _, levels = _ordered(block)
        ways = [_way(levels, i) for i in range(len(block))]
        slots, runs = path["slots"][0].as_py(), path["runs"][0].as_py()
        return pa.table({
            "tree": block["tree"], "place": block["place"], "subroot": pa.array(path["subroot"].to_pylist() * len(block), pa.string()),
            "slots": pa.array([[slot for slot, _ in way] + slots for way in ways], pa.list_(pa.int32())),
            "runs": pa.array([[parent.run for _, parent in way] + runs for way in ways], pa.list_(pa.string()))})

    return nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(extend, PATHS)


def prove(leaves: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """Per leaf: `key` and the columns of PROOFS.

    The root is folded from `replacement`, or from the leaf itself where that is null.
    """

    def fold(block: pa.Table, path: pa.Table) -> pa.Table:
        block, digests, levels = _ordered(block)
        higher = list(zip(path["slots"][0].as_py(), map(Parent, path["runs"][0].as_py())))
        subroot, rows = path["subroot"][0].as_py(), []
        for i, (leaf, replacement) in enumerate(zip(digests, block["replacement"].to_pylist())):
            way = _way(levels, i) + higher
            folded = leaf if replacement is None else replacement
            for slot, parent in way:
                folded = parent.fold(slot, folded)
            root = way[-1][1].digest if way else leaf
            rows.append((leaf, subroot, root, sha256("".join(parent.siblings(slot) for slot, parent in way)), folded, folded == root))
        names = [part.split()[0] for part in PROOFS.split(", ")]
        return pa.table({key: block[key]} | dict(zip(names, map(list, zip(*rows)))))

    kind = leaves.schema[key].dataType.simpleString()
    return leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(fold, f"`{key}` {kind}, {PROOFS}")


def plant(leaves: DataFrame, group: str, key: str) -> tuple[DataFrame, int]:
    """`leaves` with tree, the number of their group from 1 on, place in it from 0 on, and its size; and the number of trees.

    Groups are in order, null first, and so are keys within a group; equal keys go by digest.
    """
    order = [group, key, "digest"]
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(
        leaves.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered-leaves")
    # A group's stretch in one partition; there are at most as many as groups and partitions together.
    stretches = materialize(ordered.groupBy("_part", F.col(group).alias("_group")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")), "stretches")
    trees = materialize(number_rows(stretches.select("_group").distinct(), ["_group"], "tree").withColumnRenamed("_group", "_name"), "trees")
    same = Window.partitionBy("tree")
    before = same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.join(trees, F.col("_group").eqNullSafe(F.col("_name"))).select(
        "tree", F.col("_part").alias("_at"), "_group", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(same).alias("size"))
    placed = ordered.join(offsets, (F.col("_part") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.select(key, "digest", "replacement", "tree", (F.col("_before") + F.col("_row") - F.col("_first")).alias("place"), "size"), trees.count()


def verify(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Build the manifest of `leaves` and prove every one of them.

    `leaves` has `group`, `key`, digest and replacement, the digest of the row as
    it is found later, or null if it is as it was.  Returns `key` and the columns of
    PROOFS; `verified` tells whether the row found still gives the root.  Repeated
    keys are leaves of their own, and an empty table has no rows.
    """
    spark = leaves.sparkSession
    planted, trees = plant(leaves, group, key)
    steps = grow(materialize(planted, "leaves"))
    subroots = steps[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).cast("long").alias("size"), "digest")
    tops = grow(subroots)
    paths = spark.createDataFrame([(0, 0, None, [], [])], PATHS)
    for nodes in tops[-2::-1]:
        paths = materialize(descend(nodes, paths), "manifest-paths")
    named = steps[-1].select("tree", F.col("digest").alias("subroot"))
    paths = paths.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "slots", "runs").join(named, "tree").select("tree", "place", "subroot", "slots", "runs")
    for nodes in steps[-1:0:-1]:
        paths = materialize(descend(nodes, paths), "manifest-paths")
    return prove(steps[0], paths, key)


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and the value, or ``-`` for null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def verify_changed(docs: DataFrame) -> DataFrame:
    """Manifest of all documents by source, checked after A-Z was lower-cased in the texts of a fifth of them.

    That fifth is chosen by a checksum of doc_id.  Texts without these letters stay as they were and still verify.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = [F.translate("text", UPPER, LOWER) if name == "text" else F.col(name) for name in COLUMNS]
    leaves = docs.select("source", "doc_id", row_hash(*map(F.col, COLUMNS)).alias("digest"), F.when(changed, row_hash(*lowered)).alias("replacement"))
    return verify(materialize(leaves, "document-leaves"), "source", "doc_id")
