"""N-gram Jaccard join with signature trees.

Two documents link when their sets of word 5-grams have a Jaccard similarity of
0.75 or more.  Documents with equal sets are joined first, by a hash of the set.
The others meet in groups: documents share a group when two of their minima
under random orders of all n-grams agree.  Within a group, documents sit in a
tree whose nodes hold the union of their n-grams as a bitmap and the range of
their set sizes; a dual traversal drops every pair of nodes whose largest
possible overlap is too small, and compares the sets of the rest exactly.

A pair at the threshold misses each of the 28 groupings with probability
0.44, so all of them with probability 1e-10; closer pairs far less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioscope.operators.components import connected_components
from biblioscope.llm.words import WordBatch, mix, text_batches
from biblioscope.sources.tables import materialize

WORDS = 5
#: Similarity, in hundredths.
THRESHOLD = 75
GROUPINGS = 28
#: N-grams that one comparison holds; larger groups are compared part by part.
CELL_SHINGLES = 4_000_000
#: Bytes of an n-gram's hash that a comparison gets, and rows that it reads at once.
PACKED_BYTES, READ_ROWS = 5, 200
#: Bits of the filter that keeps texts without candidates out of the shuffle: 16 MB, whatever the number of documents.
FILTER_BITS = 1 << 27
#: Documents in a leaf, and nodes under an inner node.
LEAF, FANOUT = 32, 8
#: Bits of two leaves that are compared at once.
BLOCK_BITS = 1 << 17

_rng = np.random.Generator(np.random.PCG64(75))
_PLACES = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = _rng.integers(1, 2**63, 2 * GROUPINGS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and where each text's start.

    A text of fewer than five words has one n-gram, all of it; one without words has none.
    """
    words = WordBatch(texts)
    counts = np.diff(words.bounds)
    padded = np.concatenate([words.hashes, np.zeros(WORDS - 1, np.uint64)])
    size = len(words.hashes)
    shingles = np.zeros(size, np.uint64)
    for place, factor in enumerate(_PLACES):
        shingles += padded[place : place + size] * factor
    for short in np.flatnonzero((counts > 0) & (counts < WORDS)):
        own = words.hashes[words.bounds[short] : words.bounds[short + 1]]
        shingles[words.bounds[short]] = (own * _PLACES[: len(own)]).sum() + np.uint64(len(own))
    shingles = mix(shingles)
    lasts = words.bounds[:-1] + np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    sets = [np.unique(shingles[first:last]) for first, last in zip(words.bounds[:-1].tolist(), lasts.tolist())]
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hash and group keys of each document."""
    for batch, texts in text_batches(batches):
        shingles, bounds = shingle_sets(texts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
        filled = np.flatnonzero(np.diff(bounds))
        keys = np.zeros((len(texts), GROUPINGS), np.uint64)
        if len(filled):
            minima = np.stack([np.minimum.reduceat(shingles * order, bounds[filled]) for order in _ORDERS], axis=1)
            keys[filled] = mix(minima[:, ::2] + mix(minima[:, 1::2] + np.arange(GROUPINGS, dtype=np.uint64)))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": np.diff(bounds),
            "set_hash": (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64),
            "keys": pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), GROUPINGS).cast(pa.list_(pa.int64())),
        })


def pack(shingles: np.ndarray) -> bytes:
    """The high bytes of 64-bit hashes."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - PACKED_BYTES :].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // PACKED_BYTES, 8), np.uint8)
    whole[:, 8 - PACKED_BYTES :] = np.frombuffer(packed, np.uint8).reshape(-1, PACKED_BYTES)
    return whole.view("<u8").ravel()


class SignatureTree:
    """Documents of one group, ordered by set size, under nodes with joint bitmaps and size ranges.

    A bit stands for an n-gram that at least two of the documents have, so bits
    give overlaps exactly, and joint bitmaps give upper bounds.  Only nodes keep
    bitmaps; those of single documents are laid out while two leaves are compared.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        """`shingles` has the documents' n-grams end to end, `sizes` their numbers."""
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        place = np.empty(len(sizes), np.int32)
        place[self.order] = np.arange(len(sizes))
        by_value = np.argsort(shingles)
        ranked = shingles[by_value]
        same = ranked[1:] == ranked[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        starts = (shared & ~np.insert(same, 0, False))[shared]
        row, bit = np.repeat(place, sizes)[by_value[shared]], np.cumsum(starts, dtype=np.int32) - 1
        del by_value, ranked, same, shared
        by_row = np.argsort(row, kind="stable")
        #: Documents and bits of all shared n-grams, by document, and where each leaf's start.
        self.row, self.bit = row[by_row], bit[by_row]
        firsts = np.arange(0, len(sizes), LEAF)
        self.bounds = np.searchsorted(self.row, np.append(firsts, len(sizes)))
        joint = np.zeros((len(firsts), -(-int(starts.sum()) // 8)), np.uint8)
        for leaf, (low, high) in enumerate(pairwise(self.bounds)):
            bits = np.zeros(joint.shape[1] * 8, bool)
            bits[self.bit[low:high]] = True
            joint[leaf] = np.packbits(bits)
        #: Levels of nodes from the leaves up: (joint bitmaps, smallest size, largest size).
        self.levels = [(joint, self.sizes[firsts], self.sizes[np.minimum(firsts + LEAF, len(sizes)) - 1])]
        while len(self.levels[-1][0]) > 1:
            joint, low, high = self.levels[-1]
            starts = np.arange(0, len(joint), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(joint, starts, axis=0), low[starts], high[np.minimum(starts + FANOUT, len(joint)) - 1]))

    def leaf_pairs(self) -> list[tuple[int, int]]:
        """Pairs of leaves that may hold a linked pair, by dual traversal from the root."""
        pairs = [(0, 0)]
        for level in range(len(self.levels) - 2, -1, -1):
            count = len(self.levels[level][0])
            pairs = [
                (a, b)
                for x, y in pairs
                for a in range(x * FANOUT, min((x + 1) * FANOUT, count))
                for b in range(max(a, y * FANOUT), min((y + 1) * FANOUT, count))
                if self._may_link(level, a, b)
            ]
        return pairs

    def _may_link(self, level: int, a: int, b: int) -> bool:
        joint, low, high = self.levels[level]
        if 100 * high[a] < THRESHOLD * low[b]:
            return False
        overlap = min(int(np.bitwise_count(joint[a] & joint[b]).sum()), high[a], high[b])
        return (100 + THRESHOLD) * overlap >= THRESHOLD * (low[a] + low[b])

    def _overlaps(self, a: int, others: list[int]) -> list[np.ndarray]:
        """Common n-grams of each document in leaf a with each in every other leaf."""
        joint = self.levels[0][0]
        bits = np.flatnonzero(np.unpackbits(joint[a]))
        common = [np.zeros((len(self._sizes(a)), len(self._sizes(b)))) for b in others]
        for low in range(0, len(bits), BLOCK_BITS):
            block = bits[low : low + BLOCK_BITS]
            column = np.full(joint.shape[1] * 8, -1, np.int32)
            column[block] = np.arange(len(block))
            left = self._matrix(a, column, len(block))
            for b, counts in zip(others, common):
                counts += left @ self._matrix(b, column, len(block)).T
        return common

    def _sizes(self, leaf: int) -> np.ndarray:
        return self.sizes[leaf * LEAF : (leaf + 1) * LEAF]

    def _matrix(self, leaf: int, column: np.ndarray, width: int) -> np.ndarray:
        """Which bits each document of a leaf has, at the columns given for them; -1 leaves a bit out."""
        low, high = self.bounds[leaf : leaf + 2]
        found = column[self.bit[low:high]]
        matrix = np.zeros((len(self._sizes(leaf)), width), np.float32)
        matrix[self.row[low:high][found >= 0] - leaf * LEAF, found[found >= 0]] = 1
        return matrix

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Linked pairs, as documents x, documents y and the matrix of their links; each pair comes once."""
        for a, pairs in groupby(sorted(self.leaf_pairs()), key=lambda pair: pair[0]):
            others = [b for _, b in pairs]
            for b, overlaps in zip(others, self._overlaps(a, others)):
                linked = (100 + THRESHOLD) * overlaps >= THRESHOLD * (self._sizes(a)[:, None] + self._sizes(b))
                if a == b:
                    linked = np.triu(linked, 1)
                if linked.any():
                    yield self.order[a * LEAF : (a + 1) * LEAF], self.order[b * LEAF : (b + 1) * LEAF], linked


def compare_cell(rows: list[dict]) -> dict[str, np.ndarray]:
    """For each document of a group, its links found here and the smallest document it is connected with.

    A pair that also shares a group with a smaller number is counted there.
    """
    ids = np.array([row["doc_id"] for row in rows])
    copies = np.array([row["copies"] for row in rows])
    parts = np.array([row["own_part"] for row in rows])
    across = rows[0]["part"] != rows[0]["other_part"]
    earlier = [{g for g in row["groups"] if g < row["group"]} for row in rows]
    links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
    packed = [row["shingles"] for row in rows]
    tree = SignatureTree(unpack(b"".join(packed)), np.array([len(x) // PACKED_BYTES for x in packed]))
    columns = {g: i for i, g in enumerate(sorted(set().union(*earlier)))}
    met = np.zeros((len(rows), len(columns)), np.float32)
    for i, groups in enumerate(earlier):
        met[i, [columns[g] for g in groups]] = 1
    for x, y, linked in tree.links():
        for i in np.flatnonzero(linked.any(axis=1)):
            joined = np.unique(labels[np.append(y[linked[i]], x[i])])
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]
        new = linked & (met[x] @ met[y].T == 0)
        if across:
            new &= parts[x][:, None] != parts[y]
        links[x] += new @ copies[y]
        links[y] += copies[x] @ new
    smallest = np.full(len(rows), ids.max())
    np.minimum.at(smallest, labels, ids)
    return {"doc_id": ids, "links": links, "smallest": smallest[labels]}


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each run of rows with the same group and parts."""
    held: list[dict] = []
    cell = None
    for batch in batches:
        for row in (row for low in range(0, batch.num_rows, READ_ROWS) for row in batch.slice(low, READ_ROWS).to_pylist()):
            own = (row["group"], row["part"], row["other_part"])
            if own != cell and held:
                yield pa.record_batch(compare_cell(held))
                held = []
            cell = own
            held.append(row)
    if held:
        yield pa.record_batch(compare_cell(held))


def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        shingles, bounds = shingle_sets(texts)
        sets = [pack(x) for x in np.split(shingles, bounds[1:-1])]
        yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))


def drop_most_others(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`docs` without most of those whose doc_id isn't in `wanted`, and without a shuffle.

    Every wanted doc_id sets one bit, by its hash, in a bitmap of fixed size that all tasks get.
    Others whose bit is set too stay, so a join with `wanted` has to follow.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(place).alias("_page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("_page")) & is_set, "left_semi")


#: A document's groups, the part of each that it is in, and the cells (two parts) where it gets compared.
MEETINGS = "array<struct<group:long,parts:int,own_part:int,cells:array<struct<part:int,other_part:int>>>>"


def part_count(shingles: Column) -> Column:
    """Parts for so many n-grams; a comparison holds two parts at once."""
    return F.when(shingles <= CELL_SHINGLES, 1).otherwise(F.ceil(2 * shingles / CELL_SHINGLES)).cast("int")


def part_of(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), parts).cast("int")


def cell(part: Column, other_part: Column) -> Column:
    return F.struct(part.alias("part"), other_part.alias("other_part"))


def upto(parts: Column) -> Column:
    return F.sequence(F.lit(0), parts - 1)


def by_document(members: DataFrame) -> DataFrame:
    """One row per document, with the groups it is in as `meetings`."""
    return members.groupBy("doc_id", "n_shingles", "copies").agg(F.collect_list(F.struct("group", "parts", "own_part", "cells")).alias("meetings"))


def compare_documents(known: DataFrame, meetings: DataFrame) -> DataFrame:
    """doc_id, links and smallest, from every cell that a document of `meetings` is in."""
    texts = drop_most_others(known, meetings).join(meetings, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "copies", "meetings")
    cells = (texts.mapInArrow(add_sets, f"doc_id long, copies long, meetings {MEETINGS}, shingles binary")
             .select("doc_id", "copies", "shingles", F.col("meetings.group").alias("groups"), F.explode("meetings").alias("m"))
             .select("doc_id", "copies", "shingles", "groups", "m.group", "m.own_part", F.explode("m.cells").alias("c"))
             .select("*", "c.part", "c.other_part").drop("c"))
    cells = cells.repartition("group", "part", "other_part").sortWithinPartitions("group", "part", "other_part")
    return materialize(cells.mapInArrow(compare, "doc_id long, links long, smallest long"), "links")


def components_of(compared: DataFrame) -> DataFrame:
    return connected_components(compared.select(F.col("doc_id").alias("a"), F.col("smallest").alias("b")))


def meetings_of_rest(meetings: DataFrame, components: DataFrame) -> DataFrame:
    """Meetings that complete the components of large groups whose parts have only met the first part.

    `components` leaves out documents without links.  The documents of a group's
    largest component needn't meet each other again.
    The rest of the group meets all of it, so a group of near copies with few
    others costs in proportion to its size.
    """
    members = meetings.select("doc_id", "n_shingles", "copies", F.inline("meetings")).filter("parts > 1").drop("cells")
    members = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = (members.groupBy("group", "component").agg(F.sum("n_shingles").alias("held")).groupBy("group")
               .agg(F.max(F.struct("held", "component")).alias("most"), F.sum("held").alias("held")).filter("held > most.held")
               .select("group", F.col("most.component").alias("largest"), part_count(F.col("held") - F.col("most.held")).alias("rest_parts")))
    with_rest = F.transform(upto(F.col("rest_parts")), lambda rest: cell(rest, F.col("own_part")))
    as_rest = F.transform(upto(F.col("parts")), lambda part: cell(part_of(F.col("rest_parts")), part))
    cells = F.when(F.col("component") == F.col("largest"), with_rest).otherwise(F.array_union(with_rest, as_rest))
    return materialize(by_document(members.join(largest, "group").withColumn("cells", cells)), "meetings")


def join_similar(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and n_links.

    `component_id` is the smallest doc_id that links lead to, itself included;
    `n_links` counts the documents it links with, copies included.  Documents
    without words link with nothing, and neither do rows without doc_id, whose
    component_id is null.  Rows that repeat a doc_id with the same text count as copies.

    Counting links takes every pair of a group.  Without `count_links` there is no
    n_links, and documents that are connected already aren't compared again.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(known.mapInArrow(sketch, "doc_id long, n_shingles long, set_hash long, keys array<long>"), "sketches")
    classes = materialize(
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")), "set-classes")

    # Groups of several sets; groups with the same members are compared once.
    keyed = classes.select("doc_id", "n_shingles", "copies", F.explode("keys").alias("key"))
    members = [F.count("*").alias("members"), F.bit_xor("doc_id").alias("x"), F.bit_xor(F.xxhash64("doc_id")).alias("y"), F.sum("n_shingles").alias("held")]
    groups = keyed.groupBy("key").agg(*members).filter("members > 1").groupBy("members", "x", "y").agg(F.min("key").alias("group"), F.first("held").alias("held"))
    groups = materialize(groups.select("group", part_count(F.col("held")).alias("parts")), "groups")

    # A large group's parts meet two by two; for components alone, all of them meet the first part.
    own_part = F.col("own_part")
    partners = upto(F.col("parts")) if count_links else F.when(own_part == 0, upto(F.col("parts"))).otherwise(F.array(F.lit(0)))
    placed = keyed.join(groups, F.col("key") == F.col("group")).withColumn("own_part", part_of(F.col("parts")))
    cells = F.transform(partners, lambda other: cell(F.least(own_part, other), F.greatest(own_part, other)))
    meetings = materialize(by_document(placed.withColumn("cells", cells)), "meetings")
    compared = compare_documents(known, meetings)
    components = components_of(compared)
    if not count_links and not groups.filter("parts > 1").isEmpty():
        compared = compared.unionByName(compare_documents(known, meetings_of_rest(meetings, components)))
        components = components_of(compared)

    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    named = materialize(
        classes.select("set_hash", "n_shingles", "doc_id", "copies").join(links, "doc_id", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "named-classes")
    linked = F.col("doc_id").isNotNull()
    joined = sketches.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(linked, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(linked, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"))
    return joined if count_links else joined.drop("n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` without near copies: of linked documents, the one with the smallest doc_id stays.

    Rows without doc_id stay.  So do different texts under one doc_id, because
    their links can't be told apart; of rows alike in both, one stays.
    """
    texts = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("_least"), F.max(F.xxhash64("text")).alias("_most"))
    shared = materialize(texts.filter("doc_id is not null and _least <> _most").select("doc_id"), "shared-ids")
    alone = docs.join(shared, "doc_id", "left_anti").filter("doc_id is not null")
    kept = join_similar(alone, count_links=False).filter("doc_id = component_id").select("doc_id").distinct()
    chosen = alone.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    several = docs.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return chosen.unionByName(several).unionByName(docs.filter("doc_id is null")).select(docs.columns)
