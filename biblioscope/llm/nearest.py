"""Exact top-k search by inner product with M-trees.

Inner products become distances by one more coordinate that gives all vectors
the same length: the largest product is then the smallest distance.  Vectors are
paged by their nearest pivot, each page with its covering radius.  A query goes
only to pages that may beat the k-th best score that it has among the pivots.
A page is an M-tree: nodes with covering radii and distances to their parents,
searched best first, where the triangle inequality saves most distances.  Its
vectors move once, and the queries stream past the tree built from them.
"""

from __future__ import annotations

import dataclasses
import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that serve as pivots, on average.
PIVOTS = 256
#: Vectors of one tree, and queries that one copy of it answers; a page with more of either is split over tasks.
TREE_ROWS, QUERY_ROWS = 20_000, 50_000
#: Vectors in a leaf, and children of an inner node.
LEAF, FANOUT = 256, 16
#: What a search has to itself: a page's tree, one of several if the page is large, and its copy, if many queries come.
CELL = ["page", "part", "copy"]


@dataclasses.dataclass
class Node:
    """Covers the rows below it: `radius` around `center`, which lies `to_parent` from the parent's center."""

    center: np.ndarray
    radius: float
    to_parent: float
    rows: np.ndarray | None
    children: list[Node]


class MetricTree:
    """M-tree of integer vectors; `reach` is the common squared length after lifting."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: float) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.reach = ids[order], vectors[order], reach
        self.lifted = lift(self.vectors, reach)
        self.root = self._build(np.arange(len(ids)), None)

    def _build(self, rows: np.ndarray, parent: np.ndarray | None) -> Node:
        points = self.lifted[rows]
        center = points[0]
        gaps = np.linalg.norm(points - center, axis=1)
        to_parent = 0.0 if parent is None else float(np.linalg.norm(center - parent))
        node = Node(center, float(gaps.max()), to_parent, None, [])
        if len(rows) <= LEAF:
            node.rows = rows
            return node
        # Children gather around the centers that lie farthest from those before them.
        centers, nearest = [0], gaps.copy()
        while len(centers) < FANOUT and nearest.max() > 0:
            centers.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, np.linalg.norm(points - points[centers[-1]], axis=1))
        if len(centers) == 1:  # all alike
            parts = np.array_split(rows, -(-len(rows) // LEAF))
        else:
            owner = np.stack([np.linalg.norm(points - points[c], axis=1) for c in centers]).argmin(axis=0)
            parts = [rows[owner == i] for i in range(len(centers))]
        node.children = [self._build(part, center) for part in parts if len(part)]
        return node

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, id), ties to smaller ids, of scores from `least` on and without the query itself."""
        target = lift(query[None], self.reach, query=True)[0]
        size = float(query @ query)
        best: list[tuple[int, int]] = []  # a heap of (score, -id)
        first = float(np.linalg.norm(target - self.root.center))
        queue = [(max(0.0, first - self.root.radius), 0, first, self.root)]
        made = 0
        while queue:
            bound, _, gap, node = heapq.heappop(queue)
            if self._most(bound, size) < (best[0][0] if len(best) == k else least):
                break
            if node.rows is not None:
                scores = products(query[None], self.vectors[node.rows])[0]
                floor = best[0][0] if len(best) == k else least
                for place in np.flatnonzero(scores >= floor).tolist():
                    entry = (int(scores[place]), -int(self.ids[node.rows[place]]))
                    if -entry[1] == query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                continue
            floor = best[0][0] if len(best) == k else least
            for child in node.children:
                if self._most(max(0.0, abs(gap - child.to_parent) - child.radius), size) < floor:
                    continue  # ruled out by the stored distance alone
                own = float(np.linalg.norm(target - child.center))
                made += 1
                queue_entry = (max(0.0, own - child.radius), made, own, child)
                if self._most(queue_entry[0], size) >= floor:
                    heapq.heappush(queue, queue_entry)
        return sorted(((score, -negative) for score, negative in best), key=lambda x: (-x[0], x[1]))

    def _most(self, gap: float, size: float) -> float:
        return most(gap, size, self.reach)


def most(gap: np.ndarray | float, size: np.ndarray | float, reach: float) -> np.ndarray | float:
    """The largest product that a vector at the distance `gap` can have, with room for rounding."""
    return (reach + size - gap * gap) / 2 + 0.5 + 1e-9 * (reach + size)


def lift(vectors: np.ndarray, reach: float, query: bool = False) -> np.ndarray:
    """Vectors with the coordinate that makes distances fall with inner products."""
    exact = vectors.astype(float)
    last = np.zeros(len(exact)) if query else np.sqrt(np.maximum(reach - (exact**2).sum(axis=1), 0))
    return np.concatenate([exact, last[:, None]], axis=1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def quantize(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of every component; leaves out rows with null or non-finite components, or no vec_id."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k rows of `vectors` with the largest inner products: query_id, rank, vec_id and score.

    Both tables have vec_id and an integer array `vector`.  A query doesn't find
    rows with its own vec_id.  Ties go to the smaller vec_id.  If a query's vec_id
    is repeated, its smallest vector is asked.  All vectors must have one length.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, width, narrow, reach = vectors.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector")), F.max(norm)).first()
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if width != narrow:
        raise ValueError(f"vectors of {narrow} to {width} components")
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, PIVOTS / size)).collect() or vectors.limit(1).collect()
    pivot_ids, pivots = np.array([row.vec_id for row in sample]), np.array([row.vector for row in sample], np.int64)
    centers = lift(pivots, reach)

    def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = lift(_matrix(batch.column("vector"), width), reach)
            gaps = np.sqrt(np.maximum((points**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1) - 2 * points @ centers.T, 0))
            nearest = gaps.argmin(axis=1)
            yield batch.append_column("page", pa.array(nearest.astype(np.int32))).append_column("gap", pa.array(gaps[np.arange(len(points)), nearest]))

    paged = vectors.select("vec_id", "vector").mapInArrow(page, "vec_id long, vector array<long>, page int, gap double")
    covers = {row.page: row for row in paged.groupBy("page").agg(F.max("gap").alias("radius"), F.count("*").alias("rows")).collect()}
    radii = np.array([covers[i].radius if i in covers else -np.inf for i in range(len(pivots))])
    parts = np.array([-(-covers[i]["rows"] // TREE_ROWS) if i in covers else 0 for i in range(len(pivots))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            scores = np.where(pivot_ids == ids[:, None], -np.inf, products(asked, pivots).astype(float))
            least = np.sort(scores, axis=1)[:, -k] if len(pivots) >= k else np.full(len(ids), -np.inf)
            sizes = (asked.astype(float) ** 2).sum(axis=1)
            points = lift(asked, reach, query=True)
            gaps = np.sqrt(np.maximum((points**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1) - 2 * points @ centers.T, 0))
            possible = most(np.maximum(gaps - radii - 1e-6 * np.sqrt(reach), 0), sizes[:, None], reach) >= least[:, None]
            query, target = np.nonzero(possible & (parts > 0))
            yield pa.record_batch({"vec_id": ids[query], "vector": batch.column("vector").take(pa.array(query)), "least": least[query], "page": target.astype(np.int32)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a tree from the vectors of each cell and ask it the queries that follow them."""
        cell, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in CELL], axis=1)
            is_query = batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            ids, points, floors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width), batch.column("least").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (is_query[1:] != is_query[:-1])) + 1
            found = []
            for low, high in pairwise([0, *changes.tolist(), batch.num_rows] if batch.num_rows else []):
                if cell != (cell := tuple(keys[low])):
                    held, tree = [], None
                if not is_query[low]:
                    held.append((ids[low:high], points[low:high]))
                    continue
                if held:
                    tree, held = MetricTree(*map(np.concatenate, zip(*held)), reach), []
                for i in range(low, high) if tree else ():
                    found += [(ids[i], vec_id, score) for score, vec_id in tree.search(int(ids[i]), points[i], k, floors[i])]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.record_batch(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns))))

    routed = asked.mapInArrow(route, "vec_id long, vector array<long>, least double, page int")
    arriving = {row.page: row["count"] for row in routed.groupBy("page").count().collect()}
    tree_count = F.get(F.array(*(F.lit(int(n)) for n in parts)), F.col("page"))
    copy_count = F.get(F.array(*(F.lit(-(-arriving.get(i, 0) // QUERY_ROWS)) for i in range(len(pivots)))), F.col("page"))

    def one_of(count: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def each_of(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    trees = paged.filter(copy_count > 0).select("vec_id", "vector", F.lit(None).cast("double").alias("least"), "page", one_of(tree_count).alias("part")).withColumn("copy", each_of(copy_count))
    questions = routed.withColumn("part", each_of(tree_count)).withColumn("copy", one_of(copy_count))
    cells = trees.unionByName(questions).repartition(*CELL).sortWithinPartitions(*CELL, F.col("least").isNotNull())
    hits = cells.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
