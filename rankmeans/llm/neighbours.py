"""Nearest vectors by cosine, with a vantage-point tree in each shard of the table.

Rows are dealt over shards.  A task gathers its shard's vectors into a tree: each
node measures its points' distances from one of them, the vantage point, and
halves them into a near and a far part.  The queries, which reach every shard
behind its vectors, go down the tree in batches.  By the triangle inequality no
point of a part can be nearer to a query than the gap between the query's
distance from the vantage point and the part's own distances; parts beyond the
nearest found so far are skipped.  The best of all shards are then ranked.

Multiplying the gap by a factor over one skips more parts and may miss
neighbours; a factor of one finds all of them.

Vectors that are null or zero or hold nulls, NaN or infinities take no part, nor
do rows with a null id.  Vectors are compared only with others of their length.
A repeated row is found once for each copy, but rows of the query's own id are
never its neighbours; if an id to search for repeats, its smallest vector is taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table

#: Points of a tree's leaf, and queries that go down a tree together.
LEAF, TOGETHER = 256, 1024
#: A shard holds so many times the square root of the table's rows, and never more than a task's memory allows.
SHARD_ROOTS, SHARD_MOST = 32, 131_072
#: Rounding of a cosine from a matrix product, and of a distance taken from it.
COSINE_SLACK, DISTANCE_SLACK = 1e-9, 1e-6
LAST_ID = np.iinfo(np.int64).max


@dataclass
class Node:
    """Points ``start`` to ``end`` in tree order; ``vantage`` is a unit vector, and each part has its range of distances from it."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    parts: tuple[tuple[Node, float, float], ...] = ()


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows times a power of two, so that squares neither vanish nor overflow; cosines stay the same to the last bit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def distances(cosines: np.ndarray) -> np.ndarray:
    """Straight distances between unit vectors of these cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantageTree:
    """A tree over vectors, searched for many queries at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.vectors = scaled(vectors.astype(np.float64))
        self.lengths = lengths(self.vectors)
        self.units = self.vectors / self.lengths[:, None]
        order = np.arange(len(ids))
        self.root = self._node(order, 0, len(ids))
        self.ids, self.vectors, self.lengths, self.units = ids[order], self.vectors[order], self.lengths[order], self.units[order]

    def _node(self, order: np.ndarray, start: int, end: int) -> Node:
        if end - start <= LEAF:
            return Node(start, end)
        vantage = self.units[order[start]]
        far = distances(self.units[order[start:end]] @ vantage)
        middle = (end - start) // 2
        halves = np.argpartition(far, middle)
        order[start:end], far = order[start:end][halves], far[halves]
        parts = (start, start + middle, far[:middle]), (start + middle, end, far[middle:])
        return Node(start, end, vantage, tuple((self._node(order, a, b), d.min(), d.max()) for a, b, d in parts))

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest ``k`` points of each query: places of the queries, ids and cosines found."""
        found = [Search(self, ids[i : i + TOGETHER], vectors[i : i + TOGETHER], k, factor).run() for i in range(0, len(ids), TOGETHER)]
        query, point, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return query + np.repeat(np.arange(len(found)) * TOGETHER, [len(f[0]) for f in found]), point, score


class Search:
    """Queries on their way down a tree, with the nearest points that each has met."""

    def __init__(self, tree: VantageTree, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float):
        self.tree, self.ids, self.k, self.factor = tree, ids, k, factor
        self.vectors = scaled(vectors.astype(np.float64))
        self.lengths = lengths(self.vectors)
        self.units = self.vectors / self.lengths[:, None]
        self.scores = np.full((len(ids), k), -np.inf)
        self.points = np.full((len(ids), k), LAST_ID)
        self.home = np.full(len(ids), -1)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        everyone = np.arange(len(self.ids))
        self._go_home(self.tree.root, everyone)
        self._visit(self.tree.root, everyone)
        query, place = np.nonzero(self.scores > -np.inf)
        return query, self.points[query, place], self.scores[query, place]

    def _go_home(self, node: Node, who: np.ndarray) -> None:
        """Send each query to the one leaf on its own side of all vantage points, so that it soon knows near points."""
        if not len(who):
            return
        if node.vantage is None:
            self.home[who] = node.start
            self._scan(node, who)
            return
        (near, _, reach), (far, _, _) = node.parts
        inside = distances(self.units[who] @ node.vantage) <= reach
        self._go_home(near, who[inside])
        self._go_home(far, who[~inside])

    def _visit(self, node: Node, who: np.ndarray) -> None:
        if node.vantage is None:
            who = who[self.home[who] != node.start]
            if len(who):
                self._scan(node, who)
            return
        away = distances(self.units[who] @ node.vantage)
        for part, low, high in node.parts:
            gap = np.maximum(low - away, away - high)
            reachable = gap * self.factor <= distances(self.scores[who, -1]) + DISTANCE_SLACK
            if reachable.any():
                self._visit(part, who[reachable])

    def _scan(self, leaf: Node, who: np.ndarray) -> None:
        """Compare queries with all points of a leaf.

        A matrix product finds the points that may be among the nearest, and only
        their cosines are taken exactly, each in the same way, so copies of a vector tie.
        """
        points = np.arange(leaf.start, leaf.end)
        rough = self.units[who] @ self.tree.units[points].T
        rough[self.ids[who][:, None] == self.tree.ids[points]] = -np.inf
        least = self.scores[who, -1]
        if len(points) > self.k:
            least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((rough >= least[:, None] - COSINE_SLACK) & (rough > -np.inf))
        query, point = who[row], points[column]
        exact = (self.vectors[query] * self.tree.vectors[point]).sum(1) / (self.lengths[query] * self.tree.lengths[point])
        query = np.concatenate([query, np.repeat(who, self.k)])
        score = np.concatenate([exact, self.scores[who].ravel()])
        ids = np.concatenate([self.tree.ids[point], self.points[who].ravel()])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        heads = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
        best = heads[:, None] + np.arange(self.k)
        self.scores[query[heads]], self.points[query[heads]] = score[best], ids[best]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all of them zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def search_shards(k: int, factor: float):
    """Builds each shard's tree from its vectors and sends the queries behind them through it."""

    def answered(tree: VantageTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("id").to_numpy()
        query, point, score = tree.search(ids, _matrix(batch.column("vector")), k, factor)
        return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(point), pa.array(score)], ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            keys = batch.column("shard").to_numpy() * 2 + batch.column("asked").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(a, b - a)
                if keys[a] // 2 != shard:
                    shard, held, tree = keys[a] // 2, [], None
                if keys[a] % 2 == 0:
                    held.append((part.column("id").to_numpy(), _matrix(part.column("vector"))))
                elif tree or held:
                    if tree is None:
                        tree, held = VantageTree(*(np.concatenate(x) for x in zip(*held, strict=True))), []
                    yield answered(tree, part)

    return search


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every row that ``asked`` selects, ties to the smaller id.

    Returns ``query_id, rank, vec_id, score``: the cosine in double precision, from
    rank 1 on; fewer rows where the table has fewer.  ``factor`` is described above.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), asked.alias("asked"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().collect()
    shards, total = [], 0
    for size, n in sorted(map(tuple, sizes)):
        count = math.ceil(n / min(SHARD_MOST, SHARD_ROOTS * math.ceil(math.sqrt(n))))
        shards.append((size, total, count))
        total += count
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    first, count = (F.create_map(*[F.lit(x) for s in shards for x in (s[0], s[i])])[F.size("vector")] for i in (1, 2))
    dealt = rows.select((first + F.monotonically_increasing_id() % count).cast("int").alias("shard"), F.lit(False).alias("asked"), "id", "vector")
    queries = rows.filter("asked").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = queries.select(F.explode(F.sequence(first, first + count - 1)).alias("shard"), F.lit(True).alias("asked"), "id", "vector")
    placed = dealt.union(queries).repartitionById(total, F.col("shard")).sortWithinPartitions("shard", "asked")
    found = placed.mapInArrow(search_shards(k, factor), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every ``every``-th one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0)
