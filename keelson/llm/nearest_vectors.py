"""Nearest vectors by inner product, found in a projection to a few dimensions.

Random projections whose entries follow the normal distribution keep distances in a known way:
the squared projected distance, divided by the true one, follows a chi-square distribution. The
projected vectors are indexed by a kd-tree. A query visits its leaves from the nearest on, compares the
original vectors in them, and stops once a vector nearer than those found would, with the wanted
probability, have been met already.

The top of the tree deals the vectors over cells, each searched by one task; each cell has a tree of its
own. One more coordinate makes all vectors equally long, so that the largest inner product is the
smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.tables import table


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Value below which a chi-square variable of an even number of ``degrees`` stays with ``probability``."""
    low, high = 0.0, 100.0 * degrees
    for _ in range(80):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * half, high) if 1 - above < probability else (low, 2 * half)
    return high


@dataclass(frozen=True)
class Projection:
    """Normal projections of vectors no longer than ``longest``."""

    matrix: np.ndarray
    longest: float

    @classmethod
    def random(cls, size: int, dimensions: int, longest: float) -> Projection:
        return cls(np.random.RandomState(11).normal(size=(size + 1, dimensions)), longest)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.matrix[:-1] + missing[:, None] * self.matrix[-1]

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return self._scale(queries)[:, None] * queries @ self.matrix[:-1]

    def squared_distance(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Squared distance that belongs to an inner product of each query."""
        return np.maximum(2 * self.longest**2 - 2 * self._scale(queries) * products, 0)

    def _scale(self, queries: np.ndarray) -> np.ndarray:
        return self.longest / np.sqrt((queries**2).sum(axis=1))


@dataclass(frozen=True)
class Tree:
    """A kd-tree of points: its splits, from the root, and the box of each leaf."""

    splits: list[tuple[int, int, int, float]]  # first leaf, first leaf of the right half, axis, value
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaves: int) -> Tree:
        """Splits the widest axis so that all leaves get about equally many points; outer sides stay open."""
        low, high = np.full((leaves, points.shape[1]), -np.inf), np.full((leaves, points.shape[1]), np.inf)
        splits, waiting = [], [(0, leaves, points)]
        while waiting:
            first, count, own = waiting.pop()
            if count == 1:
                continue
            axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            left = count // 2
            value = float(np.quantile(own[:, axis], left / count)) if len(own) else 0.0
            splits.append((first, first + left, axis, value))
            high[first : first + left, axis] = value
            low[first + left : first + count, axis] = value
            right = own[:, axis] > value
            waiting += [(first, left, own[~right]), (first + left, count - left, own[right])]
        return cls(splits, low, high)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(points), np.int64)
        for first, right, axis, value in self.splits:
            leaf[(leaf == first) & (points[:, axis] > value)] = right
        return leaf

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to the box of each leaf."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            at = points[:, axis, None]
            out += np.maximum(np.maximum(self.low[:, axis] - at, at - self.high[:, axis]), 0) ** 2
        return out


class Cell:
    """The vectors of one task with their kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, stop_at: float, leaf_rows: int = 1024):
        points = projection.of_vectors(vectors)
        self.projection, self.stop_at = projection, stop_at
        self.tree = Tree.build(points, max(1, len(ids) // leaf_rows))
        leaf = self.tree.leaf_of(points)
        order = np.argsort(leaf, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.searchsorted(leaf[order], np.arange(len(self.tree.low) + 1))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and inner product of the ``k`` nearest found for each query."""
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        products = np.full((len(queries), k), -np.inf)
        distances = self.tree.squared_distances(self.projection.of_queries(queries))
        order = np.argsort(distances, axis=1)
        active = np.arange(len(queries))
        for step in range(order.shape[1]):
            reached = self.projection.squared_distance(queries[active], products[active, -1])
            active = active[distances[active, order[active, step]] < self.stop_at * reached]
            leaves = order[active, step]
            for leaf in np.unique(leaves):
                self._verify(leaf, active[leaves == leaf], query_ids, queries, ids, products)
        found = products > -np.inf
        return np.nonzero(found)[0], ids[found], products[found]

    def _verify(self, leaf: int, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        """Compare the vectors of a leaf with the queries ``rows`` and keep the best, in place."""
        own = slice(self.starts[leaf], self.starts[leaf + 1])
        k = ids.shape[1]
        rough = queries[rows] @ self.vectors[own].T
        least = products[rows, -1] - 1e-12 * self.projection.longest * np.abs(queries[rows]).max(axis=1)
        rough[self.ids[own] == query_ids[rows][:, None]] = -np.inf
        if rough.shape[1] > 2 * k:  # nothing below the k best of the leaf can matter
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k] - 1e-12 * self.projection.longest)
        query, vector = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
        vector += own.start
        exact = (queries[rows[query]] * self.vectors[vector]).sum(axis=1)
        changed, query = np.unique(query, return_inverse=True)
        at = rows[changed]
        groups = np.concatenate((query, np.repeat(np.arange(len(at)), k)))
        all_ids, all_products = np.concatenate((self.ids[vector], ids[at].ravel())), np.concatenate((exact, products[at].ravel()))
        best = np.lexsort((all_ids, -all_products, groups))
        firsts = np.searchsorted(groups[best], np.arange(len(at)))
        kept = best[firsts[:, None] + np.arange(k)]
        ids[at], products[at] = all_ids[kept], all_products[kept]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _usable(vector: str) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    dimensions: int = 8,
    probability: float = 0.95,
    cell_rows: int = 50_000,
    sample_rows: int = 8_192,
) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the inner
    product in double precision; equal scores rank by ``vec_id``, and a query never finds its own id.
    Rows without an id and vectors that are NULL, all zero or hold a NULL or non-finite number take no
    part, nor do those that differ in length from most. Repeated rows count once. An id with several vectors is
    answered for the greatest, and may be found once for each. Empty tables give no rows.

    Each of the true neighbours is missed with at most ``1 - probability``. ``dimensions``, an even
    number, is the size of the projection. The top of the tree and the first bound of each query come
    from about ``sample_rows`` vectors; every vector is indexed. Of equal vectors only the ``k + 1`` smallest ids
    can be among the nearest, and the others are left out before the search.
    """
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows"), F.max(squares).alias("longest"))
    common = lengths.orderBy(F.desc("rows"), "size").first()
    size, rows, longest = common or (1, 0, 1.0)
    projection = Projection.random(size, dimensions, math.sqrt(longest))
    stop_at = chi_square_quantile(dimensions, probability)

    equal = usable.where(F.size("embedding") == size).withColumn("hash", F.xxhash64("embedding"))
    copies = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    few = equal.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    kept = stored(few.dropDuplicates(["hash", "embedding", "vec_id"]).select("vec_id", "embedding"), "vectors")
    picked = kept.sample(min(1.0, sample_rows / max(rows, 1)), seed=5).toArrow().combine_chunks()
    sample_ids = picked.column("vec_id").to_numpy()
    sample = _matrix(picked.column("embedding").combine_chunks()).reshape(-1, size)
    cells = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // cell_rows))
    top = Tree.build(projection.of_vectors(sample), cells)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = top.leaf_of(projection.of_vectors(_matrix(batch.column(1))))
            yield _rows(cell, False, batch, np.arange(batch.num_rows))

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, 1024)):
            asked = _matrix(batch.column(1))
            bound = np.full(len(asked), -np.inf)
            if len(sample) >= k:
                products = asked @ sample.T
                products[sample_ids == batch.column(0).to_numpy()[:, None]] = -np.inf
                bound = np.partition(products, -k, axis=1)[:, -k]
            reached = projection.squared_distance(asked, bound)  # without a bound, every cell is reached
            query, cell = np.nonzero(top.squared_distances(projection.of_queries(asked)) <= stop_at * reached[:, None])
            yield _rows(cell, True, batch, query)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, built = None, [], None
        for batch in batches:
            cell, asks = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "asks"))
            bounds = np.flatnonzero((np.diff(cell) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *bounds], [*bounds, len(cell)]):
                if start == end:
                    continue
                if cell[start] != at:
                    at, held, built = cell[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    held.append((part.column("vec_id").to_numpy(), _matrix(part.column("embedding"))))
                elif held or built:
                    if built is None:
                        built = Cell(*map(np.concatenate, zip(*held)), projection, stop_at)
                        held = []
                    for few in _slices(part, 4096):
                        ids = few.column("vec_id").to_numpy()
                        query, found, score = built.nearest(ids, _matrix(few.column("embedding")), k)
                        yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": found, "score": score})

    number = vectors.schema["embedding"].dataType.simpleString()
    schema = f"cell long, asks boolean, vec_id long, embedding {number}"
    asked = queries.where(_usable("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") == size))
    asked = asked.groupBy(F.col("vec_id").cast("long")).agg(F.max("embedding").cast(number).alias("embedding"))
    together = kept.mapInArrow(dealt, schema).unionByName(asked.mapInArrow(sent, schema))
    by_cell = together.repartitionById(cells, F.col("cell").cast("int")).sortWithinPartitions("cell", "asks")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = by_cell.mapInArrow(search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rows(cell: np.ndarray, asks: bool, batch: pa.RecordBatch, rows: np.ndarray) -> pa.RecordBatch:
    taken: list[Any] = [column.take(pa.array(rows)) for column in batch.columns]
    return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.full(len(rows), asks)), *taken], ["cell", "asks", "vec_id", "embedding"])


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
