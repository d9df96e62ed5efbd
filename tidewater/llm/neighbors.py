"""Nearest neighbours by vantage-point trees.

Vectors are dealt to shards, each with a tree of its own.  A node of a tree has
a vantage point and parts its vectors by their distance from it.  By the triangle
inequality a part whose distances are all too far from the query's own distance
holds nothing nearer than what has been found, and is skipped.  ``relax`` scales
what counts as too far: at 1 the search is exact, above 1 it skips more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors of a shard, and queries that it answers at a time.
SHARD_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 13

#: Vectors in a leaf.
LEAF = 128


def distances(queries: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(np.square(queries - vector).sum(-1))


class VantageTree:
    """The tree of some vectors, which must be finite."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF, seed: int = 7):
        self.vectors, self.leaf, self.rng = vectors, leaf, np.random.default_rng(seed)
        self.root = self._node(np.arange(len(vectors)))

    def _node(self, members: np.ndarray):
        """A leaf's members, or (vantage point, parts with their least and
        greatest distance from it)."""
        if len(members) <= self.leaf:
            return members
        point = self.vectors[self.rng.choice(members)]
        far = distances(self.vectors[members], point)
        order = np.argsort(far, kind="stable")
        half = len(members) // 2  # by rank, so that equal vectors are parted too
        return point, [(far[part[0]], far[part[-1]], self._node(members[part]))
                       for part in (order[:half], order[half:])]

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int,
               relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ``ids`` of the ``k`` nearest vectors of each query, ties
        by smaller id; a query's ``own`` id is left out.  Missing ones are infinitely far."""
        best = np.full((len(queries), k), np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

        def leaf(members: np.ndarray, active: np.ndarray) -> None:
            far = np.sqrt(np.square(queries[active, None] - self.vectors[members]).sum(-1))
            far[own[active, None] == ids[members]] = np.inf
            all_far = np.concatenate([best[active], far], axis=1)
            all_ids = np.concatenate([best_ids[active], np.broadcast_to(ids[members], far.shape)], axis=1)
            order = np.lexsort((all_ids, all_far))[:, :k]
            best[active] = np.take_along_axis(all_far, order, 1)
            best_ids[active] = np.take_along_axis(all_ids, order, 1)

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                for at in range(0, len(active), 256):
                    leaf(node, active[at:at + 256])
                return
            point, parts = node
            far = distances(queries[active], point)
            nearer = far <= (parts[0][1] + parts[1][0]) / 2
            for side, first in ((0, nearer), (1, ~nearer), (1, nearer), (0, ~nearer)):
                least, greatest, child = parts[side]
                bound = np.maximum(least - far, far - greatest)
                # Rounding must not hide an equally near vector with a smaller id.
                open_ = first & (bound * relax <= best[active, -1] * (1 + 1e-12))
                if open_.any():
                    visit(child, active[open_])

        if len(queries) and len(self.vectors):
            visit(self.root, np.arange(len(queries)))
        return best, best_ids


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a component other than zero and none that is null
    or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
            shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (vec_id, embedding).

    A query is not its own neighbour.  Nearness is the Euclidean distance; ties go
    to the smaller vec_id.  Vectors that are null, zero or not finite take no part,
    and vectors of different lengths are not compared.  Returns query_id, rank from
    1, vec_id and score.

    Every shard of vectors meets every block of queries in a task of its own, and
    only each query's nearest of the shard go on.
    """
    data = usable(vectors).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = usable(queries).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    shards = data.count() // shard_vectors + 1
    blocks = asked.count() // block_queries + 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    size = F.size("embedding").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.select("*", size, part(shards).alias("shard")).select("*", every(blocks).alias("block"))
    asked = asked.select("*", size, part(blocks).alias("block")).select("*", every(shards).alias("shard"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
        if not found.num_rows or not wanted.num_rows:
            return none
        (ids, points), (own, asked) = matrix(found), matrix(wanted)
        far, near = VantageTree(points).search(asked, ids, own, k, relax)
        real = np.isfinite(far)
        return pa.table({"query_id": np.repeat(own, real.sum(1)), "vec_id": near[real], "score": far[real]})

    keys = ["size", "shard", "block"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    pairs = F.array_sort(F.collect_list(F.struct("score", "vec_id")))  # at most k from each shard
    ranked = found.groupBy("query_id").agg(F.slice(pairs, 1, k).alias("near"))
    return ranked.select("query_id", F.posexplode("near").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")
