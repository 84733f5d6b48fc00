"""Nearest neighbours by collision counting over sorted projections.

Vectors are dealt to blocks that fit a task.  Each block keeps ``PROJECTIONS``
random one-dimensional projections of its vectors as sorted arrays.  For a query,
a window around the query's own projection opens in every array, and a vector
collides once for each window it lies in.  Vectors with enough collisions are
verified by their exact distance.  Then all windows widen around the query, which
stands for hashing again with wider buckets, until the best vectors found are
nearer than the windows reach.

Every query meets every block, and each block returns its nearest few, so the
union of the blocks' answers holds the answer of the whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitygate.sources.tables import load_table

PROJECTIONS = 40
# A vector at distance r lies within WIDTH * r of the query in a projection with probability 0.8.
WIDTH = 1.28
# Part of the projections a vector has to collide in to be verified.
THRESHOLD = 0.6
GROWTH = 1.25
# Vectors that the first windows are sized by.
GUIDES = 100
BLOCK_ROWS, QUERY_ROWS = 50_000, 20_000


class CollisionIndex:
    """Sorted projections of the vectors of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(20).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = np.ascontiguousarray((vectors @ self.axes).T)
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.order, axis=1)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact distances of the k nearest vectors found, without the query's own id."""
        count = np.zeros(len(self.ids), np.int64)
        count[self.ids == query_id] = -PROJECTIONS - 1
        center = query @ self.axes
        lows = np.array([np.searchsorted(v, c) for v, c in zip(self.values, center)])
        highs = lows.copy()
        others = int((count == 0).sum())
        wanted = min(k, others)
        places, distances = np.zeros(0, np.int64), np.zeros(0)
        verified = np.zeros(len(self.ids), bool)
        # The nearest of a few vectors bounds the distance that windows must reach; they start at half of it.
        guide = np.sqrt(((self.vectors[:: len(self.ids) // GUIDES + 1] - query) ** 2).sum(axis=1))
        radius = max(float(guide[guide > 0].min(initial=np.inf)) / 2, 1e-9) if (guide > 0).any() else 1e-9
        while len(places) < wanted or (wanted and np.partition(distances, wanted - 1)[wanted - 1] > radius):
            if len(places) == others:
                break
            entered = []
            for j, (values, order) in enumerate(zip(self.values, self.order)):
                low, high = values.searchsorted((center[j] - WIDTH * radius, center[j] + WIDTH * radius))
                entered += [order[low : lows[j]], order[highs[j] : high]]
                lows[j], highs[j] = min(low, lows[j]), max(high, highs[j])
            count += np.bincount(np.concatenate(entered), minlength=len(count))
            found = np.flatnonzero((count >= THRESHOLD * PROJECTIONS) & ~verified)
            verified[found] = True
            places = np.append(places, found)
            distances = np.append(distances, np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1)))
            radius *= GROWTH
        best = np.lexsort((self.ids[places], distances))[:k]
        return places[best], distances[best]


def _usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, not all zero, and all of it finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` found for each of ``queries``, both (vec_id, embedding).

    ``score`` is the Euclidean distance in double precision; equal distances are
    ordered by id.  A vector isn't its own neighbour, nor are rows with its id.
    Vectors that are NULL, all zero, or hold a NULL or non-finite number take no
    part, and only vectors of the query's length are compared with it.  With
    fewer than ``k`` others, all are returned.  Empty tables give empty results.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))) for t in (vectors, queries))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // block_rows))
    rounds = max(1, -(-queries.count() // query_rows))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        placed = table.withColumns({"length": F.size("embedding"), own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")})
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(asked):
            index = CollisionIndex(block["vec_id"].to_numpy(), np.stack(block["embedding"]).astype(np.float64))
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                places, distances = index.nearest(query_id, np.asarray(query, np.float64), k)
                found["query_id"] += [query_id] * len(places)
                found["vec_id"] += index.ids[places].tolist()
                found["score"] += distances.tolist()
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["length", "block", "round"]
    pairs = dealt(vectors, "block", blocks, "round", rounds).groupBy(*keys).cogroup(dealt(queries, "round", rounds, "block", blocks).groupBy(*keys))
    local = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = load_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
