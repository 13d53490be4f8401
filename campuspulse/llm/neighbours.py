"""Nearest neighbours by counting collisions on single random projections.

Every vector is projected on a few dozen random lines, and each line's
projections are sorted.  Around a query's own projection a window opens on
every line and widens step by step (the same sorted arrays serve every radius,
which is called virtual rehashing).  A vector that lies in the windows of
enough lines is verified by its exact distance.  A query is done when its k-th
verified distance is no larger than the radius that the windows stand for.

Vectors are dealt into blocks and queries into chunks, both of bounded size; a
task searches one block for one chunk, and each query's best are merged.

Defined results: vectors that are null, zero or hold a null or non-finite
component take no part, nor do rows without an id; of rows with the same id the
smallest vector counts; vectors are only compared with those of their length;
equal distances go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.llm.text import cut_lineage, read_table


@dataclass(frozen=True)
class Collisions:
    """How vectors are projected and when they are verified."""

    lines: int = 48                # random projections
    width: float = 2.7             # width of a window, in radii
    threshold: float = 0.65        # share of the lines on which a vector must fall into the window
    growth: float = 1.25           # from one radius to the next
    first_radius: float = 0.1      # in standard deviations of the projections
    block_rows: int = 16384
    chunk_rows: int = 4096
    seed: int = 11


class SortedProjections:
    """The index of one block."""

    def __init__(self, vectors: np.ndarray, how: Collisions) -> None:
        self.vectors, self.how = vectors, how
        self.lines = np.random.default_rng(how.seed).standard_normal((vectors.shape[1], how.lines))
        projected = vectors @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(projected.T, self.order, axis=1)
        self.step = float(projected.std()) or 1.0

    def search(self, query: np.ndarray, k: int, is_own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of at least the ``k`` nearest found; ``is_own`` marks rows to leave out."""
        how, n = self.how, len(self.vectors)
        centre = query @ self.lines
        radii = how.first_radius * self.step * how.growth ** np.arange(self._steps(centre))
        reach = how.width * radii / 2
        hits, seen = np.zeros(n, dtype=np.int64), is_own.copy()
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        lows = np.array([np.searchsorted(v, c - reach) for v, c in zip(self.values, centre)]).T
        highs = np.array([np.searchsorted(v, c + reach, side="right") for v, c in zip(self.values, centre)]).T
        found, distances = np.empty(0, dtype=int), np.empty(0)
        for radius, new_low, new_high in zip(radii, lows, highs):
            entered = [part for o, a, b, c, d in zip(self.order, new_low, low, high, new_high) for part in (o[a:b], o[c:d])]
            hits += np.bincount(np.concatenate(entered), minlength=n)
            low, high = new_low, new_high
            fresh = np.nonzero((hits >= how.threshold * how.lines) & ~seen)[0]
            if len(fresh):
                seen[fresh] = True
                found = np.concatenate([found, fresh])
                distances = np.concatenate([distances, np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))])
            if len(found) >= k and np.partition(distances, k - 1)[k - 1] <= radius or seen.all():
                break
        return found, distances

    def _steps(self, centre: np.ndarray) -> int:
        """How many radii it takes until the windows around ``centre`` hold every projection."""
        furthest = max((self.values[:, -1] - centre).max(), (centre - self.values[:, 0]).max())
        times = min(2 * furthest / (self.how.width * self.how.first_radius * self.step), 1e300)
        return 2 + max(0, int(np.log(times) / np.log(self.how.growth))) if times > 0 else 2


def _searching(k: int, how: Collisions) -> Callable[[pa.Table], pa.Table]:
    def search(group: pa.Table) -> pa.Table:
        ids, asks = group["vec_id"].to_numpy(), group["asks"].to_numpy()
        vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
        out: list[tuple[np.ndarray, ...]] = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
        if not asks.all():
            block, block_ids = SortedProjections(vectors[~asks], how), ids[~asks]
            for query_id, query in zip(ids[asks], vectors[asks]):
                found, distances = block.search(query, k, block_ids == query_id)
                best = np.lexsort((block_ids[found], distances))[:k]
                out.append((np.full(len(best), query_id), block_ids[found][best], distances[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return search


def nearest(vectors: DataFrame, is_query: str, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
            how: Collisions = Collisions()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (distance) of each query's ``k`` nearest found.

    ``is_query`` is a condition on ``vec_id``; every other row is a candidate, and so is every other query.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    usable = cut_lineage(usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                         .withColumn("asks", F.expr(is_query)).withColumn("length", F.size("vector")))
    rows, queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = max(1, -(-rows // how.block_rows)), max(1, -(-queries // how.chunk_rows))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    searched = usable.select("length", part(blocks).alias("block"), all_of(chunks).alias("chunk"), "vec_id", "vector",
                             F.lit(False).alias("asks"))
    asking = usable.filter("asks").select("length", all_of(blocks).alias("block"), part(chunks).alias("chunk"), "vec_id",
                                          "vector", F.lit(True).alias("asks"))
    found = searched.union(asking).groupBy("length", "block", "chunk").applyInArrow(
        _searching(k, how), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest found for every hundredth vector, among all others."""
    return nearest(read_table(spark, base, "embeddings"), "vec_id % 100 = 0")
