"""Approximate nearest neighbours with a hash-prefix forest.

Each tree hashes vectors to long bit strings, one sign of a random projection
per bit, and keeps them as a sorted array.  A query descends every tree to the
rows that share its longest prefix, then all trees ascend together, one bit at a
time, until enough candidates are in reach.  Candidates are ranked by their
inner product with the query.

Vectors are dealt into shards of bounded size, each with a forest of its own, and
queries into blocks; every block meets every shard.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 32


def is_usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash arrays over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS)).astype(np.float32)
        hashes = self.hash(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings, as integers, by tree and row."""
        signs = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return np.packbits(signs, axis=2).view(">u4")[:, :, 0].astype(np.int64).T.copy()

    def reach(self, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Range of each tree's array that every query reaches, by tree and query.

        All trees stand at the longest prefix at which they hold ``least`` rows together.
        """
        hashes = self.hash(queries)
        low, high = np.zeros_like(hashes), np.full_like(hashes, self.sorted.shape[1])
        waiting = np.arange(len(queries))
        for free in range(BITS + 1):
            prefix = hashes[:, waiting] >> free << free
            first = np.stack([np.searchsorted(s, p) for s, p in zip(self.sorted, prefix)])
            last = np.stack([np.searchsorted(s, p) for s, p in zip(self.sorted, prefix + (1 << free))])
            enough = (last - first).sum(axis=0) >= least
            low[:, waiting[enough]], high[:, waiting[enough]] = first[:, enough], last[:, enough]
            waiting = waiting[~enough]
            if not len(waiting):
                break
        return low, high


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
            trees: int, share: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and inner products of its ``k`` nearest rows found, itself left out."""
    forest = Forest(vectors, trees)
    low, high = forest.reach(queries, max(int(share * len(vectors)), 10 * k))
    single, found = vectors.astype(np.float32), []
    for n, query in enumerate(queries):
        mask = np.zeros(len(vectors), bool)
        for order, a, b in zip(forest.order, low[:, n], high[:, n]):
            mask[order[a:b]] = True
        rows = np.flatnonzero(mask & (ids != query_ids[n]))
        if len(rows) > k:
            # Single precision narrows the choice, with room for its rounding.
            rough = single[rows] @ query.astype(np.float32)
            slack = 1e-4 * float(np.abs(query).sum()) * float(np.abs(single).max())
            rows = rows[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - slack]
        scores = (vectors[rows] * query).sum(axis=1)  # row by row, so that equal vectors tie exactly
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((ids[rows[best]], scores[best]))
    return found


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 32, share: float = 1.0,
           shard_rows: int = 8192, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``.  Nearness is the largest inner
    product, in double precision; ties go to the smaller ``vec_id``, and a query's own
    id is no candidate.  Unusable vectors (see ``is_usable``) take no part, and
    vectors are only compared with others of their length.  ``share`` is the number
    of rows that all trees reach together, as a share of a shard; repeats count.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
            F.col("vec_id").isNotNull() & is_usable(F.col("embedding"))).dropDuplicates(["vec_id", "embedding"])

    def count_up(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stop - 1).cast("long")))

    rows, asked = usable(vectors), usable(queries)
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1
    place = F.xxhash64("vec_id")
    dealt = rows.select(F.lit(False).alias("asks"), F.pmod(place, F.lit(shards)).alias("shard"), count_up(
        blocks).alias("block"), "vec_id", "embedding").union(
        asked.select(F.lit(True), count_up(shards),
                     F.pmod(place, F.lit(blocks)), "vec_id", "embedding"))

    def meet(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids = group.column("vec_id").to_numpy()
        matrix = group.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        hits = nearest(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k, trees, share) if asks.any() and not asks.all() else []
        return pa.table({
            "query_id": np.repeat(ids[asks][:len(hits)], [len(i) for i, _ in hits]).astype(np.int64),
            "vec_id": np.concatenate([i for i, _ in hits] or [np.empty(0, np.int64)]),
            "score": np.concatenate([s for _, s in hits] or [np.empty(0)])})

    met = dealt.groupBy("shard", "block", F.size("embedding").alias("length")).applyInArrow(
        meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
