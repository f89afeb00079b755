"""Approximate nearest neighbours with a permutation index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import send_package

FOUND = "query_id long, vec_id long, score double"


class PivotFiles:
    """Inverted files of a block of vectors: for each pivot, the vectors that have it among their
    `ranks` nearest, and at which rank."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray, ranks: int):
        self.ranks, self.size = min(ranks, len(pivots)), len(points)
        near = nearest_pivots(points, pivots, self.ranks)
        order = np.argsort(near, axis=None, kind="stable")
        self.members, self.places = np.divmod(order, self.ranks)
        self.bounds = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    def agreement(self, permutation: np.ndarray) -> np.ndarray:
        """The footrule distance of each vector's permutation to this one, taken from its largest
        value, so more is nearer.  A pivot that a vector lacks counts as ranked last."""
        total = np.zeros(self.size, np.int32)
        for rank, pivot in enumerate(permutation):
            posted = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.members[posted]] += self.ranks - np.abs(self.places[posted] - rank)
        return total


def nearest_pivots(points: np.ndarray, pivots: np.ndarray, ranks: int) -> np.ndarray:
    """The numbers of the pivots with the largest inner products, best first."""
    return np.argsort(-(points @ pivots.T), axis=1, kind="stable")[:, :ranks]


def best(candidates: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The k candidates with the largest inner products, ties to smaller ids."""
    scores = candidates @ query
    if len(scores) > k:
        # Equal vectors may differ in the last bits here, so near ties are kept and scored row by row.
        cut = np.partition(scores, -k)[-k]
        near = scores >= cut - 1e-9 * max(1.0, np.abs(scores).max())
        candidates, ids = candidates[near], ids[near]
    scores = (candidates * query).sum(axis=1)
    order = np.lexsort((ids, -scores))[:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without vectors that are null, empty or zero or hold null
    or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.select(F.col("vec_id").cast("long"), vector.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(finite & F.exists("embedding", lambda x: x != 0))
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    n_pivots: int = 512,
    ranks: int = 128,
    rerank_share: float = 0.25,
    block_rows: int = 8_192,
    block_queries: int = 16_384,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors of each query.

    Nearness is the largest inner product, and a query is no candidate of its own.  The pivots are a
    sample of `n_pivots` vectors.  All vectors are indexed, in blocks of about `block_rows`.  In
    each block a query reads the files of its `ranks` nearest pivots, ranks the vectors by
    footrule distance and compares the original vectors of the best `rerank_share`, but of `k` at
    least.  A block returns its best k only.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do those
    whose length differs from the most frequent one.  Of rows that share a `vec_id` any may be
    found, once.  Ties go to the smaller `vec_id`.  Other columns are not read.
    """
    send_package(vectors.sparkSession)
    valid = usable(vectors)
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    lengths = valid.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("embedding") == common["length"])
    largest, dims = common["norm"], common["length"]

    def level(points: np.ndarray) -> np.ndarray:
        """One more component that gives all vectors the largest norm, so that the nearest pivots by
        inner product are the nearest by distance."""
        rest = np.sqrt(np.maximum(0, largest - (points**2).sum(axis=1)))
        return np.column_stack([points, rest])

    sample = valid.orderBy(F.xxhash64("vec_id")).limit(n_pivots).collect()
    pivots = level(np.array([r["embedding"] for r in sample]))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, float]] = []
        if len(queries) and len(block):
            ids, points = _matrix(block, dims)
            query_ids, targets = _matrix(queries, dims)
            files = PivotFiles(level(points), pivots, ranks)
            # One more than k, as the query itself may be among them.
            depth = max(k + 1, int(rerank_share * len(ids)))
            permutations = nearest_pivots(np.column_stack([targets, np.zeros(len(targets))]), pivots, files.ranks)
            for query_id, target, permutation in zip(query_ids, targets, permutations, strict=True):
                chosen = np.arange(len(ids))
                if depth < len(ids):
                    chosen = np.argpartition(-files.agreement(permutation), depth)[:depth]
                chosen = chosen[ids[chosen] != query_id]
                rows += [(query_id, i, s) for i, s in best(points[chosen], ids[chosen], target, k)]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        names = ["query_id", "vec_id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    n_queries = valid.where(is_query).count()
    blocks, chunks = -(-common["n"] // block_rows), max(1, -(-n_queries // block_queries))
    place = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    posted = valid.select("*", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk"))
    asked = valid.where(is_query).select(
        "*", F.pmod(place, F.lit(chunks)).cast("int").alias("chunk"), every(blocks).alias("block")
    )
    found = asked.groupBy("block", "chunk").cogroup(posted.groupBy("block", "chunk")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), vectors.reshape(-1, dims)
