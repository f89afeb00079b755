"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

The codebooks come from k-means over whole numbers, so results don't depend on how rows are
spread.  Between rounds each part remembers its closest entries with lower bounds of their distances,
and one outer bound for all other entries.  An entry moves little in a round, so most parts keep their
entry without comparing it with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import send_package, stored, widened

#: Components of this size or more could make a sum of squares overflow 64 bits.
LARGEST = 2.0**16
#: Relative slack of the bounds, far above the rounding error of doubles.
SLACK = 1e-9

STATE = {
    "parts": "binary",
    "codes": "binary",
    "error": "long",
    "closest": "binary",
    "lower": "binary",
    "outer": "binary",
    "needed": "integer",
}


def whole_vectors(vectors: DataFrame, n_parts: int, scale: int) -> DataFrame:
    """vec_id, label and the components as whole numbers floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    # Spark may compute this for unusable vectors too, hence `try_cast`.
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    return usable.where(F.size("embedding") % n_parts == 0).select(
        F.col("vec_id").cast("long"), "label", whole.alias("whole")
    )


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of points (n, d) to entries (k, d) or to entries of their own (n, k, d)."""
    return ((points[:, None, :] - entries) ** 2).sum(axis=2)


class Bounds:
    """What is known about the distances of the points of one part position.

    `closest` holds the numbers of the b closest entries in the order of `lower`, their lower bounds.
    Every other entry is at least `outer` away.
    """

    def __init__(self, closest: np.ndarray, lower: np.ndarray, outer: np.ndarray):
        self.closest, self.lower, self.outer = closest, lower, outer

    @classmethod
    def exact(cls, distances: np.ndarray, kept: int) -> Bounds:
        """Bounds from all squared distances, ties in the order of the entries."""
        order = np.argsort(distances, axis=1, kind="stable")
        roots = np.sqrt(np.take_along_axis(distances, order, axis=1).astype(float))
        outer = roots[:, kept] if kept < distances.shape[1] else np.full(len(distances), np.inf)
        return cls(order[:, :kept].astype(np.uint8), roots[:, :kept], outer)

    def moved(self, shifts: np.ndarray) -> Bounds:
        """The bounds after each entry has moved by its shift."""
        return Bounds(self.closest, self.lower - shifts[self.closest], self.outer - shifts.max(initial=0))


def nearest_entries(
    points: np.ndarray, entries: np.ndarray, bounds: Bounds, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Bounds, np.ndarray]:
    """New codes, squared distances, bounds, and how many close entries each point had to compare.

    `codes` are the entries that the points had, whose distances are computed exactly first.  An entry
    whose lower bound is larger can't be nearer.  The rest is compared in whole numbers.  A point whose
    outer bound is not larger is compared with all entries.
    """
    kept = bounds.closest.shape[1]
    codes, outer = codes.copy(), bounds.outer.copy()
    best = ((points - entries[codes]) ** 2).sum(axis=1)
    exact = np.sqrt(best.astype(float))
    closest, lower = _ordered(bounds.closest, np.where(bounds.closest == codes[:, None], exact[:, None], bounds.lower))
    reach = exact * (1 + SLACK) + SLACK
    needed = (lower <= reach[:, None]).sum(axis=1)

    everything = np.flatnonzero(outer <= reach)
    if len(everything):
        distances = squared_distances(points[everything], entries)
        codes[everything] = distances.argmin(axis=1)
        best[everything] = distances.min(axis=1)
        fresh = Bounds.exact(distances, kept)
        closest[everything], lower[everything], outer[everything] = fresh.closest, fresh.lower, fresh.outer
        needed[everything] = kept + 1

    # One entry within reach is the one that the point already has.
    some = np.flatnonzero((outer > reach) & (needed > 1))
    if len(some):
        width = needed[some].max()
        numbers, limits = closest[some], lower[some]
        distances = squared_distances(points[some], entries[numbers[:, :width]])
        least = distances.min(axis=1)
        codes[some] = np.where(distances == least[:, None], numbers[:, :width], len(entries)).min(axis=1)
        best[some] = least
        limits[:, :width] = np.sqrt(distances.astype(float))
        closest[some], lower[some] = _ordered(numbers, limits)
    return codes, best, Bounds(closest, lower, outer), needed


def _ordered(numbers: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(limits, axis=1, kind="stable")
    return np.take_along_axis(numbers, order, axis=1), np.take_along_axis(limits, order, axis=1)


def _stack(column: pa.Array, dtype: str, n_parts: int) -> np.ndarray:
    """Binary cells of equal length as an array (rows, parts, values)."""
    data = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return data.reshape(len(column), n_parts, -1)


def _cells(values: np.ndarray, dtype: str) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values, dtype)], pa.binary())


def assign_first(whole: DataFrame, codebooks: np.ndarray, kept: int) -> DataFrame:
    """The state of each vector after comparing its parts with all entries."""
    n_parts = len(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            points = flat.reshape(len(batch), n_parts, -1).astype(np.int64)
            distances = [squared_distances(points[:, p], codebooks[p]) for p in range(n_parts)]
            found = [(d.argmin(axis=1), d.min(axis=1), Bounds.exact(d, kept), np.full(len(d), kept)) for d in distances]
            yield _state(batch, points, found)

    return whole.mapInArrow(assign, widened(whole.drop("whole"), **STATE))


def assign_again(state: DataFrame, codebooks: np.ndarray, shifts: np.ndarray, kept: int) -> DataFrame:
    """The state after the entries have moved by `shifts` (part, entry), with `kept` bounds from now on."""
    n_parts = len(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _stack(batch["parts"], "<i4", n_parts).astype(np.int64)
            codes, closest = _stack(batch["codes"], "u1", n_parts)[:, :, 0], _stack(batch["closest"], "u1", n_parts)
            lower, outer = _stack(batch["lower"], "<f8", n_parts), _stack(batch["outer"], "<f8", n_parts)[:, :, 0]
            # Entries that are no longer remembered are covered by the outer bound.
            dropped = lower[:, :, kept:].min(axis=2, initial=np.inf)
            outer = np.minimum(outer, dropped)
            found = []
            for p in range(n_parts):
                bounds = Bounds(closest[:, p, :kept], lower[:, p, :kept], outer[:, p]).moved(shifts[p])
                found.append(nearest_entries(points[:, p], codebooks[p], bounds, codes[:, p]))
            yield _state(batch, points, found)

    return state.mapInArrow(assign, state.schema)


def _state(batch: pa.RecordBatch, points: np.ndarray, found: list) -> pa.RecordBatch:
    codes, errors, bounds, needed = zip(*found, strict=True)
    columns = [
        batch["vec_id"],
        batch["label"],
        _cells(points, "<i4"),
        _cells(np.stack(codes, axis=1), "u1"),
        pa.array(np.sum(errors, axis=0), pa.int64()),
        _cells(np.stack([b.closest for b in bounds], axis=1), "u1"),
        _cells(np.stack([b.lower for b in bounds], axis=1), "<f8"),
        _cells(np.stack([b.outer for b in bounds], axis=1), "<f8"),
        pa.array(np.max(needed, axis=0), pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["vec_id", "label", *STATE])


def moved_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of its parts; unused entries stay.

    A task sends one row of sums for each entry, so the driver gets a bounded table.
    """
    n_parts, n_entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                points = _stack(batch.column(0), "<i4", n_parts)
                codes = _stack(batch.column(1), "u1", n_parts)[:, :, 0]
                entry = (codes + np.arange(n_parts) * n_entries).ravel()
                counted = np.concatenate([points, np.ones_like(points[:, :, :1])], axis=2).reshape(len(entry), -1)
                np.add.at(sums, entry, counted)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["entry", "sums"])

    sent = state.select("parts", "codes").mapInArrow(add, "entry long, sums array<long>")
    totals = sent.groupBy("entry").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    moved = codebooks.reshape(-1, width).copy()
    for entry, *sums in totals.collect():
        moved[entry] = [s // sums[-1] for s in sums[:-1]]
    return moved.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code and error of each vector; the codebooks as an array by part, entry, position).

    `code` has one byte for each part, the number of its codebook entry, and `error` is the squared
    distance to the entries, with components in steps of 1/`scale`.  The codebooks start as the parts of
    the `n_entries` vectors with the smallest ids and are moved `rounds` times.  Ties go to the smaller
    number.

    Each part starts with bounds for a quarter of the entries.  After a round, as many are kept as 99%
    of the vectors needed, and at least an eighth.

    Vectors that are null or empty, hold null, non-finite or huge components (2**16 or more), or can't
    be cut into `n_parts` equal parts take no part.  Nor do those whose length differs from the most
    frequent one.  Rows that share a `vec_id` each get a code; where they could start a codebook, the
    smaller vectors come first.  Other columns are not read; a missing `label` column counts as null.
    """
    spark = vectors.sparkSession
    send_package(spark)
    if "label" not in [c.lower() for c in vectors.columns]:
        vectors = vectors.withColumn("label", F.lit(None).cast("int"))
    whole = whole_vectors(vectors, n_parts, scale)
    common = whole.groupBy(F.size("whole").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        coded = whole.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return coded, np.zeros((n_parts, 0, 0), np.int64)
    whole = stored(whole.where(F.size("whole") == common["length"]), "whole-vectors")

    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(n_entries).collect()
    starts = np.array([r["whole"] for r in first], np.int64).reshape(len(first), n_parts, -1)
    codebooks = starts.transpose(1, 0, 2)
    kept = max(1, len(first) // 4)
    state = stored(assign_first(whole, codebooks, kept), "vector-codes")
    for _ in range(rounds):
        moved = moved_codebooks(state, codebooks)
        shifts = np.sqrt(((moved - codebooks) ** 2).sum(axis=2).astype(float)) * (1 + SLACK)
        state, codebooks = stored(assign_again(state, moved, shifts, kept), "vector-codes"), moved
        enough = int(state.approxQuantile("needed", [0.99], 0.001)[0])
        kept = min(kept, max(len(first) // 8, enough, 1))
    return state.select("vec_id", "label", F.col("codes").alias("code"), "error"), codebooks


def restored_vectors(coded: DataFrame, codebooks: np.ndarray, scale: int = 256) -> DataFrame:
    """vec_id and embedding of the coded vectors, put together again from the codebook entries."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c.as_buffer(), "u1") for c in batch.column(1)]
            vectors = [(codebooks[range(len(c)), c].ravel() / scale).tolist() for c in codes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(vectors, pa.list_(pa.float64()))], ["vec_id", "embedding"]
            )

    return coded.select("vec_id", "code").mapInArrow(restore, "vec_id long, embedding array<double>")
