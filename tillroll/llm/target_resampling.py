"""Importance resampling: draw the documents that most resemble a target text collection."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import rows_with, send_package, stored

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class FeatureBuckets(dict):
    """The bucket of each feature, remembered while a task runs."""

    def __init__(self, n_buckets: int, limit: int = 1_000_000):
        super().__init__()
        self.n_buckets, self.limit = n_buckets, limit

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.n_buckets
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words and the buckets of all runs of 1 to `longest` words, repeats included."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        runs = list(words)
        for n in range(2, longest + 1):
            runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, runs), "<u4", len(runs))


def bucketed(texts: DataFrame, n_buckets: int, longest: int) -> DataFrame:
    """doc_id, n_words and buckets (unsigned 32-bit numbers) of each row of (doc_id, text)."""
    send_package(texts.sparkSession)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(n_buckets)
        for batch in batches:
            found = [known.of(text.as_py(), longest) for text in batch.column(1)]
            n_words = pa.array([n for n, _ in found], pa.int64())
            buckets = pa.array([b.tobytes() for _, b in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_words, buckets], ["doc_id", "n_words", "buckets"])

    return texts.mapInArrow(bucket, "doc_id long, n_words long, buckets binary")


def bucket_counts(features: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs.  A task sends one row for each bucket that it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u4"), minlength=n_buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(n_buckets, np.int64)
    for row in sums.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * log ratio) of each bucket's smoothed share of the target to that of the source."""
    n = len(source)
    ratio = ((target + 1.0) * (source.sum() + n)) / ((source + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of a document's features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_buffer(), "<u4") for b in batch.column(2)]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            added = [pa.array([len(f) for f in found], pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *added], ["doc_id", "n_words", "n_features", "weight"]
            )

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """floor(1000 * Gumbel noise) from a hash of `doc_id`, so that a row's draw never changes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def with_places(rows: DataFrame, before: int = 0) -> DataFrame:
    """The rows with `place`, their number from `before` + 1 by falling score and rising `doc_id`.

    Scores are whole numbers of a bounded range, so their counts fit into one task.  The noise spreads
    even equal documents, so one score holds at most about a 2,700th of all rows and is numbered alone.
    """
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("score").agg(F.count("*").alias("n"))
    starts = starts.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    return rows.withColumn("within", within).join(starts, "score").select(
        *rows.columns, (F.lit(before) + F.col("start") + F.col("within")).alias("place")
    )


def cutoff_score(scores: DataFrame, n_drawn: int, accuracy: float = 0.001) -> int:
    """The score of the row in place `n_drawn`, counted from the highest.

    A quantile sketch brackets the place.  The rows above the bracket are counted exactly, which
    proves that it holds the place; otherwise the bracket is widened and counted again.  Only rows
    inside the bracket are put in order.
    """
    total, margin = scores.count(), accuracy
    while True:
        share = n_drawn / total
        low, high = (min(1.0, max(0.0, 1 - share + side * margin)) for side in (-1, 1))
        bottom, top = scores.approxQuantile("score", [low, high], accuracy / 2)
        above, inside = scores.agg(
            F.count_if(F.col("score") > top), F.count_if(F.col("score").between(bottom, top))
        ).first()
        if above < n_drawn <= above + inside:
            break
        margin *= 4
    bracket = with_places(scores.where(F.col("score").between(bottom, top)), before=above)
    return bracket.where(F.col("place") == n_drawn).first()["score"]


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    n_buckets: int = 10_000,
    longest: int = 1,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; drawn ones have a rank from 1.

    Features are all runs of 1 to `longest` lower-cased words, hashed into `n_buckets`.  A document's
    weight is the mean log ratio of its features' shares in `target` and in `docs`, in thousandths.
    Its score adds Gumbel noise, so the highest scores are a draw without replacement by weight.  Of
    the documents with at least `min_words` words, the highest `percent` in a hundred are drawn, ties
    to the smaller `doc_id`.

    Null and empty texts have no features and weight 0.  Repeated rows count and may be drawn each.
    Rows without `doc_id` share one noise value and come last in a tie.  If `target` is empty, the
    weights only reflect how rare the words are.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    features = stored(bucketed(texts, n_buckets, longest), "features")
    wanted = bucketed(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), n_buckets, longest)
    gains = bucket_gains(bucket_counts(features, n_buckets), bucket_counts(wanted, n_buckets))
    scored = stored(weighted(features, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)), "scores")

    long_enough = F.col("n_words") >= min_words
    entrants = scored.where(long_enough)
    n_drawn = entrants.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if n_drawn == 0:
        return scored.select(*columns, undrawn)
    reached = long_enough & (F.col("score") >= cutoff_score(entrants.select("doc_id", "score"), n_drawn))
    placed = with_places(scored.where(reached))
    rank = F.when(F.col("place") <= n_drawn, F.col("place")).cast("long").alias("rank")
    return placed.select(*columns, rank).union(scored.where(~reached).select(*columns, undrawn))


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 10) -> DataFrame:
    """The documents that `importance_ranks` draws, with all their columns."""
    ranks = importance_ranks(docs, target, percent)
    return rows_with(docs, ranks.where(F.col("rank").isNotNull()).select("doc_id").distinct(), "doc_id")
