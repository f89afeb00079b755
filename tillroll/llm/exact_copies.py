"""Exact copies of documents, found by progressive refinement."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import rows_with, send_package, stored

#: Characters that do not count when texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for value in batch.column("text").cast(pa.binary()):
        yield value.as_py() or b""


#: Tells apart texts that share a `doc_id`.
ROW = ["doc_id", "size", "prefix"]


def _measures(texts: list[bytes], prefix_bytes: int) -> list[pa.Array]:
    """Size and hash of the start of each text without white space."""
    import xxhash

    prefixes = [xxhash.xxh3_64_intdigest(t[:prefix_bytes]) - (1 << 63) for t in texts]
    return [pa.array(map(len, texts), pa.int64()), pa.array(prefixes, pa.int64())]


def text_digests(docs: DataFrame, prefix_bytes: int = 1024) -> DataFrame:
    """doc_id, size, prefix and text_sha256, the hash of each text without white space in lower-case hex."""
    send_package(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bare = [t.translate(None, WHITE_SPACE) for t in _texts(batch)]
            found = pa.array([hashlib.sha256(t).hexdigest() for t in bare], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *_measures(bare, prefix_bytes), found], [*ROW, "text_sha256"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, size long, prefix long, text_sha256 string"
    )


def copy_groups(docs: DataFrame, prefix_bytes: int = 1024) -> DataFrame:
    """doc_id, size, prefix, keep_id, group_size and kept for each document.

    Texts are equal when they are so without white space.  Candidates narrow in three steps: equal
    length, equal hash of the first `prefix_bytes` bytes, equal hash of everything.  Only texts
    that are still in a group after the second step are read again and hashed whole.

    Of equal texts the one with the most code points stays, then the smallest `doc_id`.  Null
    counts as empty text.  Rows that share a `doc_id` count as one document each and get a row each;
    `size` and `prefix` tell their texts apart.  Rows without `doc_id` are left out.
    """
    send_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bare = [t.translate(None, WHITE_SPACE) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *_measures(bare, prefix_bytes), batch.column("n_points")], [*ROW, "n_points"]
            )

    def read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bare = [t.translate(None, WHITE_SPACE) for t in _texts(batch)]
            whole = pa.array([hashlib.sha256(t).digest() for t in bare], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *_measures(bare, prefix_bytes), batch.column("n_points"), whole],
                [*ROW, "n_points", "whole"],
            )

    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"),
    )
    measured = stored(
        texts.mapInArrow(measure, "doc_id long, size long, prefix long, n_points long"), "copy-lengths"
    )

    def several(frame: DataFrame, *keys: str) -> DataFrame:
        return frame.groupBy(*keys).count().where("count > 1").select(*keys)

    same_length = measured.join(several(measured, "size"), "size", "left_semi")
    same_start = same_length.join(several(same_length, "size", "prefix"), ["size", "prefix"], "left_semi")
    again = rows_with(texts, stored(same_start.select("doc_id").distinct(), "copy-candidates"), "doc_id")
    hashed = stored(again.mapInArrow(read_whole, "doc_id long, size long, prefix long, n_points long, whole binary"), "copy-hashes")

    best = F.min(F.struct((-F.col("n_points")).alias("shorter"), "doc_id"))
    groups = (
        hashed.groupBy("whole")
        .agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    copies = hashed.join(groups, "whole").select(*ROW, "keep_id", "group_size").distinct()
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        measured.select(*ROW)
        .join(copies, ROW, "left")
        .select(
            *ROW,
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
        )
    )
