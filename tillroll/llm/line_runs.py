"""Remove lines that many documents repeat, with an index of line hashes kept in sorted runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import send_package, stored, without
from tillroll.plans.scratch import new_warehouse

WHITE_SPACE = b" \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, line (from 0), first (1 where the document has the key for the first time, else
    0) and the 128-bit key of each line with at least `min_chars` code points.

    A key ignores white space at both ends and the case of A-Z.
    """
    send_package(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                seen = set()
                for number, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
                        continue
                    key = xxhash.xxh3_128_intdigest(line)
                    rows.append((doc_id, number, int(key not in seen), (key >> 64) - (1 << 63), (key & (1 << 64) - 1) - (1 << 63)))
                    seen.add(key)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "line", "first", *KEY],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        keys, "doc_id long, line int, first int, key_a long, key_b long"
    )


class LineRuns:
    """Sorted runs of line keys on levels, each run with n_docs and last_doc of its keys.

    A run is a table bucketed and sorted by key, so a batch is merged with the runs without
    shuffling them.  A batch adds one run to level 0.  There `new` marks the keys that no earlier
    run had.  When a level holds `fanout` runs, they are compacted into one run of the next level.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_warehouse(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        spread = keys.repartition(self.buckets, "key_a")
        writer = spread.write.format("parquet").option("path", f"{self.folder}/{name}")
        writer.bucketBy(self.buckets, "key_a").sortBy(*KEY).saveAsTable(name)
        return name

    def _all(self, runs: list[str]) -> DataFrame:
        frames = [self.spark.table(run) for run in runs]
        union = frames[0]
        for frame in frames[1:]:
            union = union.unionByName(frame)
        return union

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch of `line_keys` and returns its run: a row for each key."""
        batch = lines.groupBy(*KEY).agg(F.sum("first").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in self.runs():
            known = self.spark.table(run).where("new").select(*KEY, F.lit(True).alias("known"))
            batch = batch.join(known, KEY, "left")
            seen = F.col("known").isNotNull() | (F.col("seen") if "seen" in batch.columns else F.lit(False))
            batch = batch.withColumn("seen", seen).drop("known")
        new = ~F.col("seen") if "seen" in batch.columns else F.lit(True)
        run = self._write(batch.select(*KEY, "n_docs", "last_doc", new.alias("new")))
        self.levels[0].append(run)
        self._compact()
        return self.spark.table(run)

    def _compact(self) -> None:
        for level in range(len(self.levels)):
            if len(self.levels[level]) < self.fanout:
                return
            merged = self.totals(self.levels[level]).withColumn("new", F.col("new") > 0)
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []

    def totals(self, runs: list[str] | None = None) -> DataFrame:
        """Each key once, with its documents counted over all runs."""
        return (
            self._all(runs or self.runs())
            .groupBy(*KEY)
            .agg(
                F.sum("n_docs").alias("n_docs"),
                F.max("last_doc").alias("last_doc"),
                F.max(F.col("new").cast("int")).alias("new"),
            )
        )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """The documents with repeated lines taken out of `text`, and n_lines, n_dropped and n_last.

    A line of at least `min_chars` code points that occurs in `min_docs` or more documents stays in
    the document with the largest `doc_id` only, where `n_last` counts it.  Documents enter the index in `batches` by
    ascending `doc_id`, the order in which they arrive.

    A null or empty text is one empty line; its text stays as it is.  All lines of a document may
    go, which leaves an empty text.  Rows that share a `doc_id` count apart for `min_docs` and lose
    the same lines; rows without `doc_id` keep all lines.  Columns named n_lines, n_dropped or
    n_last are replaced.
    """
    spark = docs.sparkSession
    known = docs.where(F.col("doc_id").isNotNull())
    lines = stored(line_keys(known, min_chars), "line-keys")
    shares = [i / batches for i in range(1, batches)]
    bounds = known.approxQuantile("doc_id", shares, 0.01) if shares else []
    runs = LineRuns(spark, fanout)
    edges = [None, *sorted(set(bounds)), None]
    for low, high in zip(edges, edges[1:], strict=False):
        after = F.lit(True) if low is None else F.col("doc_id") > low
        until = F.lit(True) if high is None else F.col("doc_id") <= high
        runs.add(lines.where(after & until))

    repeated = runs.totals().where(F.col("n_docs") >= min_docs).select(*KEY, "last_doc")
    stays = F.col("doc_id") == F.col("last_doc")
    drops = (
        lines.join(repeated, KEY)
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(~stays, F.col("line"))).alias("_drops"), F.count_if(stays).alias("_last"))
        .withColumnRenamed("doc_id", "_doc_id")
    )
    kept = without(docs, "n_lines", "n_dropped", "n_last")
    joined = kept.join(drops.hint("shuffle_hash"), kept["doc_id"] == drops["_doc_id"], "left")
    text = F.coalesce("text", F.lit(""))
    # As a row of its own the list is made once for a text and not again for each line that stays.
    listed = F.explode(F.array(F.when(F.size("_drops") > 0, F.split(text, "\n", -1))))
    joined = joined.withColumn("_lines", listed)
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops")
    rest = F.array_join(F.transform(numbers, lambda i: F.col("_lines")[i]), "\n")
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    n_dropped = F.coalesce(F.size("_drops"), F.lit(0)).cast("long")
    columns = [
        F.when(n_dropped == 0, F.col("text")).otherwise(rest).alias("text") if c.lower() == "text" else F.col(f"`{c}`")
        for c in kept.columns
    ]
    return joined.select(
        *columns,
        n_lines.cast("long").alias("n_lines"),
        n_dropped.alias("n_dropped"),
        F.coalesce("_last", F.lit(0)).alias("n_last"),
    )
