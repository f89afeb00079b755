"""Streaming ingestion of landing CSV files as they arrive.

The landing folder is read with the `binaryFile` stream source, which lists
new files in arrival order and records in its checkpoint which files it has
handed out.  Each micro-batch is typed and accepted per file exactly like a
batch load, and appended to the raw table with the micro-batch id recorded in
the same switch, so a batch replayed after a restart is not appended twice.
Rejected files are listed in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.store import LayerStore
from tillroll.schemas import RAW_TABLE
from tillroll.sources.landing import file_manifest, typed_rows
from tillroll.streaming.tokens import batch_token

REJECTED_TABLE = "raw.rejected_files"
BATCHES_TABLE = "meta.ingested_batches"


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                   bytes_per_batch: int | None = None) -> DataFrame:
    """New files under `folder` (any depth) as (path, modification_time, length, content).

    A micro-batch has a fixed cost, so for a backlog of many small files limit it by size, not
    by number.  Only one of the two limits can be given.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    files = reader.load(folder)
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def ingest_stream(files: DataFrame, store: LayerStore, checkpoint: str) -> StreamingQuery:
    """Append the rows of every arriving loadable file to the raw table, each file once."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        token = batch_token(batch.sparkSession, checkpoint, batch_id)
        if store.exists(BATCHES_TABLE):
            done = {r[0] for r in store.read(BATCHES_TABLE).collect()}
            if token in done:
                return
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            rows_part = store.write_part(typed_rows(batch), RAW_TABLE)
            rejected = file_manifest(batch).where(F.col("status") != "loadable").select("path", "status")
            rejected_part = store.write_part(rejected, REJECTED_TABLE)
        finally:
            batch.unpersist()
        token_part = store.write_part(spark.createDataFrame([(token,)], "token string"), BATCHES_TABLE)
        store.publish(
            {
                RAW_TABLE: (store.parts(RAW_TABLE) or []) + [rows_part],
                REJECTED_TABLE: (store.parts(REJECTED_TABLE) or []) + [rejected_part],
                BATCHES_TABLE: (store.parts(BATCHES_TABLE) or []) + [token_part],
            }
        )

    return (
        files.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
