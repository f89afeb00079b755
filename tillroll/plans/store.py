"""A folder of Parquet tables that change together.

Data is written into new folders (`<root>/<layer>/<table>/<unique name>`) by Spark's own writers.  One
small file under `<root>/_state` says which folders each table consists of.  A change writes the next
numbered file, so readers see all tables as they were before or as they are after it.  A stopped or
failed write leaves nothing visible, and a rerun starts from the tables as they were.

A table may also list Parquet files outside the store, which takes over an existing table without
copying it.  One job writes to a store at a time; any number may read it.  Folders that are no longer
listed stay on disk, as a reader may still use them; how long is up to the warehouse's operator.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession


class LayerStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._pending: dict[str, list[str]] | None = None
        self._written: list[str] = []

    def _hadoop(self, path: str):
        """The path and its file system, local or shared."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _new_folder(self, table: str) -> str:
        self._written.append(f"{self.root}/{table.replace('.', '/')}/{uuid.uuid4().hex}")
        return self._written[-1]

    def _state(self) -> tuple[int, dict[str, list[str]]]:
        """Number and contents of the newest state file."""
        folder, fs = self._hadoop(f"{self.root}/_state")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        if not newest:
            return 0, {}
        stream = fs.open(self._hadoop(f"{self.root}/_state/{newest:08d}.json")[0])
        try:
            return newest, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, changes: dict[str, list[str]]) -> None:
        """Make each table consist of the given folders, all in one switch."""
        if self._pending is not None:
            self._pending |= changes
            return
        number, tables = self._state()
        draft, fs = self._hadoop(f"{self.root}/_state/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(tables | changes).encode()))
        stream.close()
        if not fs.rename(draft, self._hadoop(f"{self.root}/_state/{number + 1:08d}.json")[0]):
            raise RuntimeError(f"another job has changed the tables under {self.root} meanwhile")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish all that is written inside the block in one switch at its end, or nothing if it fails.

        Inside the block, reads already see what it has written.
        """
        if self._pending is not None:
            yield
            return
        self._pending = {}
        try:
            yield
            changes = self._pending
        finally:
            self._pending = None
        if changes:
            self.publish(changes)

    def parts(self, table: str) -> list[str] | None:
        """The folders that the table consists of, or None if there is no such table."""
        return (self._pending or {}).get(table) or self._state()[1].get(table)

    def exists(self, table: str) -> bool:
        return self.parts(table) is not None

    def read(self, table: str) -> DataFrame:
        parts = self.parts(table)
        if parts is None:
            raise FileNotFoundError(f"no table {table} under {self.root}")
        return self.spark.read.parquet(*parts)

    def write_part(self, df: DataFrame, table: str) -> str:
        """Write `df` into a new folder; invisible until it is published."""
        path = self._new_folder(table)
        df.write.parquet(path)
        return path

    def write(self, df: DataFrame, table: str) -> None:
        """Replace the table's contents with `df`."""
        self.publish({table: [self.write_part(df, table)]})

    def append(self, df: DataFrame, table: str) -> None:
        """Add the rows of `df` to the table, without rewriting those it has."""
        part = self.write_part(df, table)
        self.publish({table: [*(self.parts(table) or []), part]})

    def adopt(self, table: str, paths: list[str]) -> None:
        """Make existing Parquet folders or files the table's contents, without copying them."""
        self.publish({table: list(paths)})

    def write_by_key(self, df: DataFrame, table: str, key: Column, key_name: str = "month") -> list[str]:
        """Write `df` into one new folder per key value; returns those folders.

        A table that lists them can later swap single folders, so an upsert rewrites only the key values
        (months) it touches.  The folders are read directly, so the key is not a column of the table.
        An empty frame is written as one plain folder to keep its schema.
        """
        path = self._new_folder(table)
        # REBALANCE groups rows by key and lets adaptive execution split a large key into several files
        # and merge small ones, instead of every task writing a small file for each key that it holds.
        df.withColumn(key_name, key).hint("rebalance", key_name).write.partitionBy(key_name).parquet(path)
        folder, fs = self._hadoop(path)
        names = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(f"{key_name}=")]
        return sorted(n.toString() for n in names) or [self.write_part(df.limit(0), table)]

    def delete_replaced(self) -> None:
        """Delete the folders that this object wrote and that no table consists of any more.

        For data that must not stay anywhere; nobody may be reading the old tables.
        """
        listed = [p for parts in self._state()[1].values() for p in parts]
        for path in self._written:
            folder, fs = self._hadoop(path)
            if not any(folder.getName() in p for p in listed):
                fs.delete(folder, True)
                continue
            for child in fs.listStatus(folder):  # months that were replaced one by one
                name = f"{folder.getName()}/{child.getPath().getName()}"
                if child.isDirectory() and not any(p.endswith((name, folder.getName())) for p in listed):
                    fs.delete(child.getPath(), True)


def key_of(path: str, key_name: str = "month") -> str | None:
    """The key value of a folder written by `write_by_key`, or None for a plain folder."""
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return leaf.removeprefix(f"{key_name}=") if leaf.startswith(f"{key_name}=") else None
