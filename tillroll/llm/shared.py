"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.plans.scratch import new_warehouse

_sent: dict[str, tempfile.TemporaryDirectory] = {}


def send_package(spark: SparkSession) -> None:
    """Let executors import this package, once per application.

    The operators keep word caches in module variables, which last as long as a Python worker.
    So the executors need the modules themselves and not functions pickled by value.
    """
    app = spark.sparkContext.applicationId
    if app in _sent:
        return
    _sent[app] = tempfile.TemporaryDirectory(prefix="tillroll-package-")
    package = Path(__file__).resolve().parents[1]
    target = Path(_sent[app].name, "tillroll.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(target))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to the cluster's shared folder and read again.

    Later steps then start from files that outlive executors, and the work above runs once.
    """
    path = f"{new_warehouse(frame.sparkSession, name)}/data"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def without(frame: DataFrame, *names: str) -> DataFrame:
    """The frame less the columns an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return frame.select(*[frame[f"`{c}`"] for c in frame.columns if c.lower() not in taken])


def widened(frame: DataFrame, **columns: str) -> StructType:
    """The frame's schema with columns added, given as name=type."""
    schema = StructType(list(frame.schema.fields))
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


def rows_with(frame: DataFrame, ids: DataFrame, key: str, most: int = 2_000_000) -> DataFrame:
    """The frame's rows whose key is among the distinct `ids`.

    Up to `most` keys go to every executor, which takes some 100 MB at most and spares the frame a
    shuffle.  More keys are joined by shuffling.
    """
    few = ids.count() <= most
    return frame.join(F.broadcast(ids) if few else ids, key, "left_semi")
