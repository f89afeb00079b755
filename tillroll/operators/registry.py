"""Feature registry audit: the registered features against the built feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.quality import ContractFailure
from tillroll.schemas import REGISTRY_COLUMNS


def audit_registry(registry: DataFrame, features: DataFrame) -> DataFrame:
    """One row per registered feature: its metadata, whether the column exists, NULL and negative rows.

    The feature table is scanned once: one aggregate computes the NULL and
    negative counts of every column, `unpivot` turns it into one row per column,
    and the registry is left-joined to that (one row per feature column, so its
    size is bounded by the table's width).  Unregistered columns are ignored.
    """
    numeric = (T.NumericType,)
    measures = []
    for field in features.schema.fields:
        c = F.col(f"`{field.name}`")
        measures.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        if isinstance(field.dataType, numeric):
            measures.append(F.count_if(c < 0).alias(f"g__{field.name}"))
        else:
            measures.append(F.lit(None).cast("long").alias(f"g__{field.name}"))
    agg = features.agg(*measures)
    stats = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(field.name).alias("column_name"),
                        F.col(f"`n__{field.name}`").alias("null_rows"),
                        F.col(f"`g__{field.name}`").alias("negative_rows"),
                    )
                    for field in features.schema.fields
                ]
            )
        )
    )
    joined = registry.select(*REGISTRY_COLUMNS).join(
        F.broadcast(stats), registry["name"] == stats["column_name"], "left"
    )
    return joined.select(
        *REGISTRY_COLUMNS,
        F.col("column_name").isNotNull().alias("present"),
        "null_rows",
        "negative_rows",
    )


def require_registered_features(audit: DataFrame) -> None:
    """Fail when a registered feature has no column in the feature table."""
    missing = [r["name"] for r in audit.where(~F.col("present")).select("name").collect()]
    if missing:
        raise ContractFailure(f"registered features missing from the feature table: {', '.join(sorted(missing))}")
