"""Taking lines or customer numbers out of the stored tables again.

First and last days, reach, descriptions and rolling means can then return to earlier values, which
can't be worked out from the stored values alone.  All of them belong to one product, though, and equal
lines share their invoice.  So only the invoices that the change touches are staged again, the fact is
rebuilt for the touched days of each product, and the dimension and features for the touched products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.schema import FACT_SCHEMA, FEATURES_SCHEMA, enforce
from tillroll.functions.text import customer_id_text, is_plain_integer, sale_date
from tillroll.operators.features import product_daily_features
from tillroll.operators.marts import product_dim
from tillroll.operators.staging import stage_lines
from tillroll.plans.build import fact_of_stored, sale_month, write_dimension, write_monthly
from tillroll.plans.incremental import paths_for
from tillroll.plans.merge_state import LINE_KEYS_TABLE, write_merge_state
from tillroll.plans.scratch import stored
from tillroll.plans.store import LayerStore
from tillroll.schemas import DIM_TABLE, FACT_TABLE, FEATURES_TABLE, RAW_TABLE, STAGING_TABLE


def rebuild_touched(store: LayerStore, touched: DataFrame) -> None:
    """Bring all four layers in line with the raw table after some of its lines changed.

    `touched` has the distinct `invoice`, `stock_code` and `sale_date` of those lines.
    """
    invoices, codes = touched.select("invoice").distinct(), touched.select("stock_code").distinct()
    days = touched.select("stock_code", "sale_date").distinct()

    def others(rows: DataFrame, keys: DataFrame) -> DataFrame:
        return rows.join(keys, keys.columns, "left_anti").select(*rows.columns)

    with store.together():
        raw = store.read(RAW_TABLE)
        restaged = stage_lines(raw.join(invoices, "invoice", "left_semi"))
        store.write(others(store.read(STAGING_TABLE), invoices).unionByName(restaged), STAGING_TABLE)

        staging = store.read(STAGING_TABLE)
        lines = staging.withColumn("sale_date", sale_date("invoice_date")).join(days, days.columns, "left_semi")
        fact = enforce(fact_of_stored(lines), FACT_SCHEMA, FACT_TABLE)
        months = {r[0] for r in days.select(sale_month(days)).distinct().collect()}
        kept, rewritten = paths_for(store, FACT_TABLE, months)
        if rewritten:
            fact = others(store.spark.read.parquet(*rewritten), days).unionByName(fact)
        store.publish({FACT_TABLE: kept + store.write_by_key(fact, FACT_TABLE, sale_month(fact))})

        dim = product_dim(staging.join(codes, "stock_code", "left_semi"))
        write_dimension(store, others(store.read(DIM_TABLE), codes).unionByName(dim))
        series = store.read(FACT_TABLE).join(codes, "stock_code", "left_semi")
        features = enforce(product_daily_features(series, store.read(DIM_TABLE)), FEATURES_SCHEMA, FEATURES_TABLE)
        write_monthly(store, others(store.read(FEATURES_TABLE), codes).unionByName(features), FEATURES_TABLE)
        if store.exists(LINE_KEYS_TABLE):
            write_merge_state(store, raw)


def _change_raw(store: LayerStore, touched: Column, change) -> bool:
    """Rewrite the raw table's folders that have touched rows, and the layers of their products.

    Returns False, having changed nothing, if there are no such rows.
    """
    rows = store.read(RAW_TABLE).where(touched)
    files = [r[0] for r in rows.select("_metadata.file_path").distinct().collect()]
    if not files:
        return False
    keys = rows.select("invoice", "stock_code", sale_date("invoice_date").alias("sale_date"))
    touched = stored(keys.distinct(), "touched_lines")
    old = [p for p in store.parts(RAW_TABLE) if any(p.rstrip("/").rsplit("/", 1)[-1] in f for f in files)]
    with store.together():
        new = store.write_part(change(store.spark.read.parquet(*old)), RAW_TABLE)
        store.publish({RAW_TABLE: [p for p in store.parts(RAW_TABLE) if p not in old] + [new]})
        rebuild_touched(store, touched)
    return True


def retract_source_file(store: LayerStore, source_file: str) -> bool:
    """Remove one source file's lines from the raw table and from all layers.

    A line that also came in another file stays.  An unknown name changes nothing.
    """
    from_file = F.col("source_file").eqNullSafe(source_file)
    return _change_raw(store, from_file, lambda raw: raw.where(~from_file))


def erase_customers(store: LayerStore, numbers: list[int]) -> bool:
    """Blank the given customer numbers in all stored tables; the lines stay in the figures.

    A number is recognised however it is written (` 14087.0 ` is 14087).  Lines that differed only in that
    become one.  Folders that this store object wrote and has now replaced are deleted.  Those from
    earlier runs are left to the warehouse's operator.
    """
    text = customer_id_text("customer_id")
    theirs = F.coalesce(is_plain_integer(text) & text.try_cast("int").isin(numbers), F.lit(False))
    blank = F.when(~theirs, F.col("customer_id"))
    changed = _change_raw(store, theirs, lambda raw: raw.withColumn("customer_id", blank))
    store.delete_replaced()
    return changed
