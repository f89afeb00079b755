"""What merging a later batch needs to know about the stored layers.

`staging.line_keys` has the raw text of every staged line in month folders, so a line that comes again is
recognised.  Two small tables keep each product's latest description and the countries it sold in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.staging import deduplicate_lines, drop_incomplete, stock_items
from tillroll.plans.store import LayerStore
from tillroll.schemas import STAGING_TABLE

LINE_KEYS_TABLE = "staging.line_keys"
DESCRIPTION_STATE_TABLE = "marts.product_description_state"
REACH_STATE_TABLE = "marts.product_country_pairs"
MERGED_LOADS_TABLE = "meta.merged_loads"


def description_state(staging: DataFrame) -> DataFrame:
    """Per product, the invoice time and text of its latest description (ties to the greatest text)."""
    # The greatest struct is found by sorting, so lines are first reduced to the few texts of each product.
    texts = stock_items(staging).groupBy("stock_code", "description").agg(F.max("invoice_date").alias("invoice_date"))
    latest = F.when(F.col("description").isNotNull(), F.struct("invoice_date", "description"))
    return texts.groupBy("stock_code").agg(F.max(latest).alias("latest"))


def reach_state(staging: DataFrame) -> DataFrame:
    """Distinct (product, country) pairs of stock-item lines; at most products × countries rows."""
    return stock_items(staging).select("stock_code", "country").distinct()


def invoice_month(df: DataFrame) -> Column:
    """Month folder of a line key: the month of its invoice time, which is part of the key."""
    return F.date_format(F.col("invoice_date"), "yyyy-MM")


def write_merge_state(store: LayerStore, raw: DataFrame, loaded_up_to: dt.datetime | None = None) -> None:
    """Derive the merge state from the raw lines and the staging table built from them."""
    keys, staging = deduplicate_lines(drop_incomplete(raw), raw.count()), store.read(STAGING_TABLE)
    if loaded_up_to is None:
        mark = raw.agg(F.max("loaded_at").alias("loaded_at"))
    else:
        mark = store.spark.createDataFrame([(loaded_up_to,)], "loaded_at timestamp_ntz")
    with store.together():
        store.publish({LINE_KEYS_TABLE: store.write_by_key(keys, LINE_KEYS_TABLE, invoice_month(keys))})
        store.write(description_state(staging), DESCRIPTION_STATE_TABLE)
        store.write(reach_state(staging), REACH_STATE_TABLE)
        store.write(mark, MERGED_LOADS_TABLE)
