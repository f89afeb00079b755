"""Each load compared with the loads before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAD = ["source_file", "loaded_at"]
MEASURES = ["rows", "no_customer", "returns", "new_codes", "median_price"]


def measure_loads(raw: DataFrame) -> DataFrame:
    """One row per load with its number of rows and the shares and price that describe them.

    All measures are summed up before the shuffle, also the median, whose state is a count for each price.
    """
    no_customer = F.coalesce(F.trim("customer_id") == "", F.lit(True))
    is_return = F.coalesce(F.startswith("invoice", F.lit("C")), F.lit(False))
    loads = raw.groupBy(*LOAD).agg(
        F.count("*").alias("n"),
        F.avg(no_customer.cast("int")).alias("no_customer"),
        F.avg(is_return.cast("int")).alias("returns"),
        F.percentile(F.col("price").cast("double"), F.lit(0.5)).alias("median_price"),
    )
    per_code = raw.where("stock_code IS NOT NULL").groupBy(*LOAD, "stock_code").agg(F.count("*").alias("n"))
    first = per_code.groupBy("stock_code").agg(F.min(F.struct("loaded_at", "source_file", "n")).alias("first"))
    new = first.groupBy("first.source_file", "first.loaded_at").agg(F.sum("first.n").alias("n_new"))
    return loads.join(new, LOAD, "left").select(
        *LOAD,
        F.col("n").cast("double").alias("rows"),
        "no_customer",
        "returns",
        (F.coalesce("n_new", F.lit(0)) / F.col("n")).alias("new_codes"),
        "median_price",
    )


def unusual_loads(raw: DataFrame, n_before: int = 90, least_before: int = 30) -> DataFrame:
    """Five measures of each load, with their range over the `n_before` loads before it.

    A load is unusual in a measure if it lies outside that range.  That is left open (NULL) for the first
    `least_before` loads and where there is no value to compare.
    """
    rows = measure_loads(raw).unpivot(LOAD, MEASURES, "measure", "value")
    # One row per load and measure, so each measure's history is short.
    order = Window.partitionBy("measure").orderBy("loaded_at", "source_file")
    before = order.rowsBetween(-n_before, -1)
    outside = (F.col("value") < F.col("lowest")) | (F.col("value") > F.col("highest"))
    return rows.select(
        *LOAD,
        "measure",
        "value",
        F.min("value").over(before).alias("lowest"),
        F.max("value").over(before).alias("highest"),
        F.row_number().over(order).alias("no"),
    ).select(
        *LOAD, "measure", "value", "lowest", "highest", F.when(F.col("no") > least_before, outside).alias("unusual")
    )
