"""Approximate variants of the counting operators, for very large inputs.

Distinct values are replaced by their 64-bit hashes before counting.  Hashes
are fixed-width, so the distinct step groups and shuffles 8-byte keys instead
of strings, and two distinct values count once only when their hashes
collide, with probability about n²/2^65 for n values.  A HyperLogLog sketch
was not used for the per-group counts: its register collisions turn a true
count of 2 into 1 often enough to break a 5% bound on small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import sale_date
from tillroll.operators.staging import stock_items


def value_hash(c: Column | str) -> Column:
    """64-bit hash of a value; NULL stays NULL so that it is not counted."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.xxhash64(col))


def approx_daily_invoice_counts(staging: DataFrame) -> DataFrame:
    """Sale and return invoice counts per fact grain, counted over invoice hashes in two levels."""
    lines = stock_items(staging).select(
        "stock_code", sale_date("invoice_date").alias("sale_date"), "country", "is_return",
        value_hash("invoice").alias("h"),
    )
    per_invoice = lines.where(F.col("h").isNotNull()).distinct()
    return per_invoice.groupBy("stock_code", "sale_date", "country").agg(
        F.count_if(~F.col("is_return")).alias("transaction_count"),
        F.count_if(F.col("is_return")).alias("return_count"),
    )


def approx_product_reach(staging: DataFrame) -> DataFrame:
    """Number of countries per stock-item product, counted over country hashes (at least 1)."""
    pairs = stock_items(staging).select("stock_code", value_hash("country").alias("h")).distinct()
    return pairs.groupBy("stock_code").agg(
        F.greatest(F.count("h"), F.lit(1)).alias("distinct_countries")
    )


def approx_profile(features: DataFrame) -> DataFrame:
    """Feature-table profile: exact rows and date range; distinct dates, products and countries
    from sketches with a standard error of 1%.

    There is one group, so three sketches of fixed size replace the copies of all rows that
    several exact distinct counts would need.
    """
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sale_date").alias("date_range_start"),
        F.max("sale_date").alias("date_range_end"),
        F.approx_count_distinct("sale_date", 0.01).alias("distinct_dates"),
        F.approx_count_distinct("stock_code", 0.01).alias("products"),
        F.approx_count_distinct("country", 0.01).alias("countries"),
    )


def approx_split_cutoff(features: DataFrame, fraction: float = 0.8, accuracy: int = 10000) -> DataFrame:
    """Approximate time-split cutoff: the distinct sale date near the `fraction` point.

    The distinct dates are reduced with a partial aggregate, then one
    Greenwald-Khanna quantile sketch picks the date; its rank error is at most
    n / `accuracy`.
    """
    days = features.select(F.unix_date("sale_date").alias("d")).distinct()
    return days.agg(F.date_from_unix_date(F.percentile_approx("d", fraction, accuracy)).alias("cutoff_date"))


def approx_hot_products(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all stock-item lines, with their line counts.

    Counting per product is a hash aggregate whose partial step leaves one row
    per product and task before the shuffle, so the count is exact at the cost
    of an approximate one; the total comes in as a scalar subquery.
    """
    items = stock_items(staging)
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= total * F.lit(share))
