"""Staging → marts: the daily product sales fact and the product dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import checked_decimal, checked_int, line_amount
from tillroll.functions.text import sale_date
from tillroll.operators.staging import stock_items
from tillroll.schemas import DIM_COLUMNS, FACT_COLUMNS


def invoice_level(lines: DataFrame, period: Column | None = None, period_name: str = "sale_date") -> DataFrame:
    """Stock-item lines reduced to one row per (product, period, country, invoice, return flag).

    Sale lines keep signed sums; return lines sum absolute quantities and
    amounts line by line.  This first level makes the distinct invoice counts
    plain counts at the next level, so the fact needs no `Expand` and each of
    its two aggregates has a map-side partial step that absorbs hot keys.
    """
    p = sale_date("invoice_date") if period is None else period
    amount = line_amount("quantity", "price")
    ret = F.col("is_return")
    return (
        lines.select(
            "stock_code",
            p.alias(period_name),
            "country",
            "invoice",
            "is_return",
            F.when(ret, F.abs(F.col("quantity"))).otherwise(F.col("quantity")).alias("qty"),
            F.when(ret, F.abs(amount)).otherwise(amount).alias("amount"),
        )
        .groupBy("stock_code", period_name, "country", "invoice", "is_return")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    )


def sales_and_returns(per_invoice: DataFrame, keys: list[str]) -> DataFrame:
    """Second level: sales, returns and distinct invoice counts per key (unrounded)."""
    sale = ~F.col("is_return")
    ret = F.col("is_return")
    zero_amount = F.lit(0).cast("decimal(38,4)")
    return per_invoice.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(sale, F.col("qty"))), F.lit(0).cast("long")).alias("total_quantity"),
        F.coalesce(F.sum(F.when(sale, F.col("amount"))), zero_amount).alias("total_revenue"),
        F.count_if(sale).alias("transaction_count"),
        F.coalesce(F.sum(F.when(ret, F.col("qty"))), F.lit(0).cast("long")).alias("return_quantity"),
        F.coalesce(F.sum(F.when(ret, F.col("amount"))), zero_amount).alias("return_revenue"),
        F.count_if(ret).alias("return_count"),
    )


def daily_fact(staging: DataFrame) -> DataFrame:
    """Daily sales and returns per (stock_code, sale_date, country) over stock-item lines.

    Returns go by the invoice prefix, not the sign: a negative quantity on an
    ordinary invoice lowers sales.  A day with only returns is still a row.
    Revenue is summed exactly and rounded once, half away from zero.
    """
    per_invoice = invoice_level(stock_items(staging))
    agg = sales_and_returns(per_invoice, ["stock_code", "sale_date", "country"])
    return agg.select(
        "stock_code",
        "sale_date",
        "country",
        checked_int("total_quantity", "total_quantity").alias("total_quantity"),
        checked_decimal("total_revenue", 12, 2, "total_revenue").alias("total_revenue"),
        checked_int("transaction_count", "transaction_count").alias("transaction_count"),
        checked_int("return_quantity", "return_quantity").alias("return_quantity"),
        checked_decimal("return_revenue", 12, 2, "return_revenue").alias("return_revenue"),
        checked_int("return_count", "return_count").alias("return_count"),
    ).select(*FACT_COLUMNS)


def latest_descriptions(items: DataFrame) -> DataFrame:
    """Per product, the description on its latest invoice; ties go to the greatest text.

    Lines are first reduced to (product, description) pairs with the pair's
    latest invoice time.  That is a hash aggregate, combined map-side, and a
    product has few distinct texts, so the struct `max` that picks the winner
    (a sort-based aggregate, since its buffer is not fixed-width) only ever
    sorts the small pair table, never the lines.
    """
    pairs = items.groupBy("stock_code", "description").agg(F.max("invoice_date").alias("ts"))
    # The NULL test sits inside the aggregate rather than in a filter: a filter
    # would be pushed below staging's repeat removal and split its shuffle in two.
    latest = F.when(F.col("description").isNotNull(), F.struct(F.col("ts"), F.col("description")))
    return pairs.groupBy("stock_code").agg(F.max(latest).getField("description").alias("description"))


def product_dim(staging: DataFrame) -> DataFrame:
    """One row per stock-item product: latest description, first and last day, country reach.

    Dates and reach come from a two-level hash aggregate (per product and
    country, then per product), so the hot product is combined map-side.  The
    description comes from `latest_descriptions`; both sides are keyed by
    product and hold one row per product.
    """
    items = stock_items(staging)
    per_country = items.groupBy("stock_code", "country").agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )
    per_product = per_country.groupBy("stock_code").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("country").alias("distinct_countries"),
    )
    return per_product.join(latest_descriptions(items), "stock_code", "left").select(
        "stock_code",
        "description",
        F.to_date("first_ts").alias("first_seen"),
        F.to_date("last_ts").alias("last_seen"),
        checked_int("distinct_countries", "distinct_countries").alias("distinct_countries"),
    ).select(*DIM_COLUMNS)
