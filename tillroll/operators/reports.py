"""Reporting operators over the staging, fact and dimension layers.

Each report is one or two aggregates whose map-side partial step absorbs hot
keys (the home country, the best-selling product) before any shuffle.  Global
values such as the latest date enter as scalar subqueries, never as a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import checked_decimal, div_round_half_away, from_units, line_amount, cents
from tillroll.functions.text import sale_date
from tillroll.operators.marts import invoice_level, sales_and_returns
from tillroll.operators.staging import stock_items


def _sum_long(c: str):
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0).cast("long"))


def _sum_money(c: str, precision: int = 22):
    return checked_decimal(F.coalesce(F.sum(c), F.lit(0).cast("decimal(12,2)")), precision, 2, c)


def dataset_profile(features: DataFrame) -> DataFrame:
    """One row: rows, date range and exact distinct dates, products and countries."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sale_date").alias("date_range_start"),
        F.max("sale_date").alias("date_range_end"),
        F.count_distinct("sale_date").alias("distinct_dates"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
    )


def service_line_summary(staging: DataFrame) -> DataFrame:
    """Service lines (postage, fees, adjustments) per trimmed, upper-cased code."""
    service = staging.where(~F.col("is_stock_item")).select(
        F.trim(F.upper("stock_code")).alias("service_code"),
        "invoice",
        "quantity",
        line_amount("quantity", "price").alias("amount"),
        "is_return",
    )
    return service.groupBy("service_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("quantity"),
        checked_decimal(F.sum("amount"), 22, 2, "amount").alias("amount"),
        F.count_if("is_return").alias("return_lines"),
    )


def returns_rate_by_product(fact: DataFrame) -> DataFrame:
    """Units and money sold and returned per product over all history, and the share returned."""
    agg = fact.groupBy("stock_code").agg(
        _sum_long("total_quantity").alias("sold_quantity"),
        _sum_long("return_quantity").alias("returned_quantity"),
        _sum_money("total_revenue").alias("sold_revenue"),
        _sum_money("return_revenue").alias("returned_revenue"),
    )
    rate = F.when(
        F.col("sold_quantity") > 0,
        F.col("returned_quantity").cast("double") / F.col("sold_quantity").cast("double"),
    )
    return agg.withColumn("return_rate", rate)


def weekly_product_sales(staging: DataFrame) -> DataFrame:
    """Sales and returns per product, week (starting Monday) and country.

    Distinct invoices are counted over the whole week, so the weekly counts are
    built from the lines, not from the daily fact.
    """
    week = F.to_date(F.date_trunc("week", F.col("invoice_date")))
    per_invoice = invoice_level(stock_items(staging), period=week, period_name="week_start")
    agg = sales_and_returns(per_invoice, ["stock_code", "week_start", "country"])
    return agg.select(
        "stock_code",
        "week_start",
        "country",
        "total_quantity",
        checked_decimal("total_revenue", 22, 2, "total_revenue").alias("total_revenue"),
        "transaction_count",
        "return_quantity",
        checked_decimal("return_revenue", 22, 2, "return_revenue").alias("return_revenue"),
        "return_count",
    )


def monthly_country_sales(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Monthly sales, returns, products sold and sale invoices per country."""
    month = F.trunc("sale_date", "month")
    sales = (
        fact.withColumn("month_start", month)
        .groupBy("country", "month_start")
        .agg(
            _sum_long("total_quantity").alias("total_quantity"),
            _sum_money("total_revenue").alias("total_revenue"),
            _sum_long("return_quantity").alias("return_quantity"),
            _sum_money("return_revenue").alias("return_revenue"),
            F.count_distinct(F.when(F.col("total_quantity") > 0, F.col("stock_code"))).alias("products_sold"),
        )
    )
    invoices = (
        stock_items(staging)
        .where(~F.col("is_return"))
        .select("country", F.trunc(sale_date("invoice_date"), "month").alias("month_start"), "invoice")
        .groupBy("country", "month_start")
        .agg(F.count_distinct("invoice").alias("invoices"))
    )
    out = sales.join(invoices, ["country", "month_start"], "left")
    return out.withColumn("invoices", F.coalesce("invoices", F.lit(0).cast("long")))


def top_products_per_country(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest sales revenue in each country.

    Ties go to the smaller stock code.  The `rank <= k` filter lets Spark cut
    each country to k rows per map task before the shuffle, so the home
    country's many products never pile up in one task.
    """
    per_product = fact.groupBy("country", "stock_code").agg(
        _sum_money("total_revenue").alias("total_revenue"),
        _sum_long("total_quantity").alias("total_quantity"),
    )
    w = Window.partitionBy("country").orderBy(F.col("total_revenue").desc(), F.col("stock_code").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "stock_code", "total_revenue", "total_quantity"
    )


def rolling_7d_calendar(fact: DataFrame) -> DataFrame:
    """Seven-calendar-day means per series, idle days counting as zero.

    The frame is a RANGE over the day number: the day itself and the six
    before it.  Sums are divided by 7 whatever the number of trading days.
    """
    w = (
        Window.partitionBy("stock_code", "country")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    qty_sum = F.sum(F.col("total_quantity").cast("long")).over(w)
    rev_sum = F.sum(cents("total_revenue")).over(w)
    seven = F.lit(7)
    return fact.select(
        "stock_code",
        "sale_date",
        "country",
        from_units(div_round_half_away(qty_sum * 100, seven), 2, 12).alias("rolling_7d_quantity_cal"),
        from_units(div_round_half_away(rev_sum, seven), 2, 12).alias("rolling_7d_revenue_cal"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def country_daily_totals(fact: DataFrame) -> DataFrame:
    """Daily totals per country across all products."""
    return fact.groupBy("country", "sale_date").agg(
        _sum_long("total_quantity").alias("total_quantity"),
        _sum_money("total_revenue").alias("total_revenue"),
        _sum_long("return_quantity").alias("return_quantity"),
        _sum_money("return_revenue").alias("return_revenue"),
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("total_quantity") > 0).alias("products_sold"),
    )


def series_profile(fact: DataFrame) -> DataFrame:
    """Per (product, country) series: trading days, span and the longest gap between days.

    The gap comes from `lag` over the series window; the aggregate that follows
    reuses the window's partitioning, so there is one shuffle.
    """
    w = Window.partitionBy("stock_code", "country").orderBy("sale_date")
    gaps = fact.withColumn("gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    return gaps.groupBy("stock_code", "country").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("total_quantity") > 0).alias("sale_days"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def invoice_totals(staging: DataFrame) -> DataFrame:
    """One row per staged invoice: lines, products, quantity, exact amount, customers, countries.

    Distinct values are collected, not counted with `count_distinct`, which would copy every line for
    each counted column and shuffle the copies.  An invoice holds few of them.
    """

    def distinct(c) -> Column:
        return F.size(F.collect_set(c)).cast("long")

    return staging.groupBy("invoice", "is_return").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_stock_item").alias("stock_lines"),
        distinct(F.when(F.col("is_stock_item"), F.col("stock_code"))).alias("products"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("quantity"),
        F.sum(line_amount("quantity", "price")).cast("decimal(38,4)").alias("amount"),
        F.min("invoice_date").alias("first_invoice_date"),
        distinct("customer_id").alias("customers"),
        distinct("country").alias("countries"),
    ).select(
        "invoice", "is_return", "lines", "stock_lines", "products", "quantity", "amount",
        "first_invoice_date", "customers", "countries",
    )


def product_description_variants(staging: DataFrame) -> DataFrame:
    """Every cleaned description a product carried, with line counts and first and last use."""
    return (
        stock_items(staging)
        .where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first_used"),
            F.max("invoice_date").alias("last_used"),
        )
    )


def new_products_by_month(dim: DataFrame) -> DataFrame:
    """Products by the month they first sold, and how many of them sold in the latest month."""
    latest_month = dim.select(F.trunc(F.max("last_seen"), "month")).scalar()
    return (
        dim.withColumn("month_start", F.trunc("first_seen", "month"))
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("new_products"),
            F.count_if(F.trunc("last_seen", "month") == latest_month).alias("still_active"),
        )
    )


def dormant_products(dim: DataFrame, n_days: int = 90) -> DataFrame:
    """Products idle for more than `n_days` before the latest activity in the dimension."""
    max_date = dim.select(F.max("last_seen")).scalar()
    idle = F.datediff(max_date, F.col("last_seen"))
    return dim.where(idle > n_days).select(
        "stock_code", "description", "first_seen", "last_seen", idle.cast("int").alias("days_idle")
    )


def late_line_report(raw: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per load (file and load time): rows, rows more than `lag_days` late and the largest delay."""
    days_late = F.datediff(F.to_date("loaded_at"), F.to_date("invoice_date"))
    return raw.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(days_late > lag_days).alias("late_rows"),
        F.max(days_late).cast("int").alias("max_days_late"),
        F.min("invoice_date").alias("oldest_invoice_date"),
    )


def source_row_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per source file and sheet, with first and last load time."""
    return raw.groupBy("source_file", "source_sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def product_price_history(staging: DataFrame) -> DataFrame:
    """Per product and day, the unit prices of its sale lines: lowest, highest, modal and distinct.

    Price changes often sit behind demand shifts.  Lines are first counted per
    (product, day, price) with a hash aggregate; the modal price (most lines,
    ties to the lower price) is then picked from that small table.
    """
    sales = stock_items(staging).where(~F.col("is_return"))
    per_price = sales.groupBy("stock_code", sale_date("invoice_date").alias("sale_date"), "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_price.groupBy("stock_code", "sale_date").agg(
        F.sum("n").alias("lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max_by("price", F.struct(F.col("n"), -F.col("price"))).alias("modal_price"),
        F.count(F.lit(1)).alias("distinct_prices"),
    )


def customer_return_summary(staging: DataFrame) -> DataFrame:
    """Per known customer: stock-item lines, invoices, units sold and returned, and the return rate.

    Invoices are counted in two levels (per customer, invoice and return flag,
    then per customer), so a very active customer is combined map-side and no
    `Expand` is planned for the two distinct counts.
    """
    lines = stock_items(staging).where(F.col("customer_id").isNotNull())
    ret = F.col("is_return")
    per_invoice = lines.groupBy("customer_id", "invoice", "is_return").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ret, F.abs(F.col("quantity"))).otherwise(F.col("quantity")).cast("long")).alias("qty"),
    )
    zero = F.lit(0).cast("long")
    out = per_invoice.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum(F.when(~ret, F.col("qty"))), zero).alias("sold_quantity"),
        F.coalesce(F.sum(F.when(ret, F.col("qty"))), zero).alias("returned_quantity"),
        F.count_if(ret).alias("return_invoices"),
    )
    rate = F.when(F.col("sold_quantity") > 0, F.col("returned_quantity").cast("double") / F.col("sold_quantity"))
    return out.withColumn("return_rate", rate)
