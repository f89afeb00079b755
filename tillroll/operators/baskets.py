"""What customers buy together, and which sale a returned product goes back to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.staging import stock_items

#: Products of an invoice that are paired with the rest of it in one row of work.
BLOCK = 64


def invoice_products(staging: DataFrame) -> DataFrame:
    """Distinct (invoice, stock_code) of ordinary sale lines, whatever their quantity."""
    return stock_items(staging).where(~F.col("is_return")).select("invoice", "stock_code").distinct()


def invoices_per_product(held: DataFrame) -> DataFrame:
    """(stock_code, n) over distinct (invoice, stock_code)."""
    return held.groupBy("stock_code").agg(F.count("*").alias("n"))


def products_bought_together(held: DataFrame, sizes: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Pairs of products that at least `min_invoices` invoices hold both of, with their lift.

    `held` has the distinct (invoice, stock_code) and `sizes` is `invoices_per_product` of it.  Both are
    read several times, so pass stored tables.  The size of a stored table is known, so few products go to
    the invoices and a common one doesn't gather its rows in one task.

    A product on fewer invoices can't be in such a pair and is left out first.  Each invoice's products
    are listed in code order and cut into blocks.  A block goes to any task with all that follows it, so
    an invoice with thousands of products is spread out.  Pairs are counted in the task that forms them
    before they move, so a common product sends one row per partner and task.
    """
    sizes = sizes.where(F.col("n") >= min_invoices)
    n_invoices = held.select(F.count_distinct("invoice")).scalar()
    baskets = (
        held.join(sizes, "stock_code", "left_semi")
        .groupBy("invoice")
        .agg(F.array_sort(F.collect_list("stock_code")).alias("products"))
        .where(F.size("products") > 1)
    )
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(BLOCK))
    blocks = (
        baskets.select("invoice", "products", F.explode(starts).alias("start"))
        .select("invoice", "start", F.expr("slice(products, start, size(products))").alias("rest"))
        .repartition("invoice", "start")
    )
    pairs = (
        blocks.select("rest", F.explode(F.slice("rest", 1, BLOCK)).alias("product_a"))
        .select("product_a", F.explode("rest").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("invoices_both"))
        .where(F.col("invoices_both") >= min_invoices)
    )
    both, a, b = F.col("invoices_both"), F.col("invoices_a"), F.col("invoices_b")
    return (
        pairs.join(sizes.select(F.col("stock_code").alias("product_a"), F.col("n").alias("invoices_a")), "product_a")
        .join(sizes.select(F.col("stock_code").alias("product_b"), F.col("n").alias("invoices_b")), "product_b")
        .select(
            "product_a", "product_b", "invoices_both", "invoices_a", "invoices_b",
            (both.cast("double") * n_invoices / (a.cast("double") * b)).alias("lift"),
        )
    )


def returns_by_original_sale(staging: DataFrame) -> DataFrame:
    """Return lines and units per product and day of the original sale; NULL where there is none.

    The original sale is the same customer's latest purchase of the product at or before the return.
    Lines are first summed per customer, product and minute.  Then one window carries the last sale
    forward to the returns, so sales and returns are never joined, and a hot product is spread over its
    customers.  Lines without a customer can't be traced and stay out of the window.
    """
    items = stock_items(staging)
    bought = ~F.col("is_return") & (F.col("quantity") > 0)
    moments = items.where(F.col("is_return") | bought).groupBy("customer_id", "stock_code", "invoice_date").agg(
        F.bool_or(bought).alias("sold"),
        F.count_if("is_return").alias("lines"),
        F.sum(F.when(F.col("is_return"), F.abs(F.col("quantity").cast("long"))).otherwise(0)).alias("units"),
    )
    day = F.to_date("invoice_date")
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    traced = moments.where("customer_id IS NOT NULL").withColumn(
        "sold_on", F.last(F.when(F.col("sold"), day), ignorenulls=True).over(so_far)
    )
    unknown = moments.where("customer_id IS NULL").withColumn("sold_on", F.lit(None).cast("date"))
    days = F.datediff(day, "sold_on") * F.col("lines")
    return (
        traced.unionByName(unknown)
        .where(F.col("lines") > 0)
        .withColumn("days", days)
        .groupBy("stock_code", "sold_on")
        .agg(
            F.sum("lines").alias("return_lines"),
            F.sum("units").alias("returned_quantity"),
            (F.sum("days") / F.sum("lines")).alias("avg_days"),
        )
    )
