"""How published daily figures changed through lines that were loaded later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import wall_clock
from tillroll.functions.money import checked_decimal, checked_int, line_amount
from tillroll.functions.text import clean_country, is_return, is_stock_item, sale_date
from tillroll.operators.staging import drop_incomplete
from tillroll.schemas import GRAIN, LINE_COLUMNS

FIGURES = ["total_quantity", "total_revenue", "transaction_count", "return_quantity", "return_revenue", "return_count"]


def _figures(state: str) -> list[Column]:
    """The fact's six figures from the per-invoice sums of one state."""
    seen, out = F.col(f"{state}_seen"), []
    for kind, ret in (("total", ~F.col("is_return")), ("return", F.col("is_return"))):
        quantity = F.coalesce(F.sum(F.when(ret, F.col(f"{state}_qty"))), F.lit(0))
        amount = F.coalesce(F.sum(F.when(ret, F.col(f"{state}_amount"))), F.lit(0).cast("decimal(38,4)"))
        count = "transaction_count" if kind == "total" else "return_count"
        out += [
            checked_int(quantity, f"{kind}_quantity").alias(f"{state}_{kind}_quantity"),
            checked_decimal(amount, 12, 2, f"{kind}_revenue").alias(f"{state}_{kind}_revenue"),
            checked_int(F.count_if(ret & seen), count).alias(f"{state}_{count}"),
        ]
    return out


def restatement_report(raw: DataFrame, published_at: dt.datetime) -> DataFrame:
    """Grains of the daily fact before `published_at` whose figures differ from those published then.

    Both states of the fact come from one pass.  Repeated lines collapse to one with its earliest load
    time, which tells whether the published fact had it.  Every later sum is taken twice, over all lines
    and over those.
    """
    lines = drop_incomplete(raw).groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    before = F.col("invoice_date") < wall_clock(dt.datetime.combine(published_at.date(), dt.time()))
    ret, amount = is_return("invoice"), line_amount("quantity", "price")
    items = lines.where(before & is_stock_item("stock_code")).select(
        "stock_code",
        sale_date("invoice_date").alias("sale_date"),
        clean_country("country").alias("country"),
        "invoice",
        ret.alias("is_return"),
        F.when(ret, F.abs("quantity")).otherwise(F.col("quantity")).cast("long").alias("qty"),
        F.when(ret, F.abs(amount)).otherwise(amount).alias("amount"),
        (F.col("loaded_at") <= wall_clock(published_at)).alias("published"),
    )
    per_invoice = items.groupBy(*GRAIN, "invoice", "is_return").agg(
        F.sum("qty").alias("current_qty"),
        F.sum("amount").alias("current_amount"),
        F.lit(True).alias("current_seen"),
        F.sum(F.when(F.col("published"), F.col("qty"))).alias("published_qty"),
        F.sum(F.when(F.col("published"), F.col("amount"))).alias("published_amount"),
        F.bool_or("published").alias("published_seen"),
    )
    states = per_invoice.groupBy(*GRAIN).agg(
        (~F.bool_or("published_seen")).alias("is_new"), *_figures("published"), *_figures("current")
    )
    changed = F.lit(False)
    for name in FIGURES:
        changed = changed | (F.col(f"published_{name}") != F.col(f"current_{name}"))
    pairs = [f"{state}_{name}" for name in FIGURES for state in ("published", "current")]
    return states.where(changed).select(*GRAIN, "is_new", *pairs)
