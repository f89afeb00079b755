"""What past demand says about stock: empty shelves, and how reorder points would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.model import split_cutoff
from tillroll.operators.planning import reorder_points


def _daily_units(fact: DataFrame) -> DataFrame:
    """Units per product and day over all countries."""
    return fact.groupBy("stock_code", "sale_date").agg(F.sum(F.col("total_quantity").cast("long")).alias("units"))


def suspected_stockouts(fact: DataFrame, max_chance: float = 0.0005) -> DataFrame:
    """Gaps between a product's sale days that are too long to be chance.

    Only trading days count, which are dates on which any product sold.  They are numbered, so a gap's length
    is a difference of numbers and no row is built for an idle day.  The chance of a gap is that of so many
    days without a sale if the product's sale days were spread evenly from its first to its last.

    `fact` is read for the trading days and for the sales, so pass a stored table.
    """
    sales = _daily_units(fact).where("units > 0")
    calendar = Window.orderBy("sale_date")
    # One row per calendar date, however many sales there are.
    days = sales.select("sale_date").distinct().select(
        "sale_date",
        F.row_number().over(calendar).alias("no"),
        F.lag("sale_date").over(calendar).alias("day_before"),
        F.lead("sale_date").over(calendar).alias("day_after"),
    )
    product = Window.partitionBy("stock_code")
    previous = product.orderBy("sale_date")
    gap, span, length = F.col("no") - F.col("last_no") - 1, F.col("span"), F.col("trading_days")
    return (
        sales.join(F.broadcast(days), "sale_date")
        .select(
            "stock_code",
            F.lag("day_after").over(previous).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            "no",
            F.lag("no").over(previous).alias("last_no"),
            (F.max("no").over(product) - F.min("no").over(product) + 1).alias("span"),
            F.count("*").over(product).alias("sale_days"),
            F.sum("units").over(product).alias("all_units"),
        )
        .withColumn("trading_days", gap.cast("long"))
        .where("trading_days > 0")
        .select(
            "stock_code",
            "gap_start",
            "gap_end",
            "trading_days",
            F.pow(1 - F.col("sale_days") / span, length).alias("chance"),
            (length * F.col("all_units") / (span - length)).alias("missed_units"),
        )
        .where(F.col("chance") < max_chance)
    )


def _replayed(n_days: int, lead_days: int) -> Column:
    """The stock's course over the days, from `sales` (day, units), `reorder_point` and `order_quantity`.

    All orders are of one size, so those under way are the bits of a number: bit i stands for an order
    placed i + 1 days ago.
    """
    quantity, zero = F.col("order_quantity"), F.lit(0).cast("long")

    def one_day(state: Column, day: Column) -> Column:
        sale = F.get("sales", state["next"])
        sold_today = F.coalesce(sale["day"] == day, F.lit(False))
        wanted = F.when(sold_today, sale["units"]).otherwise(zero)
        in_stock = state["stock"] + F.shiftright(state["coming"], lead_days - 1) * quantity
        coming = state["coming"].bitwiseAND(F.lit(2 ** (lead_days - 1) - 1).cast("long"))
        left, lost = F.greatest(in_stock - wanted, zero), F.greatest(wanted - in_stock, zero)
        ordered = (left + F.bit_count(coming) * quantity <= F.col("reorder_point")).cast("long")
        return F.struct(
            (state["next"] + sold_today.cast("int")).alias("next"),
            left.alias("stock"),
            (coming * 2 + ordered).alias("coming"),
            (state["lost"] + lost).alias("lost"),
            (state["short"] + (lost > 0).cast("long")).alias("short"),
            (state["orders"] + ordered).alias("orders"),
            (state["stocks"] + left).alias("stocks"),
        )

    start = F.struct(
        F.lit(0).alias("next"),
        (F.col("reorder_point") + quantity).alias("stock"),
        *[zero.alias(name) for name in ("coming", "lost", "short", "orders", "stocks")],
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(n_days - 1)), start, one_day)


def replay_reorder_points(fact: DataFrame, lead_days: int = 7, cover_days: int = 28) -> DataFrame:
    """How each product's stock would have done since the cutoff under the reorder point known by then.

    Every day, the order placed `lead_days` earlier arrives, demand is served from stock or lost, and an order
    for `cover_days` of mean demand is placed if stock and orders under way are at or below the reorder
    point.  The cutoff is that of the baseline model's time split.

    A product's days of demand become one list, no longer than the calendar, which is walked once.  `fact` is
    read several times, so pass a stored table.  A fact with fewer than two dates has no rows before a cutoff
    and gives an empty result.
    """
    cutoff = split_cutoff(fact)
    n_days = (fact.agg(F.max("sale_date")).first()[0] - cutoff).days + 1 if cutoff else 1
    start = F.lit(cutoff).cast("date")
    early = F.col("sale_date") < start
    rules = reorder_points(fact.where(early), lead_days)
    later_sale = F.struct(F.datediff("sale_date", start).alias("day"), "units")
    history = (
        _daily_units(fact)
        .groupBy("stock_code")
        .agg(
            F.coalesce(F.sum(F.when(early, F.col("units"))), F.lit(0)).alias("sold"),
            F.sort_array(F.collect_list(F.when(~early & (F.col("units") > 0), later_sale))).alias("sales"),
        )
    )
    # Whole numbers, so that a mean without a remainder isn't rounded up.
    quantity = F.expr(f"({cover_days} * sold + days - 1) div days")
    course = F.col("course")
    return (
        rules.join(history, "stock_code")
        .withColumn("reorder_point", F.ceil("reorder_point").cast("long"))
        .withColumn("order_quantity", F.greatest(F.lit(1).cast("long"), quantity))
        .withColumn("course", _replayed(n_days, lead_days))
        .select(
            "stock_code",
            "reorder_point",
            "order_quantity",
            F.aggregate("sales", F.lit(0).cast("long"), lambda total, sale: total + sale["units"]).alias("demand_units"),
            course["lost"].alias("lost_units"),
            course["short"].alias("short_days"),
            course["orders"].alias("orders"),
            (course["stocks"] / n_days).alias("mean_stock"),
        )
    )
