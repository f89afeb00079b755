"""Stock planning from the daily fact: next week's forecast, reorder points and ABC classes.

Days without a row count as days without demand.  None of the operators builds a row for each of them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.quality import ContractFailure
from tillroll.schemas import SERIES

#: Weeks from a forecast's own week back to the week a year before the forecast week.
YEAR = 51
WEEKLY = ["units_7d", "units_28d", "units_last_year"]


def reorder_points(fact: DataFrame, lead_days: int = 7, z: float = 1.65) -> DataFrame:
    """Mean and deviation of each product's daily demand, and the stock level at which to reorder it.

    A product's days run from its first row to the fact's last day.  Idle days add nothing to the sum and
    the sum of squares, so their number is enough.  Both sums are exact.
    """
    last = fact.select(F.max("sale_date")).scalar()
    daily = fact.groupBy("stock_code", "sale_date").agg(F.sum(F.col("total_quantity").cast("decimal(19,0)")).alias("units"))
    units = F.col("units").cast("decimal(14,0)")
    total, squares, days = F.col("total").cast("double"), F.col("squares"), F.col("days")
    # days * squares - total²: a whole number, so nothing is lost where the mean is large.
    spread = (days.cast("decimal(9,0)") * squares - F.col("total") * F.col("total")).cast("double")
    mean, deviation = F.col("mean_daily"), F.col("sd_daily")
    return (
        daily.groupBy("stock_code")
        .agg(
            F.min("sale_date").alias("first"),
            F.sum(units).cast("decimal(18,0)").alias("total"),
            F.sum(units * units).cast("decimal(28,0)").alias("squares"),
        )
        .withColumn("days", (F.datediff(last, "first") + 1).cast("long"))
        .select(
            "stock_code",
            "days",
            (total / days).alias("mean_daily"),
            F.when(days > 1, F.sqrt(spread / (days.cast("double") * (days - 1)))).otherwise(0.0).alias("sd_daily"),
        )
        .withColumn("reorder_point", F.greatest(F.lit(0.0), mean * lead_days + z * deviation * F.sqrt(F.lit(lead_days))))
    )


def inventory_classes(fact: DataFrame, a_below: float = 0.8, b_below: float = 0.95) -> DataFrame:
    """Products ranked by revenue, with class A, B or C by the share of revenue that ranks before them.

    The ranking has one row per product, whatever the number of sales.
    """
    revenue = fact.groupBy("stock_code").agg(F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"))
    counted = F.greatest(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    ranking = Window.orderBy(F.desc("revenue"), "stock_code")
    before = F.coalesce(F.sum(counted).over(ranking.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("double")
    total = F.sum(counted).over(Window.partitionBy()).cast("double")
    share = F.col("share_before")
    return revenue.select(
        "stock_code",
        "revenue",
        F.row_number().over(ranking).cast("long").alias("revenue_rank"),
        F.when(total > 0, before / total).otherwise(0.0).alias("share_before"),
    ).withColumn("class", F.when(share < a_below, "A").when(share < b_below, "B").otherwise("C"))


def _weekly(fact: DataFrame, last: dt.date) -> DataFrame:
    """Units per series and week, counted back from the last day (week 0 ends with it)."""
    week = F.floor(F.datediff(F.lit(last), "sale_date") / 7).cast("int")
    return fact.groupBy(*SERIES, week.alias("week")).agg(F.sum(F.col("total_quantity").cast("long")).alias("units"))


def _examples(weekly: DataFrame, with_target: bool) -> DataFrame:
    """The predictors (and target) of each series at the end of each week that any of them reaches.

    A week's units are part of at most seven examples: each week is sent to those and added up there.
    """
    parts = [("units_7d", 0), ("units_28d", 0), ("units_28d", -1), ("units_28d", -2), ("units_28d", -3)]
    parts += [("units_last_year", -YEAR)] + ([("target", 1)] if with_target else [])
    places = F.array(*[F.struct(F.lit(name).alias("name"), (F.col("week") + shift).alias("at")) for name, shift in parts])
    spread = weekly.select(*SERIES, "units", F.inline(places)).where(F.col("at") >= 0)
    names = WEEKLY + (["target"] if with_target else [])
    sums = [F.coalesce(F.sum(F.when(F.col("name") == n, F.col("units"))), F.lit(0)).alias(n) for n in names]
    return spread.groupBy(*SERIES, F.col("at").alias("week")).agg(*sums)


def fit_weekly(weekly: DataFrame, first_weeks: DataFrame, n_weeks: int) -> list[float]:
    """Intercept and weights of next week's units on the three predictors, over all series and weeks.

    An example whose numbers are all 0 only adds to the number of examples.  So idle weeks are counted
    from each series' first week and never built.  All sums are whole numbers.
    """
    examples = _examples(weekly, with_target=True).join(first_weeks, SERIES)
    used = examples.where((F.col("week") >= 1) & (F.col("week") <= F.least("first_week", F.lit(n_weeks))))
    names = [*WEEKLY, "target"]
    exact = {n: F.col(n).cast("decimal(18,0)") for n in names}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = used.agg(*[F.sum(exact[n]) for n in names], *[F.sum(exact[a] * exact[b]) for a, b in pairs]).first()
    n = first_weeks.agg(F.sum(F.greatest(F.lit(0), F.least("first_week", F.lit(n_weeks))).cast("long"))).first()[0]
    if not n:
        raise ContractFailure("no series has a year of history to learn a forecast from")
    n, total = int(n), [int(s or 0) for s in sums[: len(names)]]
    products = {pair: int(s or 0) for pair, s in zip(pairs, sums[len(names) :], strict=True)}
    # n² times the covariances, exact before they become doubles.
    spread = np.zeros((len(names), len(names)))
    for (a, b), product in products.items():
        i, j = names.index(a), names.index(b)
        spread[i, j] = spread[j, i] = float(n * product - total[i] * total[j])
    scale = np.sqrt(np.where(spread.diagonal() > 0, spread.diagonal(), 1.0))
    scaled = spread / scale[:, None] / scale
    slopes = np.linalg.lstsq(scaled[:-1, :-1], scaled[:-1, -1], rcond=1e-12)[0] * scale[-1] / scale[:-1]
    means = np.array(total, float) / n
    return [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]


def forecast_next_week(fact: DataFrame) -> DataFrame:
    """The units of every series in the seven days after the fact's last day.

    The predictors are the units of the last 7 and 28 days and of the same week a year ago.  One
    least-squares fit learns from every series at the end of every earlier week that has a year before it.
    Those weeks are counted back from the last day, so all of the predictors are sums of whole weeks.

    `fact` is read several times, so pass a stored table.
    """
    first, last = fact.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:
        raise ContractFailure("the fact is empty; nothing to forecast from")
    n_weeks = max(0, ((last - first).days - 7 * YEAR - 6) // 7)
    weekly = _weekly(fact, last)
    # The last week whose end is not before the series' first day.
    first_weeks = fact.groupBy(*SERIES).agg(
        F.floor(F.datediff(F.lit(last), F.min("sale_date")) / 7).cast("int").alias("first_week")
    )
    intercept, *slopes = fit_weekly(weekly, first_weeks, n_weeks)
    current = _examples(weekly, with_target=False).where("week = 0").drop("week")
    known = first_weeks.select(*SERIES).join(current, SERIES, "left").fillna(0, WEEKLY)
    fitted = sum((F.lit(w) * F.col(c) for w, c in zip(slopes, WEEKLY, strict=True)), F.lit(intercept))
    start = F.lit(last + dt.timedelta(days=1)).alias("forecast_start")
    return known.select(*SERIES, start, *WEEKLY, fitted.alias("forecast_units"))
