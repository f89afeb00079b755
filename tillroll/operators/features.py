"""Fact + dimension → daily forecasting features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, div_round_half_away, from_units
from tillroll.schemas import FEATURE_COLUMNS


def series_window(start: int, end: int):
    """Rows of one (stock_code, country) series ordered by day, from `start` to `end` rows away."""
    return Window.partitionBy("stock_code", "country").orderBy("sale_date").rowsBetween(start, end)


def rolling_means(df: DataFrame, start: int = -6, end: int = 0, empty_as_zero: bool = False) -> DataFrame:
    """Add rolling_7d_quantity and rolling_7d_revenue over a frame of series rows.

    The frame counts rows, not calendar days: idle days have no row and are
    skipped.  A short frame divides by the rows it holds.  Means are exact and
    rounded half away from zero to 2 places.  With `empty_as_zero`, a row whose
    frame is empty gets 0 instead of NULL.  Both means share one window, so
    Spark plans a single shuffle and sort.
    """
    w = series_window(start, end)
    n = F.count(F.lit(1)).over(w)
    qty_sum = F.sum(F.col("total_quantity").cast("long")).over(w)
    rev_sum = F.sum(cents("total_revenue")).over(w)
    qty = from_units(div_round_half_away(qty_sum * 100, n), 2, 12)
    rev = from_units(div_round_half_away(rev_sum, n), 2, 12)
    if empty_as_zero:
        zero = F.lit(0).cast("decimal(12,2)")
        qty = F.when(n == 0, zero).otherwise(qty)
        rev = F.when(n == 0, zero).otherwise(rev)
    return df.withColumns({"rolling_7d_quantity": qty, "rolling_7d_revenue": rev})


def avg_unit_price():
    """Rounded daily revenue ÷ units, half away from zero to 4 places; NULL when no units."""
    units = div_round_half_away(cents("total_revenue") * 100, F.col("total_quantity"))
    return from_units(units, 4, 12)


def enrich_with_product(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join of fact rows to their product; orphan facts drop out.

    No broadcast is forced: adaptive execution switches to a broadcast join when
    the dimension measures small at run time, and keeps a sort-merge join
    otherwise.
    """
    return fact.join(dim.select("stock_code", "first_seen", "distinct_countries"), "stock_code", "inner")


def product_daily_features(fact: DataFrame, dim: DataFrame, start: int = -6, end: int = 0,
                           empty_as_zero: bool = False) -> DataFrame:
    """The feature table: one row per fact row with price, rolling means and product age."""
    joined = enrich_with_product(fact, dim)
    out = rolling_means(joined, start, end, empty_as_zero).withColumns(
        {
            "avg_unit_price": avg_unit_price(),
            "days_since_first_seen": F.datediff("sale_date", "first_seen"),
        }
    )
    return out.select(*FEATURE_COLUMNS)
