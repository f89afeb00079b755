"""Forecasting features known before each day, and a test of the demand model month by month."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.features import avg_unit_price, rolling_means, series_window
from tillroll.operators.quality import ContractFailure

POINT_IN_TIME_SCHEMA = [
    ("stock_code", T.StringType(), True),
    ("sale_date", T.DateType(), True),
    ("country", T.StringType(), True),
    ("total_quantity", T.IntegerType(), True),
    ("rolling_7d_quantity", T.DecimalType(12, 2), True),
    ("rolling_7d_revenue", T.DecimalType(12, 2), True),
    ("last_return_quantity", T.IntegerType(), True),
    ("last_transaction_count", T.IntegerType(), True),
    ("last_unit_price", T.DecimalType(12, 4), False),
    ("days_since_first_seen", T.IntegerType(), True),
    ("distinct_countries", T.IntegerType(), True),
]
PREDICTORS = [name for name, _, _ in POINT_IN_TIME_SCHEMA[4:]]


def point_in_time_features(fact: DataFrame) -> DataFrame:
    """One row per fact row: the day's units, and features from earlier days only.

    The rolling means, last returns, invoices and price come from the series' earlier rows, so all of
    them share one window.  A product's reach is the number of countries it first appeared in before the
    day.  Those first days are kept as one short list per product, which is looked up for each row.
    """
    first_days = (
        fact.groupBy("stock_code", "country")
        .agg(F.min("sale_date").alias("first_day"))
        .groupBy("stock_code")
        .agg(F.collect_list("first_day").alias("first_days"))
    )
    before = series_window(Window.unboundedPreceding, -1)
    previous = Window.partitionBy("stock_code", "country").orderBy("sale_date")
    price = F.when(F.col("total_quantity") > 0, avg_unit_price())
    rows = rolling_means(fact, -7, -1, empty_as_zero=True).withColumns(
        {
            "last_return_quantity": F.lag("return_quantity", 1, 0).over(previous),
            "last_transaction_count": F.lag("transaction_count", 1, 0).over(previous),
            "last_unit_price": F.last(price, ignorenulls=True).over(before),
        }
    )
    return rows.join(first_days, "stock_code").select(
        "stock_code", "sale_date", "country", "total_quantity",
        "rolling_7d_quantity", "rolling_7d_revenue", "last_return_quantity", "last_transaction_count", "last_unit_price",
        F.datediff("sale_date", F.array_min("first_days")).alias("days_since_first_seen"),
        F.size(F.filter("first_days", lambda day: day < F.col("sale_date"))).alias("distinct_countries"),
    )


def _predictors() -> list:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in PREDICTORS]


def solve_least_squares(gram: np.ndarray, width: int) -> np.ndarray:
    """Intercept and weights from the sums of products of (1, predictors..., target)."""
    return np.linalg.lstsq(gram[:width, :width], gram[:width, width], rcond=1e-12)[0]


def monthly_fits(features: DataFrame, least_days: int = 365) -> tuple[DataFrame, list[str]]:
    """(month_start, n_train, weights...) of each month, fitted on all rows before it.

    One pass sums the products of all pairs of predictors and target for each month.  The sums of the
    months before give each fit, so the data isn't read again for every month, and the driver gets one
    row per calendar month.  The predictors are scaled to their overall mean and deviation meanwhile.
    """
    spark, month = features.sparkSession, F.trunc("sale_date", "month").alias("month_start")
    columns = [*_predictors(), F.col("total_quantity").cast("double")]
    moments = [f(c) for c in columns for f in (F.avg, F.stddev_pop)]
    first, *moments = features.agg(F.min("sale_date"), *moments).first()
    if first is None:
        raise ContractFailure("feature table is empty; build features first")
    means, scales = np.array(moments[::2]), np.array([s or 1.0 for s in moments[1::2]])

    scaled = [F.lit(1.0)] + [(c - float(m)) / float(s) for c, m, s in zip(columns, means, scales, strict=True)]
    width = len(scaled)
    rows = features.select(month, *[c.alias(f"x{i}") for i, c in enumerate(scaled)])
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in pairs]
    by_month = rows.groupBy("month_start").agg(*sums).orderBy("month_start").collect()

    gram, fits = np.zeros((width, width)), []
    for start, *values in by_month:
        if (start - first).days >= least_days:
            weights = solve_least_squares(gram, width - 1)
            slopes = weights[1:] * scales[-1] / scales[:-1]
            intercept = means[-1] + weights[0] * scales[-1] - slopes @ means[:-1]
            fits.append((start, round(gram[0, 0]), float(intercept), *map(float, slopes)))
        for (i, j), value in zip(pairs, values, strict=True):
            gram[i, j] += value
            gram[j, i] = gram[i, j]
    names = ["intercept", *[f"w_{c}" for c in PREDICTORS]]
    return spark.createDataFrame(fits, "month_start date, n_train long, " + ", ".join(f"{n} double" for n in names)), names


def backtest_by_month(features: DataFrame, least_days: int = 365) -> DataFrame:
    """Errors of the least-squares fit and of the rolling mean on each month, trained on all days before.

    `features` are those of `point_in_time_features` and are read three times, so pass a stored table.
    A month is tested if it starts at least `least_days` after the first day.
    """
    fits, names = monthly_fits(features, least_days)
    terms = [F.col(n) * x for n, x in zip(names[1:], _predictors(), strict=True)]
    # One row per calendar month, so the fits go to the rows.
    tested = features.withColumn("month_start", F.trunc("sale_date", "month")).join(F.broadcast(fits), "month_start")
    actual = F.col("total_quantity").cast("double")
    scored = tested.select(
        "month_start", "n_train", actual.alias("actual"),
        (actual - sum(terms, F.col("intercept"))).alias("error"),
        (actual - F.col("rolling_7d_quantity").cast("double")).alias("naive_error"),
    )
    spread = F.var_pop("actual") * F.count("*")
    return scored.groupBy("month_start", "n_train").agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.when(F.min("actual") < F.max("actual"), 1 - F.sum(F.col("error") ** 2) / spread).alias("r2"),
        F.avg(F.abs("naive_error")).alias("naive_mae"),
    )
