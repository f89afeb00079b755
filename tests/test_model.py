"""Splits, the least-squares fit against NumPy, metrics and the evaluation record."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from tillroll.plans.entrypoints import Layers


def dates_frame(spark, n):
    base = dt.date(2025, 1, 1)
    rows = [("P", base + dt.timedelta(days=i), "UK") for i in range(n)]
    return spark.createDataFrame(rows, "stock_code string, sale_date date, country string")


def test_prior_window_means_match_pandas(spark, sf_small):
    from decimal import ROUND_HALF_UP, Decimal

    from tillroll.operators.features import product_daily_features

    layers = Layers(spark, sf_small)
    prior = product_daily_features(layers.fact, layers.dim, start=-7, end=-1, empty_as_zero=True)
    pdf = prior.select("stock_code", "country", "sale_date", "total_quantity", "total_revenue",
                       "rolling_7d_quantity", "rolling_7d_revenue").toPandas()
    pdf = pdf.sort_values(["stock_code", "country", "sale_date"])

    def expect(values):
        out = []
        for i in range(len(values)):
            window = values[max(0, i - 7):i]
            mean = sum(window, Decimal(0)) / len(window) if window else Decimal(0)
            out.append(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        return out

    for _, g in pdf.groupby(["stock_code", "country"], sort=False):
        q = [Decimal(int(v)) for v in g["total_quantity"]]
        rev = list(g["total_revenue"])
        assert list(g["rolling_7d_quantity"]) == expect(q)
        assert list(g["rolling_7d_revenue"]) == expect(rev)
