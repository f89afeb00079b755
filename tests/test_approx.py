"""Approximate jobs stay within their stated error bounds of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx
from tillroll.operators.reports import dataset_profile
from tillroll.plans.entrypoints import Layers


@pytest.fixture(scope="module")
def layers(spark, request):
    import os

    return Layers(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


def test_invoice_counts_within_five_percent_and_exact_at_zero(layers):
    got = approx.approx_daily_invoice_counts(layers.staging).alias("a").join(
        layers.fact.alias("f"), ["stock_code", "sale_date", "country"], "full"
    )
    rows = got.select("a.transaction_count", "f.transaction_count", "a.return_count", "f.return_count").collect()
    assert rows and all(r[0] is not None and r[1] is not None for r in rows)
    for est_t, ex_t, est_r, ex_r in rows:
        assert (est_t == 0) == (ex_t == 0) and within(est_t, ex_t)
        assert (est_r == 0) == (ex_r == 0) and within(est_r, ex_r)


def test_reach_and_profile(layers):
    reach = approx.approx_product_reach(layers.staging).join(layers.dim, "stock_code").collect()
    assert all(r["distinct_countries"] >= 1 and within(r[1], r["distinct_countries"]) for r in reach)
    exact = dataset_profile(layers.features).first()
    est = approx.approx_profile(layers.features).first()
    assert (est["rows"], est["date_range_start"], est["date_range_end"]) == (
        exact["rows"], exact["date_range_start"], exact["date_range_end"])
    for c in ("distinct_dates", "products", "countries"):
        assert within(est[c], exact[c])


def test_split_cutoff_within_one_percent(layers):
    dates = sorted(r[0] for r in layers.features.select("sale_date").distinct().collect())
    n = len(dates)
    target = max(1, int(0.8 * n))
    cutoff = approx.approx_split_cutoff(layers.features).first()[0]
    assert abs(dates.index(cutoff) - target) <= -(-n // 100)


def test_hot_products_cover_heavy_hitters(layers):
    items = layers.staging.where("is_stock_item")
    total = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("stock_code").count().collect()}
    got = {r["stock_code"]: r["lines"] for r in approx.approx_hot_products(layers.staging, 0.01).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total and abs(v - exact[k]) <= 0.01 * total for k, v in got.items())
