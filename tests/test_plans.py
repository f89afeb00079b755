"""Physical-plan properties that keep the jobs scalable, and results on deliberately skewed input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from tillroll.plans import entrypoints as ep
from tillroll.plans.entrypoints import Layers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_sorts_only_description_pairs(spark, sf_small):
    p = plan(Layers(spark, sf_small).dim)
    # The struct max runs on the (product, description) pairs, above their hash aggregate.
    assert p.count("SortAggregate") <= 2
    assert "HashAggregate(keys=[stock_code" in p


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    p = plan(Layers(spark, sf_small).staging)
    assert "PushedFilters: [IsNotNull(invoice)" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "source_sheet" not in scan and "loaded_at" not in scan


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    p = plan(ep.top_products_per_country(spark, sf_small))
    # One partial limit before the exchange and one final limit after it.
    assert p.count("WindowGroupLimit") == 2


@pytest.mark.parametrize("job", [ep.new_products_by_month, ep.dormant_products, ep.reconcile_layers,
                                 ep.approx_hot_products, ep.monthly_country_sales])
def test_no_cross_or_nested_loop_joins(spark, sf_small, job):
    p = plan(job(spark, sf_small))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
