"""Layer builds: the quality gate, guards against empty inputs, and idempotent reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import raw_df, raw_line
from tillroll.operators.quality import ContractFailure
from tillroll.plans.build import build_all, build_daily_fact, build_staging, gated_build, run_gated_build, write_dimension
from tillroll.plans.scratch import new_warehouse
from tillroll.plans.store import LayerStore
from tillroll.schemas import DIM_TABLE, FEATURES_TABLE, STAGING_TABLE


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_gate_keeps_old_features_on_failure_and_rebuilds_on_success(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-gate"))
    good = raw_df(spark, [raw_line(invoice="1"), raw_line(invoice="2", stock_code="X9")])
    build_all(store, good)
    before = store.parts(FEATURES_TABLE)
    # Made-up adjustment line with a negative price, which fails positive_price.
    bad = raw_df(spark, [raw_line(invoice="3", price="-1.0000")])
    result = gated_build(store, bad)
    assert not result.passed and store.parts(FEATURES_TABLE) == before
    failed = {r["check_name"] for r in result.results.collect() if not r["passed"]}
    assert failed == {"positive_price", "non_negative_revenue"}
    with pytest.raises(ContractFailure):
        run_gated_build(store, bad)
    assert store.parts(FEATURES_TABLE) == before
    assert gated_build(store, good).passed and store.parts(FEATURES_TABLE) != before


def test_empty_staging_is_refused(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-empty"))
    build_staging(store, raw_df(spark, [raw_line(invoice=None)]))
    assert store.read(STAGING_TABLE).count() == 0
    with pytest.raises(ContractFailure):
        build_daily_fact(store)


def test_rerun_gives_same_counts(spark, sf_small):
    from tillroll.sources.tables import read_invoice_lines

    store = LayerStore(spark, new_warehouse(spark, "test-rerun"))
    raw = read_invoice_lines(spark, sf_small)
    first = counts(build_all(store, raw))
    assert counts(build_all(store, raw)) == first
    assert first["staging.dropped"] == first["raw.online_retail"] - first["staging.stg_online_retail"]


def test_repeated_product_keeps_the_old_dimension(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-key"))
    build_all(store, raw_df(spark, [raw_line()]))
    old = store.read(DIM_TABLE)
    with pytest.raises(ContractFailure, match="85123A"):
        write_dimension(store, old.union(old))
    assert store.read(DIM_TABLE).count() == 1
