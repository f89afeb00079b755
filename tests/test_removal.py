"""Retracted files, erased customers and the full refresh leave the layers equal to fresh builds."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import raw_df, raw_line
from tests.test_exports import csv
from tillroll.operators.features import product_daily_features
from tillroll.operators.marts import daily_fact, product_dim
from tillroll.operators.quality import ContractFailure
from tillroll.operators.staging import stage_lines
from tillroll.plans import entrypoints as ep
from tillroll.plans import refresh
from tillroll.plans.build import CONTRACT_RESULTS_TABLE, build_all
from tillroll.plans.ingest import LOAD_REPORT_TABLE
from tillroll.plans.removal import erase_customers, retract_source_file
from tillroll.plans.scratch import new_warehouse
from tillroll.plans.store import LayerStore
from tillroll.schemas import DIM_TABLE, FACT_TABLE, FEATURES_TABLE, RAW_TABLE, STAGING_TABLE
from tillroll.sources.tables import read_invoice_lines


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_layers_of(store, raw):
    staging = stage_lines(raw)
    fact, dim = daily_fact(staging), product_dim(staging)
    assert same(store.read(STAGING_TABLE).drop("staged_at"), staging.drop("staged_at"))
    assert same(store.read(FACT_TABLE), fact)
    assert same(store.read(DIM_TABLE), dim)
    assert same(store.read(FEATURES_TABLE), product_daily_features(fact, dim))


def day(n):
    return dt.datetime(2025, 1, n, 10, 0)


def test_erased_numbers_are_nowhere_on_disk(spark):
    lines = [raw_line(customer_id=c, invoice=i) for i, c in (("1", " 14087.0 "), ("1", "14087"), ("2", "140870"), ("3", None))]
    store = LayerStore(spark, new_warehouse(spark, "test-erase"))
    store.write(raw_df(spark, lines), RAW_TABLE)
    build_all(store, store.read(RAW_TABLE))
    assert erase_customers(store, [14087, 5])
    assert store.read(RAW_TABLE).count() == 4 and store.read(STAGING_TABLE).count() == 3
    blanked = [(*r[:6], None if "140870" != r[6] else r[6], *r[7:]) for r in lines]
    assert_layers_of(store, raw_df(spark, blanked))
    found = set()
    for path in Path(store.root.removeprefix("file:")).rglob("*.parquet"):
        columns = pq.read_table(path, partitioning=None)
        if "customer_id" in columns.column_names:
            found |= {str(c).strip() for c in columns["customer_id"].to_pylist()}
    assert found == {"None", "140870"}
    assert not erase_customers(store, [14087])


def test_a_retraction_stages_only_the_touched_invoices_again(spark, monkeypatch):
    raw = [raw_line(invoice=str(n), invoice_date=dt.datetime(2025, n, 1)) for n in range(1, 6)]
    raw += [raw_line(invoice="3", invoice_date=dt.datetime(2025, 3, 1), quantity=9, source_file="bad.csv")]
    store = LayerStore(spark, new_warehouse(spark, "test-touched"))
    store.write(raw_df(spark, raw), RAW_TABLE)
    build_all(store, store.read(RAW_TABLE))
    before, staged = store.parts(FACT_TABLE), []
    monkeypatch.setattr("tillroll.plans.removal.stage_lines", lambda lines: staged.append(lines.count()) or stage_lines(lines))
    assert retract_source_file(store, "bad.csv")
    assert staged == [1]
    assert len(set(before) & set(store.parts(FACT_TABLE))) == 4  # only one month's folder is new
    assert_layers_of(store, raw_df(spark, raw[:-1]))


def test_an_erasure_stages_only_the_customers_invoices_again(spark, monkeypatch):
    # Made-up customer numbers; the first two lines become one.
    numbers = (("1", "7.0"), ("1", "7"), ("2", "8"), ("3", None))
    lines = [raw_line(invoice=i, customer_id=c) for i, c in numbers]
    store = LayerStore(spark, new_warehouse(spark, "test-touched-customer"))
    store.write(raw_df(spark, lines), RAW_TABLE)
    build_all(store, store.read(RAW_TABLE))
    staged = []
    monkeypatch.setattr("tillroll.plans.removal.stage_lines", lambda raw: staged.append(raw.count()) or stage_lines(raw))
    assert erase_customers(store, [7])
    assert staged == [2]
    assert_layers_of(store, raw_df(spark, [raw_line(invoice=i, customer_id=None if i == "1" else c) for i, c in numbers]))


def test_refresh_quarantines_malformed_lines_and_can_run_again(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-refresh"))
    store.write(raw_df(spark, [raw_line(invoice_date=day(n), invoice=str(n), customer_id=(None, " ", "7.0")[n % 3]) for n in range(1, 6)]), RAW_TABLE)
    text = csv("20,A,B,1,2025-01-07 10:00:00,1.00,7.0,UK", "21,A,B,1,2025-01-07 10:00:00,1.00,A7,UK")
    files = spark.createDataFrame([("/in/a.csv", text), ("/in/b.pdf", b"x")], "path string, content binary")
    refresh.refresh_from_exports(store, files)
    good = store.read(RAW_TABLE).where("invoice != '21'")
    assert_layers_of(store, good)
    assert [r["invoice"] for r in store.read(refresh.MALFORMED_TABLE).collect()] == ["21"]
    assert store.read(STAGING_TABLE).count() == 6
    assert store.read(CONTRACT_RESULTS_TABLE).count() == 11 and store.read(refresh.EVALUATION_TABLE).count() == 1
    assert store.read(LOAD_REPORT_TABLE).where("status = 'rejected'").count() == 1
    features = store.read(FEATURES_TABLE)
    refresh.refresh_from_exports(store, files)
    assert same(store.read(FEATURES_TABLE), features) and store.read(RAW_TABLE).count() == 9


def test_refused_dimension_leaves_the_whole_warehouse(spark, monkeypatch):
    store = LayerStore(spark, new_warehouse(spark, "test-refused"))
    store.write(raw_df(spark, [raw_line()]), RAW_TABLE)
    build_all(store, store.read(RAW_TABLE))
    monkeypatch.setattr("tillroll.plans.build.product_dim", lambda staging: product_dim(staging).union(product_dim(staging)))
    files = spark.createDataFrame([("/in/a.csv", csv("20,A,B,1,2025-01-07 10:00:00,1.00,7,UK"))], "path string, content binary")
    with pytest.raises(ContractFailure, match="repeated keys"):
        refresh.refresh_from_exports(store, files)
    assert store.read(RAW_TABLE).count() == store.read(DIM_TABLE).count() == 1


def test_retraction_and_erasure_on_the_given_lines(spark, sf_small):
    raw = read_invoice_lines(spark, sf_small)
    name = min((-r["count"], r["source_file"]) for r in raw.where("source_sheet = 'csv'").groupBy("source_file").count().collect())[1]
    staging = stage_lines(raw.where(F.col("source_file") != name))
    expected = product_daily_features(daily_fact(staging), product_dim(staging))
    assert same(ep.retract_source_file(spark, sf_small), expected)
    erased = ep.erase_customers(spark, sf_small)
    full = ep.Layers(spark, sf_small).staging
    gone = full.groupBy("customer_id").count().join(erased.select("customer_id").distinct(), "customer_id", "left_anti")
    assert gone.where("customer_id IS NOT NULL").count() == 1
