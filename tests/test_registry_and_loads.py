"""Registry audit and the three load modes of the raw table."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators.quality import ContractFailure
from tillroll.operators.registry import audit_registry, require_registered_features
from tillroll.plans.ingest import RawTableNotEmpty, load_files
from tillroll.plans.scratch import new_warehouse
from tillroll.plans.store import LayerStore
from tillroll.schemas import RAW_TABLE

EXPORT = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def test_audit_reports_missing_and_ignores_unregistered(spark):
    registry = spark.createDataFrame(
        [("qty", "units", "t", "g", "sum", "none", None), ("ghost", "never built", "t", "g", "x", "low", "later")],
        "name string, description string, source_table string, grain string, transform string, "
        "leakage_risk string, downstream_use string",
    )
    features = spark.createDataFrame([(1, "a"), (-2, "b"), (None, "c")], "qty int, extra string")
    got = {r["name"]: r for r in audit_registry(registry, features).collect()}
    assert set(got) == {"qty", "ghost"}
    assert (got["qty"]["present"], got["qty"]["null_rows"], got["qty"]["negative_rows"]) == (True, 1, 1)
    assert (got["ghost"]["present"], got["ghost"]["null_rows"], got["ghost"]["negative_rows"]) == (False, None, None)
    with pytest.raises(ContractFailure, match="ghost"):
        require_registered_features(audit_registry(registry, features))


def landing(spark, rows_text, path="/in/a.csv"):
    body = (EXPORT + "\n" + rows_text).encode()
    return spark.createDataFrame([(path, dt.datetime(2025, 12, 1), len(body), body)],
                                 "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_safe_append_replace(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-loads"))
    good = landing(spark, "1,A,B,1,2025-12-01 10:00:00,1.00,7,UK\n2,A,B,2,2025-12-01 11:00:00,1.00,7,UK\n")
    report = load_files(store, good, "safe")
    assert store.read(RAW_TABLE).count() == 2
    assert {(r["path"], r["status"], r["rows_loaded"]) for r in report.collect()} == {
        ("/in/a.csv", "loaded", 2),
        (None, "total", 2),
    }
    with pytest.raises(RawTableNotEmpty):
        load_files(store, good, "safe")
    load_files(store, good, "append")
    assert store.read(RAW_TABLE).count() == 4
    load_files(store, good, "replace")
    assert store.read(RAW_TABLE).count() == 2
    with pytest.raises(ValueError):
        load_files(store, good, "upsert")


def test_failed_replace_keeps_old_rows(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-loads2"))
    load_files(store, landing(spark, "1,A,B,1,2025-12-01 10:00:00,1.00,7,UK\n"), "safe")
    bad_customer = landing(spark, "1,A,B,1,2025-12-01 10:00:00,1.00,7,UK\n", path="/in/b.csv")
    failing = bad_customer.selectExpr("path", "modification_time", "length",
                                      "CAST(raise_error('disk lost') AS BINARY) AS content")
    with pytest.raises(Exception):
        load_files(store, failing, "replace")
    rows = store.read(RAW_TABLE).collect()
    assert len(rows) == 1 and rows[0]["source_file"] == "a.csv"
