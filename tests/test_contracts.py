"""The eleven contracts: passing, failing and empty inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.rows import raw_df, raw_line
from tillroll.operators.marts import daily_fact, product_dim
from tillroll.operators.quality import ContractFailure, require_all_passed, run_contracts
from tillroll.operators.staging import stage_lines
from tillroll.schemas import DIM_COLUMNS, FACT_COLUMNS


def results(spark, staging, fact, dim):
    return {r["check_name"]: (r["passed"], r["message"]) for r in run_contracts(staging, fact, dim).collect()}


def test_all_pass_on_clean_lines(spark):
    staging = stage_lines(raw_df(spark, [raw_line(), raw_line(invoice="C2", quantity=-1)]))
    rows = run_contracts(staging, daily_fact(staging), product_dim(staging)).collect()
    assert len({(r["table"], r["check_name"]) for r in rows}) == 11
    assert all(r["passed"] for r in rows)
    counts = {r["table"]: r["message"] for r in rows if r["check_name"] == "row_count"}
    assert counts == {"staging.stg_online_retail": "rows found: 2", "marts.fct_daily_product_sales": "rows found: 1"}


def test_only_row_counts_fail_on_empty_tables(spark):
    staging = stage_lines(raw_df(spark, []))
    got = {
        (r["table"], r["check_name"]): r["passed"]
        for r in run_contracts(staging, daily_fact(staging), product_dim(staging)).collect()
    }
    failed = {k for k, v in got.items() if not v}
    assert failed == {
        ("staging.stg_online_retail", "row_count"),
        ("marts.fct_daily_product_sales", "row_count"),
    }


def test_negative_values_fail_and_gate_raises(spark):
    staging = stage_lines(raw_df(spark, [raw_line(quantity=-3, price="-1.0000", customer_id="0")]))
    res = run_contracts(staging, daily_fact(staging), product_dim(staging))
    got = {r["check_name"]: (r["passed"], r["message"]) for r in res.collect()}
    assert got["positive_price"] == (False, "1 lines priced below zero")
    assert got["valid_customer_id"] == (False, "1 lines with a customer number of zero or less")
    assert got["non_negative_quantities"] == (False, "1 rows hold a quantity below zero")
    assert got["non_negative_revenue"][0] is True  # -3 × -1.00 = +3.00
    with pytest.raises(ContractFailure):
        require_all_passed(res)


def test_null_keys_grain_counts_tuple_but_primary_key_does_not(spark):
    staging = stage_lines(raw_df(spark, [raw_line()]))
    fact = spark.createDataFrame(
        [(None, dt.date(2025, 1, 1), "UK", 1, Decimal("1.00"), 1, 0, Decimal("0.00"), 0)],
        "stock_code string, sale_date date, country string, total_quantity int, total_revenue decimal(12,2), "
        "transaction_count int, return_quantity int, return_revenue decimal(12,2), return_count int",
    ).select(*FACT_COLUMNS)
    dim = spark.createDataFrame(
        [(None, "X", dt.date(2025, 1, 2), dt.date(2025, 1, 1), 1)],
        "stock_code string, description string, first_seen date, last_seen date, distinct_countries int",
    ).select(*DIM_COLUMNS)
    got = results(spark, staging, fact, dim)
    assert got["grain_uniqueness"][0] is True
    assert got["primary_key_unique"] == (False, "1 surplus product rows")
    assert got["date_ordering"] == (False, "1 products end before they start")


def test_null_core_columns_are_listed(spark):
    staging = spark.createDataFrame(
        [(None, "A", None, 1, dt.datetime(2025, 1, 1), Decimal("1.0"), None, None, True, None, dt.datetime(2025, 1, 1))],
        "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
        "price decimal(10,4), customer_id int, country string, is_return boolean, is_stock_item boolean, "
        "staged_at timestamp_ntz",
    )
    got = results(spark, staging, daily_fact(stage_lines(raw_df(spark, [raw_line()]))),
                  product_dim(stage_lines(raw_df(spark, [raw_line()]))))
    assert got["not_null_core"] == (False, "invoice: 1 missing; country: 1 missing")
    assert got["boolean_flags_not_null"] == (False, "is_stock_item: 1 missing")
