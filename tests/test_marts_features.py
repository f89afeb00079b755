"""Fact, dimension and features on hand-built lines with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.rows import raw_df, raw_line
from tillroll.operators.features import product_daily_features
from tillroll.operators.marts import daily_fact, product_dim
from tillroll.operators.staging import stage_lines

D1 = dt.datetime(2025, 1, 1, 10, 0)


def layers(spark, rows):
    staging = stage_lines(raw_df(spark, rows))
    return daily_fact(staging), product_dim(staging)


def test_revenue_summed_exactly_then_rounded(spark):
    rows = [
        raw_line(invoice="1", stock_code="A", price="0.0040"),
        raw_line(invoice="2", stock_code="A", price="0.0040"),
        raw_line(invoice="3", stock_code="BX", price="0.1250"),
    ]
    fact, _ = layers(spark, rows)
    got = {r["stock_code"]: (r["total_revenue"], r["transaction_count"]) for r in fact.collect()}
    assert got == {"A": (Decimal("0.01"), 2), "BX": (Decimal("0.13"), 1)}


def test_negative_sale_quantity_lowers_sales(spark):
    fact, _ = layers(spark, [raw_line(quantity=-3, price="2.0000")])
    r = fact.first()
    assert r["total_quantity"] == -3 and r["total_revenue"] == Decimal("-6.00")


def test_returns_only_day_and_null_unit_price(spark):
    fact, dim = layers(spark, [raw_line(invoice="C1", quantity=-2, price="1.5000")])
    r = fact.first()
    assert (r["total_quantity"], r["total_revenue"], r["transaction_count"]) == (0, Decimal("0.00"), 0)
    assert (r["return_quantity"], r["return_revenue"], r["return_count"]) == (2, Decimal("3.00"), 1)
    f = product_daily_features(fact, dim).first()
    assert f["avg_unit_price"] is None


def test_unit_price_rounded_to_four_places(spark):
    rows = [raw_line(invoice=str(i), quantity=1, price="0.0000") for i in range(7)]
    rows.append(raw_line(invoice="7", quantity=1, price="0.0100"))
    fact, dim = layers(spark, rows)
    f = product_daily_features(fact, dim).first()
    assert f["total_quantity"] == 8 and f["avg_unit_price"] == Decimal("0.0013")


def test_description_latest_then_greatest_then_null(spark):
    rows = [
        raw_line(invoice="1", stock_code="A", description="OLD", invoice_date=dt.datetime(2025, 1, 1)),
        raw_line(invoice="2", stock_code="A", description=None, invoice_date=dt.datetime(2025, 2, 1)),
        raw_line(invoice="3", stock_code="T", description="A", invoice_date=D1),
        raw_line(invoice="4", stock_code="T", description="B", invoice_date=D1),
        raw_line(invoice="5", stock_code="N", description=None, country="France"),
        raw_line(invoice="6", stock_code="N", description=None, country="Spain",
                 invoice_date=dt.datetime(2025, 3, 1)),
    ]
    _, dim = layers(spark, rows)
    got = {r["stock_code"]: r for r in dim.collect()}
    assert got["A"]["description"] == "OLD"
    assert got["T"]["description"] == "B"
    assert got["N"]["description"] is None
    assert got["N"]["distinct_countries"] == 2
    assert (got["N"]["first_seen"], got["N"]["last_seen"]) == (dt.date(2025, 1, 1), dt.date(2025, 3, 1))


def test_rolling_means_are_rows_not_days(spark):
    rows = [
        raw_line(invoice=str(i), quantity=i, price="1.0000", invoice_date=dt.datetime(2024, i, 1, 9, 0))
        for i in range(1, 9)
    ]
    fact, dim = layers(spark, rows)
    out = product_daily_features(fact, dim).orderBy("sale_date").collect()
    expect = ["1.00", "1.50", "2.00", "2.50", "3.00", "3.50", "4.00", "5.00"]
    assert [r["rolling_7d_quantity"] for r in out] == [Decimal(x) for x in expect]
    assert [r["rolling_7d_revenue"] for r in out] == [Decimal(x) for x in expect]
    assert [r["days_since_first_seen"] for r in out][:3] == [0, 31, 60]


def test_rolling_revenue_keeps_cents(spark):
    rows = [
        raw_line(invoice="1", price="1.0000", invoice_date=dt.datetime(2024, 1, 1)),
        raw_line(invoice="2", price="1.0200", invoice_date=dt.datetime(2024, 1, 2)),
    ]
    fact, dim = layers(spark, rows)
    out = product_daily_features(fact, dim).orderBy("sale_date").collect()
    assert [r["rolling_7d_revenue"] for r in out] == [Decimal("1.00"), Decimal("1.01")]


def test_same_result_under_any_partitioning(spark, sf_small):
    from tillroll.sources.tables import read_invoice_lines

    raw = read_invoice_lines(spark, sf_small)
    a = product_daily_features(daily_fact(stage_lines(raw)), product_dim(stage_lines(raw)))
    shuffled = raw.repartition(13)
    b = product_daily_features(daily_fact(stage_lines(shuffled)), product_dim(stage_lines(shuffled)))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
