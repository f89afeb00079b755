"""Staging: incomplete lines, repeats, text cleaning, customer ids and flags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.rows import raw_df, raw_line
from tillroll.operators.staging import stage_lines


def staged(spark, rows):
    return stage_lines(raw_df(spark, rows)).orderBy("invoice", "stock_code", "description").collect()


def test_drop_incomplete_keeps_missing_description_and_customer(spark):
    cols = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
    rows = []
    for i, c in enumerate(cols):
        kwargs = {"invoice": f"{100 + i}", c: None}
        rows.append(raw_line(**kwargs))
    out = staged(spark, rows)
    kept = {r["invoice"] for r in out}
    assert kept == {"102", "106"}  # the NULL description and the NULL customer


def test_return_and_stock_flags(spark):
    rows = [
        raw_line(invoice="C9"), raw_line(invoice="c9"), raw_line(invoice=" C9"),
        raw_line(invoice="1", stock_code=" post "), raw_line(invoice="2", stock_code="B"),
        raw_line(invoice="3", stock_code="POSTER"),
    ]
    out = {(r["invoice"], r["stock_code"]): (r["is_return"], r["is_stock_item"]) for r in staged(spark, rows)}
    assert out[("C9", "85123A")][0] is True
    assert out[("c9", "85123A")][0] is False
    assert out[(" C9", "85123A")][0] is False
    assert out[("1", " post ")][1] is False
    assert out[("2", "B")][1] is False
    assert out[("3", "POSTER")][1] is True


def test_repeats_compare_raw_text_and_null_equals_null(spark):
    rows = [
        raw_line(invoice="1", customer_id=None, source_file="a.csv"),
        raw_line(invoice="1", customer_id=None, source_file="b.csv", loaded_at=dt.datetime(2025, 2, 1)),
        raw_line(invoice="2", customer_id="7"),
        raw_line(invoice="2", customer_id="7.0"),
    ]
    out = staged(spark, rows)
    assert [r["invoice"] for r in out].count("1") == 1
    twos = [r for r in out if r["invoice"] == "2"]
    assert len(twos) == 2 and {r["customer_id"] for r in twos} == {7}


def test_description_cleaning(spark):
    rows = [
        raw_line(invoice="1", description="  A   B "),
        raw_line(invoice="2", description="   "),
        raw_line(invoice="3", description="\tA"),
        raw_line(invoice="4", description="CAFÉ MUG"),
        raw_line(invoice="5", description=None),
    ]
    out = {r["invoice"]: r["description"] for r in staged(spark, rows)}
    assert out == {"1": "A B", "2": "", "3": " A", "4": "CAFÉ MUG", "5": None}


def test_customer_id_parsing(spark):
    rows = [raw_line(invoice="1", customer_id=" 77.0 "), raw_line(invoice="2", customer_id=" "),
            raw_line(invoice="3", customer_id="14087")]
    out = {r["invoice"]: r["customer_id"] for r in staged(spark, rows)}
    assert out == {"1": 77, "2": None, "3": 14087}


@pytest.mark.parametrize("bad", ["77.00", "x", "A14087"])
def test_unparseable_customer_id_fails(spark, bad):
    with pytest.raises((PySparkException, Py4JJavaError)):
        staged(spark, [raw_line(customer_id=bad)])


def test_country_trimmed(spark):
    out = staged(spark, [raw_line(country="  France ")])
    assert out[0]["country"] == "France"
