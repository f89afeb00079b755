"""Small raw tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.schemas import RAW_SCHEMA

LOADED = dt.datetime(2025, 1, 2, 3, 0, 0)


def raw_line(invoice="100", stock_code="85123A", description="WHITE MUG", quantity=1,
             invoice_date=dt.datetime(2025, 1, 1, 10, 0), price="1.0000", customer_id="14087.0",
             country="United Kingdom", source_file="f.csv", source_sheet="csv", loaded_at=LOADED):
    return (
        invoice, stock_code, description, quantity, invoice_date,
        None if price is None else Decimal(price), customer_id, country, source_file, source_sheet, loaded_at,
    )


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
