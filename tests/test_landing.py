"""Landing CSV decoding, typing and per-file acceptance on files written by the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.landing import file_manifest, quarantine_bad_lines, scan_csv, typed_rows

EXPORT = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
RAW = "invoice,stock_code,description,quantity,invoice_date,price,customer_id,country"
T0 = dt.datetime(2025, 12, 1, 1, 0, 0)


def files(spark, items):
    rows = [(path, T0 + dt.timedelta(minutes=i), len(body), body) for i, (path, body) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_quotes_bom_crlf_and_na_tokens(spark):
    body = (
        "﻿" + EXPORT + "\r\n"
        '1,A1,TRAY 9" WIDE,2,2025-12-01 10:00:00,1.50,14087.0,United Kingdom\r\n'
        '2,A2,"A ""B"", C",1,2025-12-01 10:05:00,2.00,NA, France\r\n'
        '3,A3,"TWO\nLINES",1,2025-12-01 10:06:00,0.10,,Germany'
    ).encode("utf-8")
    got = {r["record_number"]: r for r in scan_csv(files(spark, [("/in/a.csv", body)])).collect()}
    assert got[1]["description"] == 'TRAY 9" WIDE' and got[1]["invoice"] == "1"
    assert got[2]["description"] == 'A "B", C'
    assert got[2]["customer_id"] is None and got[2]["country"] == " France"
    assert got[3]["description"] == "TWO\nLINES" and got[3]["customer_id"] is None


def test_header_styles_order_and_missing_columns(spark):
    reordered = ("price,customer_id,invoice,country,description,stock_code,quantity,invoice_date,Notes\n"
                 "1.25,7,9,UK,MUG,M1,3,2025-12-02 08:00:00,extra\n").encode()
    no_country = ("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n"
                  "1,A,B,1,2025-12-01 10:00:00,1.00,7\n").encode()
    header_only = (RAW + "\n").encode()
    wrong_suffix = (EXPORT + "\n1,A,B,1,2025-12-01 10:00:00,1.00,7,UK\n").encode()
    landing = files(spark, [("/in/r.CSV", reordered), ("/in/n.csv", no_country),
                            ("/in/h.csv", header_only), ("/in/w.txt", wrong_suffix)])
    manifest = {r["path"]: r for r in file_manifest(landing).collect()}
    assert (manifest["/in/r.CSV"]["header_style"], manifest["/in/r.CSV"]["status"]) == ("raw", "loadable")
    assert manifest["/in/n.csv"]["status"] == "missing_column"
    assert (manifest["/in/h.csv"]["records"], manifest["/in/h.csv"]["status"]) == (0, "loadable")
    assert (manifest["/in/w.txt"]["status"], manifest["/in/w.txt"]["records"]) == ("unsupported_suffix", None)
    assert manifest["/in/w.txt"]["header_style"] is None
    rows = typed_rows(landing).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["invoice"], r["quantity"], r["price"], r["customer_id"]) == ("9", 3, Decimal("1.2500"), "7")
    assert r["invoice_date"] == dt.datetime(2025, 12, 2, 8, 0) and r["source_file"] == "r.CSV"


def test_bad_value_rejects_whole_file_and_duplicates_point_to_earliest(spark):
    good = (EXPORT + "\n1,A,B,1,2025-12-01 10:00:00,1.00,7,UK\n").encode()
    bad_date = (EXPORT + "\n1,A,B,1,2025-12-01 10:00:00,1.00,7,UK\n2,A,B,1,2025-02-30 10:00:00,1.00,7,UK\n").encode()
    landing = files(spark, [("/in/b.csv", good), ("/in/a.csv", good), ("/in/x.csv", bad_date)])
    manifest = {r["path"]: r for r in file_manifest(landing).collect()}
    assert manifest["/in/x.csv"]["status"] == "bad_value"
    assert manifest["/in/b.csv"]["duplicate_of"] is None
    assert manifest["/in/a.csv"]["duplicate_of"] == "/in/b.csv"
    loaded = {r["source_file"] for r in typed_rows(landing).collect()}
    assert loaded == {"a.csv", "b.csv"}


def test_quarantine_reasons_in_order(spark):
    body = (EXPORT + "\n"
            "1,A,B,1.5,bad,1.00,7,UK\n"
            "2,A,B,1,2025-13-01 00:00:00,x,7,UK\n"
            "3,A,B,1,2025-12-01 00:00:00,123456789.5,7,UK\n"
            "4,A,B,1,2025-12-01 00:00:00,1.00,A14087,UK\n"
            "5,A,B,1,2025-12-01 00:00:00,1.00,14087.0,UK\n").encode()
    got = {r["record_number"]: r["reason"] for r in quarantine_bad_lines(files(spark, [("/in/q.csv", body)])).collect()}
    assert got == {1: "bad_quantity", 2: "bad_invoice_date", 3: "bad_price", 4: "bad_customer_id"}


def test_odd_files_keep_their_text_and_do_not_stop_others(spark):
    # File contents are made up: a lone carriage return, a very long field, second 60, bytes that are not UTF-8.
    from tillroll.sources.csv_cells import parse_file
    from tillroll.sources.landing import parse_invoice_date

    header = b"invoice,stock_code,description\n"
    rows = parse_file("a.csv", header + b"1,2,left\rright\r\n3,4," + b"x" * 200_000 + b"\n")
    assert rows["description"].tolist()[1:] == ["left\rright", "x" * 200_000]
    broken = parse_file("b.csv", header + b"1,2,\xff\n")
    assert broken["header"].tolist() == [[]]
    times = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",)], "t string")
    assert [r[0] is None for r in times.select(parse_invoice_date(times["t"])).collect()] == [True, False]
