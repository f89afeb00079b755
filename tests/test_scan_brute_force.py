"""The distributed CSV scan against a brute-force pandas parse of every landing file."""

from __future__ import annotations

import io
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tillroll.schemas import EXPORT_HEADER_MAP, LINE_COLUMNS
from tillroll.sources.landing import scan_csv
from tillroll.sources.tables import read_table


def pandas_records(path: str, content: bytes) -> list[tuple]:
    frame = pd.read_csv(io.BytesIO(content), dtype=str, encoding="utf-8-sig", keep_default_na=True,
                        skip_blank_lines=True)
    frame = frame.rename(columns=EXPORT_HEADER_MAP)
    out = []
    for number, row in enumerate(frame.itertuples(index=False), start=1):
        record = dict(zip(frame.columns, row))
        out.append((path, number, *[None if c not in record or pd.isna(record[c]) else record[c]
                                    for c in LINE_COLUMNS]))
    return out


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir", "sf_large"])
def test_scan_matches_pandas(spark, request, data):
    data_dir = request.getfixturevalue(data)
    table = pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist()
    expected = []
    for f in table:
        if f["path"].lower().endswith(".csv"):
            expected.extend(pandas_records(f["path"], f["content"]))
    got = [tuple(r) for r in scan_csv(read_table(spark, data_dir, "landing_files")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _is_int(text: str) -> bool:
    t = text.strip(" ")
    return bool(__import__("re").fullmatch(r"[+-]?[0-9]+", t)) and -2**31 <= int(t) < 2**31


def _is_time(text: str) -> bool:
    import datetime as dt
    import re

    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def _is_price(text: str) -> bool:
    import re
    from decimal import ROUND_HALF_UP, Decimal

    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return False
    return abs(Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) < Decimal("1000000")


def _customer_ok(text: str) -> bool:
    t = text.strip(" ")
    if t.endswith(".0"):
        t = t[:-2]
    return t == "" or _is_int(t)


def brute_reason(q, d, p, c):
    if q is not None and not _is_int(q):
        return "bad_quantity"
    if d is not None and not _is_time(d):
        return "bad_invoice_date"
    if p is not None and not _is_price(p):
        return "bad_price"
    if c is not None and not _customer_ok(c):
        return "bad_customer_id"
    return None


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir", "sf_large"])
def test_quarantine_matches_brute_force(spark, request, data):
    from tillroll.sources.landing import quarantine_bad_lines

    data_dir = request.getfixturevalue(data)
    table = pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist()
    expected = set()
    for f in table:
        if f["path"].lower().endswith(".csv"):
            for rec in pandas_records(f["path"], f["content"]):
                path, number, _, _, _, q, d, p, c, _ = rec
                reason = brute_reason(q, d, p, c)
                if reason:
                    expected.add((path, number, reason))
    got = {(r["path"], r["record_number"], r["reason"])
           for r in quarantine_bad_lines(read_table(spark, data_dir, "landing_files")).collect()}
    assert got == expected


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir", "sf_large"])
def test_manifest_matches_brute_force(spark, request, data):
    from tillroll.sources.landing import file_manifest

    data_dir = request.getfixturevalue(data)
    files = pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist()
    expected = {}
    for f in files:
        path, content = f["path"], f["content"]
        earliest = min((g for g in files if g["content"] == content),
                       key=lambda g: (g["modification_time"], g["path"]))["path"]
        duplicate = earliest if earliest != path else None
        if not path.lower().endswith(".csv"):
            expected[path] = (False, None, None, "unsupported_suffix", duplicate)
            continue
        header = pd.read_csv(io.BytesIO(content), dtype=str, encoding="utf-8-sig", nrows=0).columns.tolist()
        style = "export" if "Invoice" in header else "raw" if "invoice" in header else "other"
        mapped = {EXPORT_HEADER_MAP.get(h, h) for h in header}
        records = pandas_records(path, content)
        if not set(LINE_COLUMNS) <= mapped:
            status = "missing_column"
        elif any(brute_reason(q, d, p, None) for _, _, _, _, _, q, d, p, _, _ in records):
            status = "bad_value"
        else:
            status = "loadable"
        expected[path] = (True, style, len(records), status, duplicate)
    got = {r["path"]: (r["suffix_ok"], r["header_style"], r["records"], r["status"], r["duplicate_of"])
           for r in file_manifest(read_table(spark, data_dir, "landing_files")).collect()}
    assert got == expected


@pytest.mark.parametrize("data", ["sf_mid", "sf_large"])
def test_typed_rows_match_brute_force(spark, request, data):
    import datetime as dt
    from decimal import ROUND_HALF_UP, Decimal

    from tillroll.sources.landing import file_manifest, typed_rows

    data_dir = request.getfixturevalue(data)
    landing = read_table(spark, data_dir, "landing_files")
    loadable = {r["path"] for r in file_manifest(landing).collect() if r["status"] == "loadable"}
    expected = []
    for f in pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist():
        if f["path"] not in loadable:
            continue
        for _, _, inv, code, desc, q, d, p, c, country in pandas_records(f["path"], f["content"]):
            expected.append((
                inv, code, desc,
                None if q is None else int(q.strip(" ")),
                None if d is None else dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S"),
                None if p is None else Decimal(p.strip(" ")).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP),
                c, country, f["path"].rsplit("/", 1)[-1], "csv",
            ))
    got = [tuple(r)[:10] for r in typed_rows(landing).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
