"""Loading CSV files, workbooks and archives in one run.  All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

from tests.rows import raw_df, raw_line
from tillroll.plans import entrypoints as ep
from tillroll.plans.ingest import LOAD_REPORT_TABLE, load_files
from tillroll.plans.scratch import new_warehouse
from tillroll.plans.store import LayerStore
from tillroll.schemas import RAW_TABLE
from tillroll.sources.tables import read_table

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
LINE = [10, "A1", "MUG", 2, "2025-12-01 10:00:00", 0.00005, 14087, "UK"]
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, content in members.items():
            z.writestr(name, content)
    return buffer.getvalue()


def workbook(sheets):
    """An .xlsx file with the given rows per sheet; numbers become number cells, None is left out."""

    def cell(value, at):
        place = f'r="{chr(65 + at)}1"'
        if isinstance(value, str):
            return f'<c {place} t="inlineStr"><is><t>{value}</t></is></c>'
        return "" if value is None else f"<c {place}><v>{value!r}</v></c>"

    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
    links = "".join(f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(1, len(sheets) + 1))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{MAIN.replace("spreadsheetml/2006/main", "package/2006/relationships")}">{links}</Relationships>',
    }
    for i, rows in enumerate(sheets.values(), 1):
        body = "".join("<row>" + "".join(cell(v, at) for at, v in enumerate(row)) + "</row>" for row in rows)
        parts[f"xl/s{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
    return archive(parts)


def csv(*lines):
    return "\n".join([",".join(HEADER), *lines]).encode()


def test_a_bad_file_never_stops_the_others(spark):
    good = workbook({"week 1": [HEADER, LINE, [*LINE[:6], None, "France"]], "empty": [], "week 2": [HEADER]})
    text = csv("1,A,B,1,2025-12-01 10:00:00,1.00,7,UK")
    files = {
        "/in/a.XLSX": good,
        "/in/b.zip": archive({"note.txt": "x", "old.XLSX": b"broken", "new/now.xlsx": good, "later.xlsx": b"broken"}),
        "/in/c.csv": text,
        "/in/copy.csv": text,
        "/in/cut.xlsx": good[: len(good) // 2],
        "/in/cut.zip": archive({"cut.xlsx": good[:200]}),
        "/in/latin.csv": "é".encode("latin-1") + text,
        "/in/none.zip": archive({"old.XLSX": good}),
        "/in/short.xlsx": workbook({"full": [HEADER, LINE], "short": [HEADER[:7], LINE[:7]]}),
        "/in/half.xlsx": workbook({"s": [HEADER, [*LINE[:3], 1.5, *LINE[4:]]]}),
        "/in/bad.csv": csv("1,A,B,1,2025-12-01 10:00:00,1.00,7,UK", "1,A,B,x,2025-12-01 10:00:00,1.00,7,UK"),
        "/in/old.ods": b"x",
    }
    landed = spark.createDataFrame(list(files.items()), "path string, content binary")
    store = LayerStore(spark, new_warehouse(spark, "test-exports"))
    report = load_files(store, landed, "append")
    assert {tuple(r) for r in report.collect()} == {
        *((path, sheet, "loaded", n, None) for path in ("/in/a.XLSX", "/in/b.zip") for sheet, n in (("week 1", 2), ("empty", 0), ("week 2", 0))),
        ("/in/c.csv", "csv", "loaded", 1, None),
        ("/in/copy.csv", "csv", "loaded", 1, None),
        ("/in/cut.xlsx", None, "rejected", 0, "unreadable"),
        ("/in/cut.zip", None, "rejected", 0, "unreadable"),
        ("/in/latin.csv", None, "rejected", 0, "unreadable"),
        ("/in/none.zip", None, "rejected", 0, "no_workbook"),
        ("/in/short.xlsx", None, "rejected", 0, "missing_column"),
        ("/in/half.xlsx", None, "rejected", 0, "bad_value"),
        ("/in/bad.csv", None, "rejected", 0, "bad_value"),
        ("/in/old.ods", None, "rejected", 0, "unsupported_suffix"),
        (None, None, "total", 6, None),
    }
    rows = store.read(RAW_TABLE).collect()
    assert sorted(r["source_file"] for r in rows) == ["a.XLSX", "a.XLSX", "c.csv", "copy.csv", "now.xlsx", "now.xlsx"]
    first = next(r for r in rows if r["source_file"] == "now.xlsx" and r["country"] == "UK")
    assert tuple(first)[:8] == ("10", "A1", "MUG", 2, dt.datetime(2025, 12, 1, 10), Decimal("0.0001"), "14087", "UK")
    assert len({r["loaded_at"] for r in rows}) == 1
    load_files(store, landed, "append")
    assert store.read(RAW_TABLE).count() == 12 and store.exists(LOAD_REPORT_TABLE)


def test_given_workbooks_load_every_row_of_every_sheet(spark, sf_mid):
    """The rows of each sheet are counted by their XML tags."""
    report = {(r["path"], r["source_sheet"]): r["rows_loaded"] for r in ep.load_report(spark, sf_mid).collect()}
    loaded = ep.load_mixed_exports(spark, sf_mid)
    assert report[None, None] == loaded.count() == sum(n for key, n in report.items() if key[0])
    checked = 0
    for r in read_table(spark, sf_mid, "landing_workbooks").where("path LIKE '%.xlsx'").collect():
        if (r["path"], None) in report:
            continue
        with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
            sheets = [z.read(n) for n in z.namelist() if n.startswith("xl/worksheets/sheet")]
        expected = [max(0, len(re.findall(rb"<row[ >]", s)) - 1) for s in sheets]
        assert sorted(n for (path, _), n in report.items() if path == r["path"]) == sorted(expected)
        checked += 1
    assert checked


def test_csv_only_loads_agree_with_the_mixed_load(spark, sf_small):
    csv_rows = ep.ingest_landing_csv(spark, sf_small).drop("loaded_at")
    mixed = ep.load_mixed_exports(spark, sf_small).where("source_sheet = 'csv'").drop("loaded_at")
    assert csv_rows.exceptAll(mixed).isEmpty() and mixed.exceptAll(csv_rows).isEmpty()


def test_no_files(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-none"))
    load_files(store, spark.createDataFrame([], "path string, content binary"), "append")
    assert store.read(RAW_TABLE).schema.names == raw_df(spark, [raw_line()]).schema.names
