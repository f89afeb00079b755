"""Per-workbook XLSX decoding, run inside Spark tasks.

Spark has no spreadsheet reader, and a workbook (a ZIP of XML parts) cannot be
split, so each task opens whole workbooks from a binary column and streams the
sheet XML with the standard library.  It handles shared and inline strings,
skipped cells, and date cells stored as serial numbers with a date format.
Every sheet becomes text cells under the raw column names; typing happens
afterwards in Spark, exactly as for CSV files.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd

from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.csv_cells import cell, map_header

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))

PARSED_SCHEMA = (
    "path string, source_file string, source_sheet string, record_number bigint, present array<string>, "
    + ", ".join(f"{c} string" for c in LINE_COLUMNS)
)


class NoWorkbookMember(ValueError):
    """An archive without any `.xlsx` member."""


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", stripped, re.IGNORECASE))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.iter(_M + "numFmt")
    }
    xfs = root.find(_M + "cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_M + "xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                out.add(i)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(_M + "t")) for si in root.findall(_M + "si")]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = []
    for s in wb.iter(_M + "sheet"):
        target = targets[s.get("{%s}id" % _NS["r"])]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _epoch(z: zipfile.ZipFile) -> dt.datetime:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(_M + "workbookPr")
    if pr is not None and pr.get("date1904") in ("1", "true"):
        return dt.datetime(1904, 1, 1)
    return dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Undo the `_xHHHH_` escapes that spreadsheets use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _number_text(v: str) -> str:
    """The number in plain decimals, whole ones without a point."""
    return format(Decimal(repr(float(v))), "f").removesuffix(".0")


def _cell_text(c, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return _unescape("".join(t.text or "" for t in c.iter(_M + "t")))
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return _unescape(shared[int(v.text)])
    if kind in ("str", "e", "d"):
        return v.text
    if kind == "b":
        return "True" if v.text == "1" else "False"
    if int(c.get("s", "0")) in date_styles:
        moment = epoch + dt.timedelta(days=float(v.text))
        moment = (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0)
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    return _number_text(v.text)


def sheet_rows(data: bytes) -> Iterator[tuple[str, list[str | None]]]:
    """(sheet name, row cells) for every non-empty row of every sheet, in order; one without cells
    opens each sheet."""
    with zipfile.ZipFile(io.BytesIO(bytes(data))) as z:
        shared, styles, epoch = _shared_strings(z), _date_styles(z), _epoch(z)
        for name, part in _sheets(z):
            yield name, []
            with z.open(part) as stream:
                for _, el in ET.iterparse(stream):
                    if el.tag != _M + "row":
                        continue
                    cells: dict[int, str | None] = {}
                    for position, c in enumerate(el.findall(_M + "c")):
                        ref = c.get("r")
                        idx = _column_index(ref) if ref else position
                        cells[idx] = _cell_text(c, shared, styles, epoch)
                    el.clear()
                    if any(v is not None and v != "" for v in cells.values()):
                        width = max(cells) + 1
                        yield name, [cells.get(i) for i in range(width)]


def workbook_records(path: str, source_file: str, data: bytes) -> pd.DataFrame:
    """Header row (record 0) and text records of every sheet, mapped to raw names.

    An empty sheet has a header row whose `present` is NULL.
    """
    rows = []
    positions: dict[str, int] = {}
    number = -1
    for sheet, cells in sheet_rows(data):
        if not cells:
            rows.append([path, source_file, sheet, 0, None] + [None] * len(LINE_COLUMNS))
            number = -1
            continue
        if number < 0:
            positions = map_header([c or "" for c in cells])
            rows[-1][4] = [c for c in LINE_COLUMNS if c in positions]
            number = 0
            continue
        number += 1
        values = [cell(cells[positions[c]]) if c in positions and positions[c] < len(cells) else None
                  for c in LINE_COLUMNS]
        rows.append([path, source_file, sheet, number, None] + values)
    columns = ["path", "source_file", "source_sheet", "record_number", "present", *LINE_COLUMNS]
    return pd.DataFrame(rows, columns=columns)


def first_workbook_member(archive: bytes) -> tuple[str, bytes]:
    """The first member of a ZIP archive whose name ends in '.xlsx'."""
    with zipfile.ZipFile(io.BytesIO(bytes(archive))) as z:
        for info in z.infolist():
            if info.filename.endswith(".xlsx") and not info.is_dir():
                return posixpath.basename(info.filename), z.read(info)
    raise NoWorkbookMember("archive has no .xlsx member")


def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """`mapInPandas` body over (path, content) rows of workbooks."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield workbook_records(path, posixpath.basename(path), content)


def parse_zipped_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """`mapInPandas` body over (path, content) rows of ZIP archives holding workbooks."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                name, data = first_workbook_member(content)
            except NoWorkbookMember as err:
                raise NoWorkbookMember(f"{path}: {err}") from None
            yield workbook_records(path, name, data)
