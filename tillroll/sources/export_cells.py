"""Decoding of export files of any format inside Spark tasks.

A file is decoded whole by one task into text cells under the raw column names.  A file that can't be
decoded gives one row that says why, so it never stops the others.
"""

from __future__ import annotations

import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd

from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.csv_cells import parse_file
from tillroll.sources.xlsx_cells import NoWorkbookMember, first_workbook_member, workbook_records

COLUMNS = ["path", "source_file", "source_sheet", "record_number", "present", "problem", *LINE_COLUMNS]
DECODED_SCHEMA = (
    "path string, source_file string, source_sheet string, record_number bigint, present array<string>, "
    "problem string, " + ", ".join(f"{c} string" for c in LINE_COLUMNS)
)

#: What damaged archives, workbooks and texts raise.
DAMAGE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, UnicodeDecodeError, EOFError, NotImplementedError,
    KeyError, IndexError, ValueError, AttributeError, OverflowError, RuntimeError,
)


def decode_export(path: str, content: bytes) -> pd.DataFrame:
    """A header row (record 0) for each sheet and its records, or one row with the problem."""
    name, suffix = posixpath.basename(path), path[path.rfind(".") :].lower()
    try:
        if suffix == ".csv":
            bytes(content).decode("utf-8-sig")
            rows = parse_file(path, content).assign(source_file=name, source_sheet="csv")
        elif suffix == ".xlsx":
            rows = workbook_records(path, name, content)
        elif suffix == ".zip":
            rows = workbook_records(path, *first_workbook_member(content))
        else:
            return _problem(path, "unsupported_suffix")
    except NoWorkbookMember:
        return _problem(path, "no_workbook")
    except DAMAGE:
        return _problem(path, "unreadable")
    return rows.assign(problem=None)[COLUMNS]


def _problem(path: str, problem: str) -> pd.DataFrame:
    cells = [None] * len(LINE_COLUMNS)
    return pd.DataFrame([[path, None, None, 0, None, problem, *cells]], columns=COLUMNS, dtype=object)


def decode_exports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """`mapInPandas` body over (path, content) rows."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield decode_export(path, content)
