"""Per-file CSV decoding, run inside Spark tasks.

This is the one piece of ingestion Spark cannot express with its own reader:
the export files arrive as binary cells of a table, each with its own header
(two naming styles, any column order, extra columns).  Each task decodes the
files of its partition with Python's `csv` module and emits text cells; all
typing, validation and counting happens afterwards in Spark.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd

from tillroll.schemas import EXPORT_HEADER_MAP, LINE_COLUMNS, NA_TOKENS

_NA = frozenset(NA_TOKENS)

# Output layout of `parse_files`: one header row per file (record_number 0)
# followed by one row per data record.
PARSED_SCHEMA = (
    "path string, record_number bigint, header array<string>, present array<string>, "
    + ", ".join(f"{c} string" for c in LINE_COLUMNS)
)


def cell(text: str | None) -> str | None:
    """A cell's text, or None for an empty cell or an NA token; other text is kept exactly."""
    if text is None or text in _NA:
        return None
    return text


def map_header(header: list[str]) -> dict[str, int]:
    """Raw column name → position; export names are mapped, raw names kept, others dropped."""
    positions: dict[str, int] = {}
    for i, name in enumerate(header):
        raw = EXPORT_HEADER_MAP.get(name, name)
        if raw in LINE_COLUMNS and raw not in positions:
            positions[raw] = i
    return positions


def decode_records(content: bytes) -> Iterator[list[str]]:
    """CSV records of UTF-8 bytes: BOM ignored, LF or CRLF, doubled quotes, quoted line breaks.

    A quote inside an unquoted field is literal.  Blank lines are skipped.  Fields may have any
    length.  A carriage return without a line feed is text; `csv` would end the record there, so a
    character that the file lacks stands for it meanwhile.
    """
    text = bytes(content).decode("utf-8-sig")
    csv.field_size_limit(sys.maxsize)
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = re.sub(r"\r(?!\n)", stand_in, text)
    for record in csv.reader(io.StringIO(text, newline=""), strict=False):
        if record:
            yield [field.replace(stand_in, "\r") for field in record]


def parse_file(path: str, content: bytes) -> pd.DataFrame:
    """The file's header row and records; a file that is not UTF-8 has an empty header only."""
    records = decode_records(content)
    try:
        header = next(records, None)
    except UnicodeDecodeError:
        header = None
    positions = map_header(header or [])
    present = [c for c in LINE_COLUMNS if c in positions]
    rows = [[path, 0, header or [], present] + [None] * len(LINE_COLUMNS)]
    for number, record in enumerate(records, start=1):
        values = []
        for c in LINE_COLUMNS:
            i = positions.get(c)
            values.append(cell(record[i]) if i is not None and i < len(record) else None)
        rows.append([path, number, None, None] + values)
    return pd.DataFrame(rows, columns=["path", "record_number", "header", "present", *LINE_COLUMNS])


def parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """`mapInPandas` body: every (path, content) row becomes its header row and records."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield parse_file(path, content)
