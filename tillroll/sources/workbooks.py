"""Spreadsheet workbooks (and ZIP archives of them) → raw rows.

Input is a table of files like `landing_files` (path, content, ...).  Each
workbook is decoded by one task; every sheet's rows are then typed and
accepted per workbook with the same rules as CSV exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import LINE_COLUMNS
from tillroll.sources import csv_cells, xlsx_cells
from tillroll.sources.landing import bad_value, problems, to_raw_rows
from tillroll.sources.shipping import ship_by_value


def decode_workbooks(files: DataFrame, zipped: bool = False) -> DataFrame:
    """Header rows and text records of every sheet of every workbook (or first workbook per archive)."""
    ship_by_value(csv_cells)
    ship_by_value(xlsx_cells)
    body = xlsx_cells.parse_zipped_workbooks if zipped else xlsx_cells.parse_workbooks
    return files.select("path", "content").mapInPandas(body, xlsx_cells.PARSED_SCHEMA)


def workbook_rows(files: DataFrame, zipped: bool = False, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Raw-table rows of all sheets of the acceptable workbooks, tagged with file and sheet.

    A workbook whose sheets lack a column or hold a value that does not type
    loads nothing; an empty sheet contributes nothing and is not an error.
    """
    typed = problems(decode_workbooks(files, zipped))
    per_book = Window.partitionBy("path")
    missing = F.when(F.col("present").isNotNull(), F.size("present") < len(LINE_COLUMNS))
    bad = F.when(F.col("record_number") > 0, bad_value())
    judged = typed.withColumns({"book_missing": F.max(missing).over(per_book), "book_bad": F.max(bad).over(per_book)})
    accepted = judged.where(
        (F.col("record_number") > 0)
        & ~F.coalesce(F.col("book_missing"), F.lit(False))
        & ~F.coalesce(F.col("book_bad"), F.lit(False))
    )
    return to_raw_rows(accepted, F.col("source_file"), F.col("source_sheet"), loaded_at)
