"""Export files of every format, decoded once, with a verdict for each file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import LINE_COLUMNS
from tillroll.sources import csv_cells, export_cells, xlsx_cells
from tillroll.sources.landing import bad_value, problems, to_raw_rows
from tillroll.sources.shipping import ship_by_value


class UnsupportedFile(ValueError):
    """A file whose suffix is none of .csv, .xlsx and .zip."""


def decode_files(files: DataFrame) -> DataFrame:
    """Typed records of every CSV file, workbook and zipped workbook, each file decoded by one task.

    The format goes by the lower-cased suffix.  Store the result before reading it more than once.
    """
    for module in (csv_cells, xlsx_cells, export_cells):
        ship_by_value(module)
    cells = files.select("path", "content").mapInPandas(export_cells.decode_exports, export_cells.DECODED_SCHEMA)
    return problems(cells)


def file_verdicts(decoded: DataFrame) -> DataFrame:
    """(path, reason) of every file; a file with a reason loads nothing.

    Records are counted where they are, so a large file sends one row from each task.
    """
    incomplete = F.col("present").isNotNull() & (F.size("present") < len(LINE_COLUMNS))
    judged = decoded.groupBy("path").agg(
        F.max("problem").alias("problem"),
        F.bool_or(incomplete).alias("incomplete"),
        F.bool_or((F.col("record_number") > 0) & bad_value()).alias("bad"),
    )
    reason = F.when(F.col("problem").isNotNull(), F.col("problem"))
    return judged.select("path", reason.when(F.col("incomplete"), "missing_column").when(F.col("bad"), "bad_value").alias("reason"))


def accepted_rows(decoded: DataFrame, verdicts: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Raw-table rows of all files without a reason against them."""
    rejected = verdicts.where("reason IS NOT NULL").select("path")
    records = decoded.where("record_number > 0").join(rejected, "path", "left_anti")
    return to_raw_rows(records, F.col("source_file"), F.col("source_sheet"), loaded_at)


def load_report(decoded: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows loaded from each sheet, empty sheets included, each rejected file's reason, and the total."""
    nothing, text = F.lit(0).cast("long"), F.lit(None).cast("string")
    sheets = decoded.groupBy("path", "source_sheet").agg(F.count_if(F.col("record_number") > 0).alias("rows_loaded"))
    loaded = sheets.join(verdicts.where("reason IS NULL"), "path").select(
        "path", "source_sheet", F.lit("loaded").alias("status"), "rows_loaded", "reason"
    )
    rejected = verdicts.where("reason IS NOT NULL").select(
        "path", text.alias("source_sheet"), F.lit("rejected").alias("status"), nothing.alias("rows_loaded"), "reason"
    )
    total = loaded.agg(F.coalesce(F.sum("rows_loaded"), nothing).alias("rows_loaded")).select(
        text.alias("path"), text.alias("source_sheet"), F.lit("total").alias("status"), "rows_loaded", text.alias("reason")
    )
    return loaded.unionByName(rejected).unionByName(total)


def scan_source(files: DataFrame, loaded_at: dt.datetime | None = None, strict: bool = True) -> DataFrame:
    """Raw rows of CSV exports and workbooks.  With `strict`, a file of any other format fails the job."""
    if strict:
        known = F.lower("path").rlike(r"\.(csv|xlsx|zip)\z")
        bad = [r["path"] for r in files.where(~known).select("path").take(5)]
        if bad:
            raise UnsupportedFile(f"unsupported file type: {', '.join(bad)}")
    decoded = decode_files(files)
    return accepted_rows(decoded, file_verdicts(decoded), loaded_at)
