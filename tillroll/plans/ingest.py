"""Loading export files into the raw table: safe, append and replace modes.

Every mode writes the new rows as one new folder of the raw table and publishes it together with the
load report, so a failed load never leaves the table empty, half written or without its report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tillroll.plans.scratch import stored
from tillroll.plans.store import LayerStore
from tillroll.schemas import RAW_TABLE
from tillroll.sources.files import accepted_rows, decode_files, file_verdicts, load_report

LOAD_REPORT_TABLE = "raw.load_report"
MODES = ("safe", "append", "replace")


class RawTableNotEmpty(RuntimeError):
    """Safe mode refuses to load into a raw table that already has rows."""


def load_files(store: LayerStore, files: DataFrame, mode: str = "safe", loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load all acceptable files of (path, content, ...) into the raw table; returns the stored report.

    safe: only into a missing or empty table, otherwise raise and change nothing.
    append: add the rows unchecked; repeated lines are removed later by staging.
    replace: swap the old contents for the new rows in one step.

    Each file is decoded once.  Its verdict, its rows and its line of the report come from the same
    stored records.
    """
    _check_mode(store, mode)
    decoded = stored(decode_files(files), "decoded_exports")
    verdicts = stored(file_verdicts(decoded), "file_verdicts")
    with store.together():
        load_rows(store, accepted_rows(decoded, verdicts, loaded_at), mode)
        store.write(load_report(decoded, verdicts), LOAD_REPORT_TABLE)
    return store.read(LOAD_REPORT_TABLE)


def load_rows(store: LayerStore, rows: DataFrame, mode: str = "safe") -> DataFrame:
    """Write typed raw rows as one new folder and publish it by the mode; returns the new rows."""
    _check_mode(store, mode)
    part = store.write_part(rows, RAW_TABLE)
    kept = store.parts(RAW_TABLE) if mode == "append" else None
    store.publish({RAW_TABLE: [*(kept or []), part]})
    return store.spark.read.parquet(part)


def _check_mode(store: LayerStore, mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {', '.join(MODES)}")
    if mode == "safe" and store.exists(RAW_TABLE) and not store.read(RAW_TABLE).isEmpty():
        raise RawTableNotEmpty(f"{RAW_TABLE} already has rows; use append or replace")
