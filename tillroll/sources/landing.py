"""Landing CSV exports → text records, typed raw rows and a per-file manifest.

`landing_files` holds one row per waiting file (path, arrival time, size,
bytes).  Files are decoded in parallel by `mapInPandas`; everything after the
decoding (typing, rejection of whole files, duplicate detection, counts) is
plain Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import customer_id_text, is_plain_integer
from tillroll.operators.staging import batch_timestamp
from tillroll.schemas import LINE_COLUMNS, RAW_SCHEMA
from tillroll.sources import csv_cells
from tillroll.sources.csv_cells import PARSED_SCHEMA, parse_files
from tillroll.sources.shipping import ship_by_value

TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def suffix_ok(path: Column | None = None) -> Column:
    """Only files whose lower-cased path ends in '.csv' are CSV exports."""
    return F.lower(F.col("path") if path is None else path).endswith(".csv")


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def parse_landing(landing: DataFrame) -> DataFrame:
    """Header row (record 0) and text records of every CSV file, decoded on the executors."""
    ship_by_value(csv_cells)
    files = landing.where(suffix_ok()).select("path", "content")
    return files.mapInPandas(parse_files, PARSED_SCHEMA)


def scan_csv(landing: DataFrame) -> DataFrame:
    """Every data record of every CSV file as text cells under the raw names, numbered from 1."""
    parsed = parse_landing(landing)
    return parsed.where(F.col("record_number") > 0).select("path", "record_number", *LINE_COLUMNS)


def parse_quantity(text: Column) -> Column:
    """Integer quantity, or NULL when the text is not an integer."""
    t = F.trim(text)
    return F.when(is_plain_integer(t), t.try_cast("int"))


def parse_invoice_date(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a wall-clock timestamp, or NULL when malformed or not a real time."""
    parts = [F.regexp_extract(text, TIMESTAMP_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(
        text.rlike(TIMESTAMP_PATTERN) & (parts[5] < 60),
        F.try_make_timestamp_ntz(*parts),
    )


def parse_price(text: Column) -> Column:
    """A decimal that fits decimal(10,4), or NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), t.try_cast("decimal(10,4)"))


def problems(records: DataFrame) -> DataFrame:
    """Typed values plus the first problem of each record, NULL when it has none."""
    q, d, p = (parse_quantity(F.col("quantity")), parse_invoice_date(F.col("invoice_date")),
               parse_price(F.col("price")))
    cust = customer_id_text(F.col("customer_id"))
    reason = (
        F.when(F.col("quantity").isNotNull() & q.isNull(), "bad_quantity")
        .when(F.col("invoice_date").isNotNull() & d.isNull(), "bad_invoice_date")
        .when(F.col("price").isNotNull() & p.isNull(), "bad_price")
        .when(F.col("customer_id").isNotNull() & cust.isNotNull() & ~is_plain_integer(cust), "bad_customer_id")
    )
    return records.withColumns({"q_typed": q, "d_typed": d, "p_typed": p, "reason": reason})


def quarantine_bad_lines(landing: DataFrame) -> DataFrame:
    """Records whose values would fail typing or staging, with the first reason that applies."""
    return (
        problems(scan_csv(landing))
        .where(F.col("reason").isNotNull())
        .select("path", "record_number", "reason", "quantity", "invoice_date", "price", "customer_id")
    )


def file_manifest(landing: DataFrame) -> DataFrame:
    """One row per waiting file: suffix, header style, records, load status and earlier duplicate."""
    parsed = parse_landing(landing)
    typed = problems(parsed.where(F.col("record_number") > 0))
    per_file_records = typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(bad_value()).alias("bad_values")
    )
    headers = parsed.where(F.col("record_number") == 0).select("path", "header", "present")
    w = Window.partitionBy("content_hash").orderBy("modification_time", "path")
    files = landing.select(
        "path",
        "modification_time",
        F.sha2(F.col("content"), 256).alias("content_hash"),
    ).withColumn("first_path", F.first("path").over(w))
    joined = files.join(headers, "path", "left").join(per_file_records, "path", "left")
    ok = suffix_ok()
    style = (
        F.when(~ok, F.lit(None).cast("string"))
        .when(F.array_contains("header", "Invoice"), "export")
        .when(F.array_contains("header", "invoice"), "raw")
        .otherwise("other")
    )
    missing = F.size(F.coalesce("present", F.array())) < len(LINE_COLUMNS)
    status = (
        F.when(~ok, "unsupported_suffix")
        .when(missing, "missing_column")
        .when(F.coalesce("bad_values", F.lit(0)) > 0, "bad_value")
        .otherwise("loadable")
    )
    return joined.select(
        "path",
        ok.alias("suffix_ok"),
        style.alias("header_style"),
        F.when(ok, F.coalesce("records", F.lit(0).cast("long"))).alias("records"),
        status.alias("status"),
        F.when(F.col("first_path") != F.col("path"), F.col("first_path")).alias("duplicate_of"),
    )


def bad_value(typed: Column | None = None) -> Column:
    """A non-NULL quantity, invoice date or price that does not type."""
    return (
        (F.col("quantity").isNotNull() & F.col("q_typed").isNull())
        | (F.col("invoice_date").isNotNull() & F.col("d_typed").isNull())
        | (F.col("price").isNotNull() & F.col("p_typed").isNull())
    )


def typed_rows(landing: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Raw-table rows of the loadable files; a file with a missing column or bad value loads nothing.

    The files are decoded once.  Acceptance is decided per file by a window
    over the file's own rows (its header row says which columns exist), so one
    bad record rejects its whole file without failing the other files' loads.
    """
    typed = problems(parse_landing(landing))
    per_file = Window.partitionBy("path")
    header_missing = F.when(
        F.col("record_number") == 0, F.size(F.col("present")) < len(LINE_COLUMNS)
    )
    record_bad = F.when(F.col("record_number") > 0, bad_value())
    judged = typed.withColumns(
        {
            "file_missing": F.max(header_missing).over(per_file),
            "file_bad": F.max(record_bad).over(per_file),
        }
    )
    accepted = judged.where(
        (F.col("record_number") > 0) & ~F.col("file_missing") & ~F.coalesce(F.col("file_bad"), F.lit(False))
    )
    return to_raw_rows(accepted, base_name(F.col("path")), F.lit("csv"), loaded_at)


def to_raw_rows(typed: DataFrame, source_file: Column, source_sheet: Column,
                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed records in the raw table's layout, tagged with their source and one load time."""
    return typed.select(
        F.col("invoice"),
        F.col("stock_code"),
        F.col("description"),
        F.col("q_typed").alias("quantity"),
        F.col("d_typed").alias("invoice_date"),
        F.col("p_typed").alias("price"),
        F.col("customer_id"),
        F.col("country"),
        source_file.alias("source_file"),
        source_sheet.alias("source_sheet"),
        batch_timestamp(loaded_at).alias("loaded_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])
