"""Raw invoice lines → staging layer.

Incomplete lines are dropped, repeated lines collapse to one, text is tidied,
customer ids are parsed and every line is flagged as return or not and as a
stock item or a service line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import wall_clock
from tillroll.functions.text import (
    clean_country,
    clean_description,
    is_return,
    is_stock_item,
    parse_customer_id,
)
from tillroll.schemas import LINE_COLUMNS, REQUIRED_LINE_COLUMNS, STAGING_COLUMNS


#: About the most lines that one task groups, so that its memory does not grow with the table.
LINES_PER_TASK = 500_000


def deal_out(lines: DataFrame, n_lines: int, *keys: Column | str) -> DataFrame:
    """Bring lines with equal keys together, in as many tasks as `n_lines` lines need.

    A table that the session's cores can take at once is left to adaptive execution, which
    then makes few tasks of a small one.
    """
    tasks = -(-n_lines // LINES_PER_TASK)
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(*keys)
    return lines.repartition(tasks, *keys)


def batch_timestamp(at: dt.datetime | None = None) -> Column:
    """One wall-clock timestamp for a whole write; `localtimestamp` is fixed per query."""
    if at is None:
        return F.localtimestamp()
    return wall_clock(at)


def incomplete_condition(columns: list[str] | None = None) -> Column:
    """True for a line that lacks any required column."""
    cols = REQUIRED_LINE_COLUMNS if columns is None else columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep lines that have an invoice, stock code, time, quantity, price and country.

    A missing description or customer, and zero or negative amounts, stay.
    """
    cond = F.lit(True)
    for c in REQUIRED_LINE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return raw.where(cond)


def deduplicate_lines(raw: DataFrame, n_lines: int | None = None) -> DataFrame:
    """One row per distinct line, comparing the eight business columns as stored.

    NULLs compare equal, and provenance columns are not part of the key, so a
    line exported twice collapses to one.  Repeats share their invoice, so lines
    are dealt out by invoice.  An invoice's lines stay side by side, which
    compresses well, and what follows can group by invoice without another shuffle.
    `n_lines` is about how many lines there are; they are counted if it is not given.
    """
    n = raw.count() if n_lines is None else n_lines
    return deal_out(raw.select(*LINE_COLUMNS), n, "invoice").distinct()


def clean_lines(lines: DataFrame, staged_at: dt.datetime | None = None) -> DataFrame:
    """Tidy text, parse the customer id and add the two line flags and the stage time."""
    return lines.select(
        F.col("invoice"),
        F.col("stock_code"),
        clean_description("description").alias("description"),
        F.col("quantity"),
        F.col("invoice_date"),
        F.col("price"),
        parse_customer_id("customer_id").alias("customer_id"),
        clean_country("country").alias("country"),
        is_return("invoice").alias("is_return"),
        is_stock_item("stock_code").alias("is_stock_item"),
        batch_timestamp(staged_at).alias("staged_at"),
    )


def stage_lines(raw: DataFrame, staged_at: dt.datetime | None = None) -> DataFrame:
    """The staging layer: complete, distinct, cleaned and flagged invoice lines.

    Repeats are removed before cleaning, so lines that differ only in raw text
    (customer '7' against '7.0', or description spacing) both survive.
    """
    # All raw lines are counted, which for a stored table reads file footers only.
    staged = clean_lines(deduplicate_lines(drop_incomplete(raw), raw.count()), staged_at)
    return staged.select(*STAGING_COLUMNS)


def stock_items(staging: DataFrame) -> DataFrame:
    """Product lines only; service lines (postage, fees, adjustments) are left out of the marts."""
    return staging.where(F.col("is_stock_item"))
