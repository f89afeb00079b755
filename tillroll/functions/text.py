"""Cleaning and flag expressions for invoice lines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import SERVICE_CODES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only (not tabs or newlines)."""
    return F.trim(_col(c))


def clean_description(c: Column | str = "description") -> Column:
    """Trim spaces, then turn every run of ASCII whitespace into one space.

    NULL stays NULL and a blank text becomes ''.  Because trimming comes first,
    a leading tab survives as a single leading space.  Non-ASCII characters such
    as the non-breaking space are left alone.
    """
    # Most texts have single spaces only.  Finding that out takes far less time than the pattern.
    text = trim_spaces(c)
    uneven = text.contains("  ")
    for space in "\t\n\x0b\f\r":
        uneven = uneven | text.contains(space)
    return F.when(uneven, F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")).otherwise(text)


def clean_country(c: Column | str = "country") -> Column:
    """Country text with leading and trailing spaces removed."""
    return trim_spaces(c)


def customer_id_text(c: Column | str = "customer_id") -> Column:
    """Customer text ready for integer parsing: trimmed, '' as NULL, one trailing '.0' removed."""
    trimmed = trim_spaces(c)
    whole = F.when(trimmed.endswith(".0"), F.left(trimmed, F.length(trimmed) - 2)).otherwise(trimmed)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(whole)


def is_plain_integer(text: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits that fits an int."""
    return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("int").isNotNull()


def parse_customer_id(c: Column | str = "customer_id") -> Column:
    """Strict integer parse of a customer id; a value that does not parse fails the job."""
    text = customer_id_text(c)
    number = text.try_cast("int")
    # A number that reads the same when written out again needs no test by pattern.
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(
        F.when((number.cast("string") == text) | is_plain_integer(text), number).otherwise(
            F.raise_error(F.concat(F.lit("unparseable customer_id: "), _col(c))).cast("int")
        )
    )


def is_return(c: Column | str = "invoice") -> Column:
    """A line is a return when its untrimmed invoice starts with an upper-case 'C'."""
    return _col(c).startswith("C")


def is_stock_item(c: Column | str = "stock_code", service_codes: list[str] | None = None) -> Column:
    """False exactly when the trimmed, upper-cased code is a service code."""
    codes = SERVICE_CODES if service_codes is None else service_codes
    return ~F.trim(F.upper(_col(c))).isin(codes)


def sale_date(c: Column | str = "invoice_date") -> Column:
    """Calendar day of a wall-clock invoice time, with no time-zone shift."""
    return F.to_date(_col(c))
