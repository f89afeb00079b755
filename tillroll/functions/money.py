"""Exact decimal and integer arithmetic for money and counts.

Money never passes through a double.  Sums run at full decimal scale and are
rounded once, half away from zero, when stored.  Narrowing to the declared
column type fails loudly on overflow whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Exact quantity × price; an int times decimal(10,4) gives decimal(21,4)."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def checked_decimal(c: Column | str, precision: int, scale: int, name: str) -> Column:
    """Round half away from zero to `scale` places; fail if it overflows decimal(precision, scale)."""
    rounded = F.round(_col(c), scale)
    limit = F.lit(str(10 ** (precision - scale))).cast("decimal(38,0)")
    return F.when(
        F.abs(rounded) >= limit,
        F.raise_error(F.lit(f"{name} overflows decimal({precision},{scale})")),
    ).otherwise(rounded).cast(f"decimal({precision},{scale})")


def checked_int(c: Column | str, name: str) -> Column:
    """Narrow a long to int, failing instead of wrapping on overflow."""
    v = _col(c)
    return F.when(
        (v > 2147483647) | (v < -2147483648),
        F.raise_error(F.lit(f"{name} overflows int")),
    ).otherwise(v).cast("int")


def div_round_half_away(num: Column, den: Column) -> Column:
    """Integer num / den rounded half away from zero; NULL when den is 0.

    Both arguments are integers.  The quotient is formed with integer division,
    (2|n| + |d|) div 2|d|, so it is exact for any magnitudes whose doubled
    numerator fits a long.  A decimal division would first round at a fixed
    scale and could then round a second time the wrong way.
    """
    n = num.cast("long")
    d = den.cast("long")
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(
        F.signum(n).cast("long") * F.signum(d).cast("long") * magnitude
    )


def cents(c: Column | str) -> Column:
    """A decimal with two places as a whole number of cents (long)."""
    return (_col(c) * 100).cast("long")


def from_units(units: Column, scale: int, precision: int) -> Column:
    """A long count of 10^-scale units as decimal(precision, scale), exactly."""
    step = F.lit(10**-scale if scale else 1).cast(f"decimal({scale + 1},{scale})")
    return (units.cast("decimal(20,0)") * step).cast(f"decimal({precision},{scale})")
