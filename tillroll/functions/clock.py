"""Wall-clock timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A `timestamp_ntz` literal with exactly the given wall-clock time.

    `F.lit` on a naive datetime makes a zoned timestamp through the Python
    process's time zone; going through ISO text avoids any zone conversion, so
    comparisons with wall-clock columns hold on every machine.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
