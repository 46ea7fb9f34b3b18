"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, rounded down."""
    micros = elapsed_micros(start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def round_even(c: str | Column, places: int) -> Column:
    """Round half to even, returning a double."""
    return F.bround(col_of(c).cast("double"), places).cast("double")


def finite_or_zero(c: str | Column) -> Column:
    """Null, NaN and infinities become 0."""
    c = col_of(c).cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def weekend(ts: str | Column) -> Column:
    """True on Saturday or Sunday (``weekday`` numbers Monday as 0)."""
    return F.weekday(col_of(ts)) >= 5
