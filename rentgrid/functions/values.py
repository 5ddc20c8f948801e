"""Typing of raw text cells, month buckets and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact type for prices, scores and census measures read from text.
DEC = DecimalType(18, 4)
# Wide exact type that computed means are cast to before rounding.
WIDE_DEC = DecimalType(38, 12)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """``''`` becomes NULL; any other text is kept."""
    return F.nullif(_col(c), F.lit(""))


def to_decimal(c) -> Column:
    """Text to decimal(18,4), rounding half away from zero beyond 4 places."""
    return blank_to_null(c).cast(DEC)


def parse_ymd(c) -> Column:
    """Year-month-day text, with or without zero padding, to a date; a blank is NULL."""
    return F.to_date(blank_to_null(c), "yyyy-M-d")


def month_start(c) -> Column:
    """First day of the date's month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")


def round_decimal(c, places: int) -> Column:
    """Round half away from zero on the exact decimal value, kept as a decimal."""
    return F.round(_col(c).cast(WIDE_DEC), places)


def round_half_up(c, places: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as a double."""
    return round_decimal(c, places).cast("double")
