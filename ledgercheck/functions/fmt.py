"""Formatting of values inside violation messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column, decimals: int = 2) -> Column:
    """Grouped money text such as 52,400.00; infinity prints as the sign."""
    return F.format_number(c, decimals)


def dollars(c: Column) -> Column:
    """Whole-dollar text such as $52,400."""
    return F.concat(F.lit("$"), F.format_number(c, 0))


def hhmm(ts: Column) -> Column:
    """UTC time of day as HH:mm."""
    return F.date_format(ts, "HH:mm")


def two_digits(n: int) -> str:
    return f"{n:02d}"
