"""Symbol and date text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantfold.functions.numbers import strip_space

INDEX_CODE = "SH000300"


def normalize_symbol(c: Column) -> Column:
    """Store key of a symbol: '/' and '\\' become '_', surrounding space trimmed, upper case."""
    return F.upper(strip_space(F.translate(c.cast("string"), "/\\", "__")))


def parse_date(c: Column, freq: str = "day") -> Column:
    """Text or timestamp to a date (a zone-less timestamp for intraday data).

    Malformed text fails the job under ANSI mode.
    """
    if freq == "day":
        return F.to_date(c)
    return F.to_timestamp_ntz(c)


def format_date(c: Column, freq: str = "day") -> Column:
    """Day-resolution text, or second resolution for intraday data."""
    return F.date_format(c, "yyyy-MM-dd" if freq == "day" else "yyyy-MM-dd HH:mm:ss")
