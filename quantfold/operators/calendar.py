"""Trading calendar, instrument ranges and calendar-aligned row grids.

The calendar holds one row per trading date, so it is bounded by the number of
days in the data's span (about 250 a year) whatever the number of symbols; it
is the one table these operators broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import normalize_symbol


def trading_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Every distinct non-null date with its zero-based session number.

    The distinct dates are found with a distributed aggregate; only that small
    result is numbered in order.
    """
    dates = df.select(F.col(date_col).alias("date")).filter(F.col("date").isNotNull()).distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("session"))


def instrument_ranges(df: DataFrame, symbol_col: str = "symbol", date_col: str = "date") -> DataFrame:
    """First and last non-null date per normalized symbol."""
    return (
        df.select(normalize_symbol(F.col(symbol_col)).alias("symbol"), F.col(date_col).alias("date"))
        .filter(F.col("date").isNotNull())
        .groupBy("symbol")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    )


def day_index(calendar: DataFrame) -> DataFrame:
    """Every day of the calendar's span with the last session on or before it and the first on or after it."""
    span = calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    marked = days.join(F.broadcast(calendar), "date", "left")
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    from_ = Window.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    return marked.select(
        "date",
        F.last("session", ignorenulls=True).over(upto).alias("floor_session"),
        F.first("session", ignorenulls=True).over(from_).alias("ceil_session"),
    )


def session_span(
    ranges: DataFrame, calendar: DataFrame, lo_col: str, hi_col: str, lo_strict: bool = False
) -> DataFrame:
    """Add ``lo_session`` and ``hi_session``: the calendar sessions from ``lo_col`` to ``hi_col``.

    ``lo_session`` is the first session dated on or after ``lo_col`` (strictly
    after when ``lo_strict``), ``hi_session`` the last dated on or before
    ``hi_col``.  Dates off the calendar are resolved through the day index, so
    ranges need not start or end on trading dates.
    """
    days = day_index(calendar)
    bounds = calendar.agg(
        F.min("date").alias("_cal_lo"), F.max("date").alias("_cal_hi"), F.max("session").alias("_cal_top")
    )
    lo_days = days.select(F.col("date").alias("_lo_d"), F.col("floor_session").alias("_lo_f"),
                          F.col("ceil_session").alias("_lo_c"))
    hi_days = days.select(F.col("date").alias("_hi_d"), F.col("floor_session").alias("_hi_f"))
    joined = (
        ranges.crossJoin(F.broadcast(bounds))
        .join(F.broadcast(lo_days), F.col(lo_col) == F.col("_lo_d"), "left")
        .join(F.broadcast(hi_days), F.col(hi_col) == F.col("_hi_d"), "left")
    )
    lo, hi = F.col(lo_col), F.col(hi_col)
    if lo_strict:
        lo_session = (
            F.when(lo < F.col("_cal_lo"), F.lit(0))
            .when(lo >= F.col("_cal_hi"), F.col("_cal_top") + 1)
            .otherwise(F.col("_lo_f") + 1)
        )
    else:
        lo_session = (
            F.when(lo < F.col("_cal_lo"), F.lit(0))
            .when(lo > F.col("_cal_hi"), F.col("_cal_top") + 1)
            .otherwise(F.col("_lo_c"))
        )
    hi_session = (
        F.when(hi > F.col("_cal_hi"), F.col("_cal_top"))
        .when(hi < F.col("_cal_lo"), F.lit(-1))
        .otherwise(F.col("_hi_f"))
    )
    return joined.select(
        *ranges.columns, lo_session.cast("int").alias("lo_session"), hi_session.cast("int").alias("hi_session")
    )


def expand_sessions(spans: DataFrame, calendar: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and calendar session from ``lo_session`` to ``hi_session``, with its date.

    Generated with ``sequence`` + ``explode`` and an equi-join to the calendar,
    so the work is proportional to the rows produced.
    """
    rows = spans.filter(F.col("lo_session") <= F.col("hi_session")).select(
        *keys, F.explode(F.sequence("lo_session", "hi_session")).alias("session")
    )
    return rows.join(F.broadcast(calendar.select("date", "session")), "session").select(*keys, "date", "session")


def extend_calendar(calendar: DataFrame, batch: DataFrame, date_col: str = "date") -> DataFrame:
    """Stored calendar plus the batch's distinct dates strictly after its last date.

    Stored sessions keep their numbers; added dates continue the count and are
    flagged ``is_new``.  Earlier unseen batch dates are ignored.
    """
    top = calendar.agg(F.max("date").alias("_last"), F.max("session").alias("_top"))
    fresh = (
        batch.select(F.col(date_col).alias("date")).filter(F.col("date").isNotNull()).distinct()
        .crossJoin(F.broadcast(top))
        .filter(F.col("_last").isNull() | (F.col("date") > F.col("_last")))
    )
    numbered = fresh.select(
        "date",
        (F.coalesce(F.col("_top"), F.lit(-1)) + F.row_number().over(Window.orderBy("date"))).cast("int").alias("session"),
        F.lit(True).alias("is_new"),
    )
    return calendar.select("date", "session", F.lit(False).alias("is_new")).unionByName(numbered)


def date_sessions(calendar: DataFrame, start, end) -> DataFrame:
    """Calendar rows with ``start <= date <= end``."""
    return calendar.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))


def lit_date(value) -> Column:
    return F.lit(value).cast("date")
