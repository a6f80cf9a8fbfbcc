"""Window helpers over the calendar-aligned panel.

Every window is partitioned by symbol and ordered by session.  Because the
panel holds one row per calendar session within a symbol's range, row offsets
count calendar sessions: a suspension is a NULL row, not a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_symbol(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*extra_keys, "symbol").orderBy("session")


def trailing(n: int, *extra_keys: str) -> WindowSpec:
    """This session and the ``n - 1`` before it."""
    return by_symbol(*extra_keys).rowsBetween(-(n - 1), 0)


def ref(c: Column, n: int, *extra_keys: str) -> Column:
    """Value ``n`` sessions ago; a negative ``n`` looks ahead."""
    w = by_symbol(*extra_keys)
    return F.lag(c, n).over(w) if n >= 0 else F.lead(c, -n).over(w)


def rolling_mean(c: Column, n: int, *extra_keys: str) -> Column:
    """Mean over ``n`` sessions; partial windows count and NULLs are skipped."""
    return F.avg(c).over(trailing(n, *extra_keys))


def rolling_std(c: Column, n: int, *extra_keys: str) -> Column:
    """Sample standard deviation over ``n`` sessions; NULL under two values."""
    return F.stddev_samp(c).over(trailing(n, *extra_keys))
