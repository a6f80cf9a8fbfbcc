"""Column functions for vendor numbers, safe arithmetic and storage rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Unicode white space (ASCII controls, no-break and ideographic spaces) trimmed from cell edges.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Trim surrounding white space of any kind (a character-set trim, no regular expression)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def finite(x: Column) -> Column:
    """``x`` when it is a finite double, else NULL (NaN and infinities become NULL)."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def vendor_number(c: Column, fill: float | None = 0.0) -> Column:
    """Parse a vendor text cell to a double.

    A cell whose trimmed text is a finite decimal number gives that value; NULL,
    blank, '-', 'NaN', infinities and any other text give ``fill`` (0.0 by
    default, ``None`` keeps NULL).
    """
    text = strip_space(c.cast("string"))
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value).otherwise(F.lit(None if fill is None else float(fill)).cast("double"))


def is_valid_number(c: Column) -> Column:
    """True when the cell parses to a finite number under :func:`vendor_number`."""
    return vendor_number(c, fill=None).isNotNull()


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b``; NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(a, b)


def round6(x: Column) -> Column:
    """Round half up to six decimals: floor(x * 1e6 + 0.5) / 1e6."""
    return F.floor(x * F.lit(1e6) + F.lit(0.5)) / F.lit(1e6)


def to_float32(x: Column) -> Column:
    """Round a double to the store's single precision, returned as a double."""
    return x.cast("float").cast("double")


def if_else(cond: Column, a, b) -> Column:
    """Conditional where a NULL comparison takes the else branch."""
    return F.when(cond, a).otherwise(b)
