"""Column-level building blocks: vendor numbers, symbols, dates and panel windows."""

from quantfold.functions.numbers import (
    DECIMAL_PATTERN,
    finite,
    if_else,
    is_valid_number,
    round6,
    safe_ratio,
    strip_space,
    to_float32,
    vendor_number,
)
from quantfold.functions.symbols import INDEX_CODE, format_date, normalize_symbol, parse_date
from quantfold.functions.windows import by_symbol, ref, rolling_mean, rolling_std, trailing

__all__ = [
    "DECIMAL_PATTERN", "INDEX_CODE", "by_symbol", "finite", "format_date", "if_else", "is_valid_number",
    "normalize_symbol", "parse_date", "ref", "rolling_mean", "rolling_std", "round6", "safe_ratio",
    "strip_space", "to_float32", "trailing", "vendor_number",
]
