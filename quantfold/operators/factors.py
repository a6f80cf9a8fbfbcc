"""The eight shake-out factors and the forward labels, as Column expressions over the panel.

All windows share one specification (per symbol, by session), so a whole
factor matrix plans as one exchange and one window operator.  Extra partition
keys (for example ``run_id``) may be passed through ``keys``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE, ref, rolling_mean, rolling_std, safe_ratio

FACTOR_NAMES = [
    "amplitude", "lower_shadow_ratio", "turnover", "turnover_ratio_5d",
    "vol_shrink_20d", "return_20d", "volatility_20d", "rsi_sim_14",
]
LABEL_NAMES = ["label_max_ret", "label_class", "label_next_ret"]

c = F.col


def amplitude(*keys: str) -> Column:
    """Day's range over the previous session's close."""
    return safe_ratio(c("high") - c("low"), ref(c("close"), 1, *keys))


def lower_shadow_ratio(*keys: str) -> Column:
    """Bottom of the candle body minus the low, over the close."""
    body_low = F.when(c("open") < c("close"), c("open")).otherwise(c("close"))
    return safe_ratio(body_low - c("low"), c("close"))


def turnover(*keys: str) -> Column:
    """Turnover in percent, as stored."""
    return c("turnover")


def turnover_ratio_5d(*keys: str) -> Column:
    return safe_ratio(c("turnover"), rolling_mean(c("turnover"), 5, *keys))


def vol_shrink_20d(*keys: str) -> Column:
    return safe_ratio(c("volume"), rolling_mean(c("volume"), 20, *keys))


def return_20d(*keys: str) -> Column:
    return safe_ratio(c("close"), ref(c("close"), 20, *keys)) - 1


def volatility_20d(*keys: str) -> Column:
    """Coefficient of variation of the close over 20 sessions."""
    return safe_ratio(rolling_std(c("close"), 20, *keys), rolling_mean(c("close"), 20, *keys))


def rsi_sim_14(*keys: str) -> Column:
    """Share of up sessions over 14 sessions, divided by 14 once more (gaps count as down)."""
    up = F.when(c("close") > c("open"), 1.0).otherwise(0.0)
    return rolling_mean(up, 14, *keys) / 14


def label_max_ret(*keys: str) -> Column:
    """Next session's high over today's close, minus one."""
    return safe_ratio(ref(c("high"), -1, *keys), c("close")) - 1


def label_class(threshold: float = 0.04, *keys: str) -> Column:
    """1 when ``label_max_ret`` is strictly above ``threshold``; NULL counts as 0."""
    return F.when(label_max_ret(*keys) > threshold, 1).otherwise(0).cast("int")


def label_next_ret(*keys: str) -> Column:
    """Next session's close-to-close return."""
    return safe_ratio(ref(c("close"), -1, *keys), c("close")) - 1


FACTORS: dict[str, Callable[..., Column]] = {
    "amplitude": amplitude,
    "lower_shadow_ratio": lower_shadow_ratio,
    "turnover": turnover,
    "turnover_ratio_5d": turnover_ratio_5d,
    "vol_shrink_20d": vol_shrink_20d,
    "return_20d": return_20d,
    "volatility_20d": volatility_20d,
    "rsi_sim_14": rsi_sim_14,
}
LABELS: dict[str, Callable[..., Column]] = {
    "label_max_ret": label_max_ret,
    "label_class": lambda *keys: label_class(0.04, *keys),
    "label_next_ret": label_next_ret,
}


def feature_matrix(
    panel: DataFrame,
    features: dict[str, Column] | list[str] = FACTOR_NAMES,
    labels: dict[str, Column] | list[str] = (),
    keep: list[str] = ("symbol", "date", "session"),
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Evaluate named factor and label columns over the panel in one projection.

    ``features`` and ``labels`` are names of the built-in definitions or a
    mapping of name to any Column, which is the extension point for new factors.
    """
    def resolve(spec, table):
        if isinstance(spec, dict):
            return list(spec.items())
        return [(name, table[name](*keys)) for name in spec]

    cols = [F.col(k) for k in keep] + [
        col.alias(name) for name, col in resolve(features, FACTORS) + resolve(labels, LABELS)
    ]
    return panel.select(*cols)


def without_index(df: DataFrame, code: str = INDEX_CODE) -> DataFrame:
    return df.filter(F.col("symbol") != F.lit(code))
