"""Landing tables as they arrive from the vendor jobs, read with explicit schemas.

Vendor quote cells stay text so that codes keep their leading zeros and junk
cells reach the number parser; everything else carries its real type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _TS, _F, _I, _L = T.StringType(), T.DateType(), T.TimestampNTZType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SPOT_SNAPSHOTS = _schema(
    ("load_date", _D), ("fetched_at", _TS), ("code", _S), ("name", _S), ("latest_price", _S), ("change_pct", _S),
    ("change_amt", _S), ("volume", _S), ("amount", _S), ("amplitude", _S), ("high", _S), ("low", _S),
    ("today_open", _S), ("prev_close", _S), ("volume_ratio", _S), ("turnover_rate", _S),
)
HISTORY_BARS = _schema(
    ("requested_code", _S), ("fetched_at", _TS), ("date", _S), ("open", _S), ("close", _S), ("high", _S),
    ("low", _S), ("volume", _S), ("amount", _S), ("amplitude", _S), ("change_pct", _S), ("change_amt", _S),
    ("turnover_rate", _S),
)
INDEX_BARS = _schema(
    ("date", _D), ("open", _F), ("high", _F), ("low", _F), ("close", _F), ("volume", _F), ("fetched_at", _TS),
)
NEWS_SCORES = _schema(
    ("ts_code", _S), ("trade_date", _D), ("score", _F), ("published_at", _TS), ("title", _S), ("source", _S),
)
STRATEGY_ALPHAS = _schema(
    ("ts_code", _S), ("trade_date", _D), ("strategy_name", _S), ("alpha_score", _F), ("computed_at", _TS),
)
BACKFILL_REQUESTS = _schema(
    ("request_id", _L), ("code", _S), ("requested_at", _TS), ("start_date", _S), ("end_date", _S), ("adjust", _S),
)
RUN_CONFIGS = _schema(
    ("run_id", _S), ("created_at", _TS), ("label", _S), ("k", _I), ("delay", _I), ("limit_move", _F),
    ("fill_price", _S), ("cost_rate", _F), ("capital", _F), ("train_start", _D), ("train_end", _D),
    ("test_start", _D), ("test_end", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "spot_snapshots": SPOT_SNAPSHOTS,
    "history_bars": HISTORY_BARS,
    "index_bars": INDEX_BARS,
    "news_scores": NEWS_SCORES,
    "strategy_alphas": STRATEGY_ALPHAS,
    "backfill_requests": BACKFILL_REQUESTS,
    "run_configs": RUN_CONFIGS,
}


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table below ``root`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(landing_path(root, name))


class Landings:
    """Lazy accessors for the landing tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_landing(self.spark, self.root, name)
        raise AttributeError(name)
