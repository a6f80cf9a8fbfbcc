"""Streaming jobs over a landing folder: each landing table file is a source that new files join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.session import job_dir
from quantfold.streaming.alphas import run_alpha_stream
from quantfold.streaming.news import run_sentiment_stream
from quantfold.streaming.snapshots import run_snapshot_stream


def news_sentiment_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily news sentiment maintained from the news landing stream, late items included."""
    base = out or job_dir(spark, "news-stream")
    return run_sentiment_stream(spark, root, f"{base}/table", f"{base}/checkpoint", glob="news_scores*.parquet")


def alpha_scores_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-key maxima of the two strategies' scores maintained from the alpha landing stream."""
    base = out or job_dir(spark, "alpha-stream")
    return run_alpha_stream(spark, root, f"{base}/table", f"{base}/checkpoint", glob="strategy_alphas*.parquet")


def snapshot_stream_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Snapshot landings loaded from a stream, a load date at most once, restart-safe."""
    base = out or job_dir(spark, "snapshot-stream")
    return run_snapshot_stream(spark, root, f"{base}/bars", f"{base}/checkpoint", glob="spot_snapshots*.parquet")
