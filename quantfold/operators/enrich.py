"""Join bars with news sentiment and strategy alpha scores for the panel store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions import finite

STORE_FIELDS = [
    "open", "close", "high", "low", "volume", "amount", "factor", "turnover", "sentiment", "sector_score", "total_score",
]
ENRICHED_COLUMNS = ["symbol", "date", *STORE_FIELDS]

# The two strategies whose scores are exported, and the columns they fill.
STRATEGY_COLUMNS = {"sector_rotation_v1": "sector_score", "multi_factor_v1": "total_score"}


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Mean of the finite news scores per exact (ts_code, trade_date), with their count.

    Partial aggregation runs before the shuffle, so a very popular code costs
    one row per task, not one per item.
    """
    score = finite(F.col("score"))
    return (
        news.select("ts_code", "trade_date", score.alias("score"))
        .filter(F.col("score").isNotNull())
        .groupBy("ts_code", "trade_date")
        .agg(F.avg("score").alias("sentiment"), F.count("score").alias("news_count"))
    )


def strategy_scores(alphas: DataFrame, strategies: dict[str, str] = STRATEGY_COLUMNS) -> DataFrame:
    """One row per (ts_code, trade_date) with each strategy's largest finite score.

    Both strategies come from a single scan and one conditional aggregate;
    repeats and recomputations collapse to their maximum.
    """
    score = finite(F.col("alpha_score"))
    rows = alphas.filter(F.col("strategy_name").isin(list(strategies))).select(
        "ts_code", "trade_date", "strategy_name", score.alias("alpha_score")
    ).filter(F.col("alpha_score").isNotNull())
    aggs = [
        F.max(F.when(F.col("strategy_name") == F.lit(name), F.col("alpha_score"))).alias(col)
        for name, col in strategies.items()
    ]
    return rows.groupBy("ts_code", "trade_date").agg(*aggs)


def enrich_bars(bars: DataFrame, sentiment: DataFrame, scores: DataFrame) -> DataFrame:
    """Bars left-joined to sentiment and scores on exact (ts_code, trade_date), conformed for the store.

    Both right sides are unique on the key, so every bar row appears once.
    Missing sentiment, scores and turnover become 0; ``factor`` is 1.0.
    """
    joined = (
        bars.join(sentiment.select("ts_code", "trade_date", "sentiment"), ["ts_code", "trade_date"], "left")
        .join(scores.select("ts_code", "trade_date", "sector_score", "total_score"), ["ts_code", "trade_date"], "left")
    )
    return conform_export(joined)


def conform_export(df: DataFrame) -> DataFrame:
    """Rename bar columns to the store's names and types, filling absent values."""
    cols = set(df.columns)

    def opt(name: str):
        return F.col(name) if name in cols else F.lit(None)

    return df.select(
        F.col("ts_code").cast("string").alias("symbol"),
        F.col("trade_date").cast("date").alias("date"),
        F.col("open").cast("double").alias("open"),
        F.col("close").cast("double").alias("close"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("vol").cast("double").alias("volume"),
        F.col("amount").cast("double").alias("amount"),
        F.lit(1.0).alias("factor"),
        F.coalesce(opt("turnover_rate").cast("double"), F.lit(0.0)).alias("turnover"),
        F.coalesce(opt("sentiment").cast("double"), F.lit(0.0)).alias("sentiment"),
        F.coalesce(opt("sector_score").cast("double"), F.lit(0.0)).alias("sector_score"),
        F.coalesce(opt("total_score").cast("double"), F.lit(0.0)).alias("total_score"),
    )
