"""Daily news sentiment maintained from news items arriving as a stream.

The running sum and count per (ts_code, trade_date) live in Spark's
checkpointed state store, so late items (days or weeks after their trade
date) still update their key and nothing is dropped for lateness; a restart
resumes from the checkpoint without counting an item twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions import finite
from quantfold.sources.landings import NEWS_SCORES
from quantfold.streaming.upserts import UpsertTable, drain

SENTIMENT_SCHEMA = T.StructType([
    T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("news_count", T.LongType()),
])


def sentiment_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["ts_code", "trade_date"], SENTIMENT_SCHEMA)


def running_sentiment(items: DataFrame) -> DataFrame:
    """Streaming aggregate of finite scores per exact (ts_code, trade_date)."""
    score = finite(F.col("score"))
    return (
        items.select("ts_code", "trade_date", score.alias("score"))
        .filter(F.col("score").isNotNull())
        .groupBy("ts_code", "trade_date")
        .agg(F.sum("score").alias("score_sum"), F.count("score").alias("news_count"))
    )


def run_sentiment_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every news file available under ``source`` and return the sentiment table.

    Each micro-batch upserts the keys it changed; the call returns when the
    files present at start are processed (``availableNow``).
    """
    reader = spark.readStream.schema(NEWS_SCORES).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = sentiment_table(spark, table_path)
    query = (
        running_sentiment(reader.parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return read_sentiment(table)


def read_sentiment(table: UpsertTable) -> DataFrame:
    return table.read().select(
        "ts_code", "trade_date", (F.col("score_sum") / F.col("news_count")).alias("sentiment"), "news_count"
    )
