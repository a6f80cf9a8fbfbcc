"""Per-key strategy alpha scores maintained from alpha rows arriving as a stream.

Each key keeps the maximum finite score per strategy, which does not depend on
arrival order, so recomputations arriving days later still count.  The maxima
live in the checkpointed state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.operators.enrich import STRATEGY_COLUMNS, strategy_scores
from quantfold.sources.landings import STRATEGY_ALPHAS
from quantfold.streaming.upserts import UpsertTable, drain

ALPHA_SCHEMA = T.StructType([
    T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("sector_score", T.DoubleType()), T.StructField("total_score", T.DoubleType()),
])


def alpha_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["ts_code", "trade_date"], ALPHA_SCHEMA)


def run_alpha_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every alpha file available under ``source`` and return the per-key score table."""
    reader = spark.readStream.schema(STRATEGY_ALPHAS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = alpha_table(spark, table_path)
    query = (
        strategy_scores(reader.parquet(source), STRATEGY_COLUMNS)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return table.read()
