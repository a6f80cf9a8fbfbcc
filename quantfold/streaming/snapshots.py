"""Snapshot landings loaded from a stream into the bar table, each load date at most once.

A micro-batch may hold several landings (rows sharing ``fetched_at``).  A
landing loads when it is the earliest of its load date in the batch and no
earlier micro-batch loaded that date; rows of a landing that already loaded
(one split across micro-batches) load too.  Loaded bars and the loaded
(load_date, fetched_at) pairs are written under the micro-batch id with
partition overwrite, and only earlier batch ids count as "already loaded", so
a replayed micro-batch reproduces its own output instead of skipping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.operators.ingest import BAR_COLUMNS, bar_schema, snapshot_bars
from quantfold.sources.landings import SPOT_SNAPSHOTS
from quantfold.streaming.upserts import drain

_LANDINGS = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])


class StreamBarTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def landings(self) -> DataFrame:
        return self._read("landings", _LANDINGS)

    def bars(self) -> DataFrame:
        schema = bar_schema().add("batch_id", T.LongType())
        return self._read("bars", schema).select(*BAR_COLUMNS)

    def _write(self, name: str, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{self.path}/{name}")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            earlier = self.landings().filter(F.col("batch_id") < batch_id).select("load_date", "fetched_at")
            in_batch = rows.select("load_date", "fetched_at").distinct()
            resumed = in_batch.join(earlier, ["load_date", "fetched_at"], "left_semi")
            fresh = (
                in_batch.join(earlier.select("load_date").distinct(), "load_date", "left_anti")
                .groupBy("load_date").agg(F.min("fetched_at").alias("fetched_at"))
            )
            loading = resumed.unionByName(fresh).persist()
            bars = snapshot_bars(rows.join(loading, ["load_date", "fetched_at"], "left_semi")).select(*BAR_COLUMNS)
            self._write("bars", bars, batch_id)
            self._write("landings", loading, batch_id)
            loading.unpersist()
        finally:
            rows.unpersist()


def run_snapshot_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every snapshot file available under ``source``; returns the bar table."""
    reader = spark.readStream.schema(SPOT_SNAPSHOTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = StreamBarTable(spark, table_path)
    query = (
        reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(table.apply).trigger(availableNow=True).start()
    )
    drain(query)
    return table.bars()
