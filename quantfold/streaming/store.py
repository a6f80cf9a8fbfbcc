"""The panel store kept current from enriched bars arriving as a stream.

Each micro-batch is one incremental store update published as a new store
version; the version records the micro-batch id, so a micro-batch replayed
after a restart is recognised and skipped.  The stream's own progress is in
its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quantfold.operators.enrich import STORE_FIELDS
from quantfold.sources.store import StoreTables
from quantfold.streaming.upserts import drain

ENRICHED_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f, T.DoubleType()) for f in STORE_FIELDS]
)


def run_store_update_stream(
    spark: SparkSession, source: str, store: StoreTables, checkpoint: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every enriched-bar file available under ``source`` to ``store``; returns the final panel."""
    reader = spark.readStream.schema(ENRICHED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    stream = f"stream-{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply_update(batch, batch_id=f"{stream}-{batch_id}")

    query = (
        reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply).trigger(availableNow=True).start()
    )
    drain(query)
    return store.read().panel
