"""A keyed table maintained from a stream: each micro-batch writes the changed keys' new values.

Changed rows of micro-batch ``n`` are written to ``batch_id=n`` with partition
overwrite, so a micro-batch replayed after a restart rewrites the same folder
instead of adding to it.  Readers keep, per key, the row of the greatest batch
id (merge on read).  From time to time the batches before the current one are folded
into one part, so that reads don't go through all batches ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.sources.tables import VersionedTables


class UpsertTable:
    """The table below ``path``; every ``fold_every`` batches, the earlier ones are folded into one."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, fold_every: int = 100):
        self.spark, self.path, self.keys, self.schema, self.fold_every = spark, path.rstrip("/"), keys, schema, fold_every
        self.folded = VersionedTables(spark, f"{self.path}/folded")

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{self.path}/updates")
        )
        if batch_id and batch_id % self.fold_every == 0:
            self.compact(batch_id - 1)

    def compact(self, upto: int) -> None:
        """Fold the batches up to ``upto`` into one part.

        These batches must be complete: a stream that writes a later one never writes them again.
        """
        part = self.folded.write_part("rows", self._newest(upto).drop("batch_id"))
        self.folded.publish({"rows": [part]}, {"upto": upto})

    def _newest(self, upto: int | None = None) -> DataFrame:
        """Each key's newest row with its ``batch_id``, among batches up to ``upto`` if given."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/updates")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise
        if upto is not None:
            rows = rows.filter(F.col("batch_id") <= upto)
        older = [v for v in self.folded.versions() if upto is None or v.meta["upto"] <= upto]
        if older:
            done = older[-1].meta["upto"]
            base = self.folded.read("rows", self.schema, older[-1]).withColumn("batch_id", F.lit(done).cast("long"))
            rows = rows.filter(F.col("batch_id") > done).unionByName(base)
        newest = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1).drop("_n")

    def read(self) -> DataFrame:
        return self._newest().drop("batch_id")


def drain(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
