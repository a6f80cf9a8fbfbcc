"""Versioned Parquet tables: a write becomes visible only once it is complete.

Plain Parquet has no transactions, and overwriting a path that the same job
reads destroys it.  Every write therefore goes to a new folder, and a small
version log (one Parquet row per published version) names the folders of the
current version.  Readers follow the newest log row; an interrupted write
leaves an unreferenced folder and the previous version stays current.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("tables", T.StringType()),
    T.StructField("meta", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def written_folder(part: str) -> str:
    """The folder that one write made: ``part`` without its key=value sub-folders."""
    folder = part.rstrip("/")
    while "=" in folder.rpartition("/")[2]:
        folder = folder.rpartition("/")[0]
    return folder


@dataclass
class Version:
    seq: int
    version: str
    tables: dict[str, list[str]]
    meta: dict = field(default_factory=dict)


class VersionedTables:
    """A folder of named tables published together as numbered versions.

    Each table of a version is a list of folders (parts), so an append-only
    change can publish a version that reuses the previous parts and adds one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log_path = f"{self.path}/_versions"

    def versions(self) -> list[Version]:
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).orderBy("seq").collect()
        except Exception as exc:  # no version published yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return [Version(r.seq, r.version, json.loads(r.tables), json.loads(r.meta or "{}")) for r in rows]

    def current(self) -> Version | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def write_part(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None, fmt: str = "parquet", options: dict | None = None) -> str:
        """Write one part of a table to a fresh folder and return its path (not yet published)."""
        part = f"{self.path}/{name}/{_new_id()}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = out.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(part)
        return part

    def publish(self, tables: dict[str, list[str]], meta: dict | None = None) -> Version:
        """Append a log row naming the parts of every table; the version is then current."""
        return self.publish_many([(tables, meta or {})])[-1]

    def publish_many(self, versions: list[tuple[dict[str, list[str]], dict]]) -> list[Version]:
        """Append several versions, in order, with one log write."""
        prev = self.current()
        seq = (prev.seq + 1) if prev else 0
        out = [Version(seq + i, _new_id(), t, m or {}) for i, (t, m) in enumerate(versions)]
        rows = [(v.seq, v.version, json.dumps(v.tables), json.dumps(v.meta), None) for v in out]
        (
            self.spark.createDataFrame(rows, _LOG_SCHEMA)
            .withColumn("committed_at", F.localtimestamp())
            .coalesce(1)
            .write.mode("append")
            .parquet(self.log_path)
        )
        return out

    def read(self, name: str, schema: T.StructType | None = None, version: Version | None = None,
             fmt: str = "parquet") -> DataFrame:
        v = version or self.current()
        if v is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        def reader():
            r = self.spark.read.format(fmt)
            return r.schema(schema) if schema is not None else r

        # Each part is its own partitioned folder, scanned on its own; parts that are
        # key=value sub-folders of one written table are scanned together below it.
        groups: dict[str, list[str]] = {}
        for p in v.tables[name]:
            groups.setdefault(written_folder(p), []).append(p)
        if not groups:
            return self.spark.createDataFrame([], schema)
        scans = []
        for base, paths in groups.items():
            r = reader().option("basePath", base) if paths != [base] else reader()
            scans.append(r.load(paths if len(paths) > 1 else paths[0]))
        out = scans[0]
        for part in scans[1:]:
            out = out.unionByName(part, allowMissingColumns=True)
        return out


def publish_table(spark: SparkSession, path: str, df: DataFrame, name: str = "data",
                  partition_by: list[str] | None = None, sort_by: list[str] | None = None,
                  meta: dict | None = None) -> DataFrame:
    """Write ``df`` as the new current version of a one-table folder and return it read back."""
    vt = VersionedTables(spark, path)
    part = vt.write_part(name, df, partition_by, sort_by)
    v = vt.publish({name: [part]}, meta)
    return vt.read(name, version=v)
