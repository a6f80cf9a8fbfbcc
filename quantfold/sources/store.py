"""The panel store on disk: calendar, instruments and panel published together as versions.

An incremental update only appends panel rows, so its version reuses the
previous panel parts and adds one.  Panel parts have a folder for each bucket of
symbols and year in it: a load for some dates reads these years only, and a repair
rewrites only the buckets of its symbols.  Each version also records the id of the update batch that made it,
which makes replays of the same batch (after a restart) no-ops.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions import normalize_symbol
from quantfold.operators.enrich import STORE_FIELDS
from quantfold.operators.panel import Store, repaired_rows, update_store
from quantfold.sources.tables import Version, VersionedTables, written_folder

CALENDAR_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("session", T.IntegerType())])
INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])
PANEL_KEYS = ["symbol", "date", "session"]
#: Stored panels depend on this number: a store must be built anew to change it.
SYMBOL_BUCKETS = 8


def symbol_bucket(symbol: Column) -> Column:
    return F.pmod(F.xxhash64(symbol), F.lit(SYMBOL_BUCKETS)).cast("int")


def panel_schema(fields: list[str]) -> T.StructType:
    keys = [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()), T.StructField("session", T.IntegerType())]
    return T.StructType(keys + [T.StructField(f, T.DoubleType()) for f in fields] + [T.StructField("year", T.IntegerType())])


class StoreTables:
    """A panel store below one folder.

    The panel holds ``fields`` for each (symbol, session).  Each update adds a part to
    the panel; the update that makes them more than ``max_parts`` also rewrites them
    as one, so that reads stay quick.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 64, fields: list[str] = STORE_FIELDS):
        self.spark, self.path, self.max_parts, self.fields = spark, path, max_parts, list(fields)
        self.tables = VersionedTables(spark, path)

    def current(self) -> Version | None:
        return self.tables.current()

    def read(self, version: Version | None = None) -> Store:
        v = version or self.tables.current()
        if v is None:
            raise FileNotFoundError(f"no store under {self.path}")
        panel = self.tables.read("panel", panel_schema(self.fields), v).select(*PANEL_KEYS, *self.fields, "year")
        return Store(
            self.tables.read("calendar", CALENDAR_SCHEMA, v).select("date", "session"),
            self.tables.read("instruments", INSTRUMENT_SCHEMA, v).select("symbol", "start_date", "end_date"),
            panel.drop("year"),
            panel,
        )

    def _write_panel(self, rows: DataFrame, stored: bool = False) -> str:
        """Write panel rows by folder; ``stored`` rows come from such folders and are written by the tasks that read them."""
        # A folder gets one file, or several of a good size if it is large.  Sorted by
        # session, so that a load for some dates skips most of a large file.
        folders = ["bucket", "year"]
        rows = rows.withColumn("year", F.year("date")).withColumn("bucket", symbol_bucket(F.col("symbol")))
        rows = rows if stored else rows.hint("rebalance", *map(F.col, folders))
        return self.tables.write_part("panel", rows, folders, [*folders, "session", "symbol"])

    def _bucket_folders(self, version: Version) -> dict[str, int | None]:
        """The folders that hold a version's panel, with the bucket of each; None where it isn't split by bucket."""
        buckets = defaultdict(set)
        for file in self.tables.read("panel", panel_schema(self.fields), version).inputFiles():
            if found := re.search("/([^/]+)/bucket=([0-9]+)/", file):
                buckets[found[1]].add(int(found[2]))
        folders = {}
        for part in version.tables["panel"]:
            name = part.rpartition("/")[2]
            if name.startswith("bucket="):
                folders[part] = int(name.removeprefix("bucket="))
            elif name in buckets:
                folders |= {f"{part}/bucket={b}": b for b in sorted(buckets[name])}
            else:
                folders[part] = None
        return folders

    def _write_panel_steps(self, rows: DataFrame) -> str:
        rows = rows.withColumn("year", F.year("date")).repartition("step", "year")
        return self.tables.write_part("panel", rows, partition_by=["step", "year"], sort_by=["step", "year", "session", "symbol"])

    def _write_small(self, name: str, df: DataFrame) -> str:
        return self.tables.write_part(name, df.repartition(1))

    def publish_full(self, store: Store, meta: dict | None = None, extra: dict[str, list[str]] | None = None) -> Store:
        tables = {
            "calendar": [self._write_small("calendar", store.calendar.select("date", "session"))],
            "instruments": [self._write_small("instruments", store.instruments.select("symbol", "start_date", "end_date"))],
            "panel": [self._write_panel(store.panel.select(*PANEL_KEYS, *self.fields))],
            **(extra or {}),
        }
        return self.read(self.tables.publish(tables, meta))

    def apply_update(self, batch: DataFrame, batch_id: str | None = None) -> Store:
        """Apply one batch as an incremental update and publish it; a batch id already applied is skipped."""
        prev = self.tables.current()
        if prev is None:
            raise FileNotFoundError(f"no store under {self.path} to update")
        if batch_id is not None and batch_id in prev.meta.get("batches", []):
            return self.read(prev)
        new_store, added = update_store(self.read(prev), batch, self.fields)
        tables = {
            "calendar": [self._write_small("calendar", new_store.calendar)],
            "instruments": [self._write_small("instruments", new_store.instruments)],
            "panel": prev.tables["panel"] + [self._write_panel(added)],
        }
        batches = prev.meta.get("batches", []) + ([batch_id] if batch_id is not None else [])
        version = self.tables.publish(tables, {**prev.meta, "batches": batches})
        return self.compact() if len(set(map(written_folder, tables["panel"]))) > self.max_parts else self.read(version)

    def apply_repair(self, batch: DataFrame, fields=("open", "close", "high", "low")) -> Store:
        """Repair ``fields`` of the batch's symbols (frozen calendar) and publish a new version.

        Only the buckets of these symbols are read whole and written again; the new version lists
        the other folders as they are.
        """
        prev = self.tables.current()
        touched = {r[0] for r in batch.select(symbol_bucket(normalize_symbol(F.col("symbol")))).distinct().collect()}
        folders = self._bucket_folders(prev)
        same = [folder for folder, bucket in folders.items() if bucket is not None and bucket not in touched]
        open_part = self.read(replace(prev, tables={**prev.tables, "panel": [f for f in folders if f not in same]}))
        kept, rebuilt = repaired_rows(open_part, batch, fields)
        panel = [*same, self._write_panel(kept, stored=True), self._write_panel(rebuilt)]
        whole = self.read(replace(prev, tables={**prev.tables, "panel": panel})).panel
        ranges = whole.groupBy("symbol").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
        tables = {"calendar": prev.tables["calendar"], "instruments": [self._write_small("instruments", ranges)], "panel": panel}
        return self.read(self.tables.publish(tables, prev.meta))

    def compact(self) -> Store:
        """Rewrite the current panel parts as one part (same rows)."""
        prev = self.tables.current()
        store = self.read(prev)
        tables = {**prev.tables, "panel": [self._write_panel(store.panel)]}
        return self.read(self.tables.publish(tables, prev.meta))


def grow_by_date(store: StoreTables, rows: DataFrame, date_col: str = "date") -> Store:
    """Apply ``rows`` one date at a time, in ascending date order, each date its own store version.

    Applying the dates one by one adds, for each symbol with a row on date d,
    the sessions after its end so far up to d; the union over all dates equals
    one update with every row.  So the job computes that single update once,
    tags each added panel row with the date whose batch adds it (the symbol's
    next batch date on or after the row), and writes the added rows, the new
    calendar dates and the per-date instrument ranges each in one job,
    partitioned by that date.  Version k then lists the stored parts plus the
    partitions of dates up to k, and all versions are published in date order
    with one log write.  Cost grows with the rows, not with the number of dates.
    """
    from pyspark.sql import Window

    from quantfold.operators.calendar import instrument_ranges
    from quantfold.operators.panel import incremental_rows

    prev = store.current()
    if prev is None:
        raise FileNotFoundError(f"no store under {store.path} to grow")
    base = store.read(prev)
    batch = rows.withColumnRenamed(date_col, "date").filter(F.col("date").isNotNull())
    batch = batch.checkpoint(eager=True)
    steps = [r[0] for r in batch.select("date").distinct().orderBy("date").collect()]
    if not steps:
        return base
    new_store, added = update_store(base, batch)

    # The batch date that adds each row: the symbol's next incremental batch date on or after it.
    inc_dates = incremental_rows(batch, base.instruments).select("symbol", F.col("date").alias("_d")).distinct()
    marks = added.join(inc_dates.withColumnRenamed("_d", "date").withColumn("_hit", F.lit(1)), ["symbol", "date"], "left")
    ahead = Window.partitionBy("symbol").orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    tagged = marks.withColumn("step", F.first(F.when(F.col("_hit") == 1, F.col("date")), ignorenulls=True).over(ahead))
    panel_part = store._write_panel_steps(tagged.drop("_hit"))

    cal_new = new_store.calendar.join(base.calendar.select("date"), "date", "left_anti").withColumn("step", F.col("date"))
    cal_part = store.tables.write_part("calendar", cal_new.repartition(1), partition_by=["step"])

    # Instrument ranges after each date: stored ranges merged with the batch rows up to it.
    step_df = batch.sparkSession.createDataFrame([(d,) for d in steps], "step date")
    sym_dates = batch.select(normalize_symbol(F.col("symbol")).alias("symbol"), "date").distinct()
    upto = sym_dates.join(F.broadcast(step_df), F.col("date") <= F.col("step")).groupBy("step", "symbol").agg(
        F.min("date").alias("b_start"), F.max("date").alias("b_end"))
    stored = base.instruments.crossJoin(F.broadcast(step_df))
    inst = stored.join(upto, ["step", "symbol"], "full").select(
        "step", "symbol", F.coalesce("start_date", "b_start").alias("start_date"),
        F.greatest("end_date", "b_end").alias("end_date"))
    inst_part = store.tables.write_part("instruments", inst.repartition("step"), partition_by=["step"])

    have_rows = {str(r[0]) for r in tagged.select("step").distinct().collect()}
    have_cal = {str(r[0]) for r in cal_new.select("step").distinct().collect()}
    versions, cal_parts, panel_parts = [], list(prev.tables["calendar"]), list(prev.tables["panel"])
    batches = list(prev.meta.get("batches", []))
    for d in steps:
        key = str(d)
        if key in have_cal:
            cal_parts.append(f"{cal_part}/step={key}")
        if key in have_rows:
            panel_parts.append(f"{panel_part}/step={key}")
        batches.append(f"date={key}")
        versions.append(({"calendar": list(cal_parts), "instruments": [f"{inst_part}/step={key}"],
                          "panel": list(panel_parts)}, {**prev.meta, "batches": list(batches)}))
    return store.read(store.tables.publish_many(versions)[-1])
