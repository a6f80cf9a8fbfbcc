"""Loading jobs: landings to the bar table, and the reports printed around them."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators.audits import (
    backfill_summary,
    duplicate_bar_keys as duplicates_of,
    history_revisions as revisions_of,
    refetch_worklist as worklist_of,
    snapshot_universe as universe_of,
    vendor_junk_audit as junk_of,
)
from quantfold.operators.enrich import daily_sentiment, strategy_scores
from quantfold.operators.ingest import (
    BAR_COLUMNS,
    bar_counts_by_date as counts_of,
    latest_index_bars,
    load_requested_history,
    load_snapshots,
    reload_history,
    replace_code,
    replay_landings,
    with_month,
)
from quantfold.plans.common import Pipeline
from quantfold.report import say
from quantfold.session import job_dir
from quantfold.sources.landings import Landings
from quantfold.sources.tables import VersionedTables, publish_table



def write_bars(tables: VersionedTables, bars: DataFrame) -> str:
    """Write ``bars`` by month as a part of ``tables``, not yet published; return its path."""
    return tables.write_part("bars", with_month(bars), partition_by=["month"], sort_by=["ts_code", "trade_date"])


class BarTable:
    """The daily bar table: Parquet partitioned by month, published as versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.tables = spark, VersionedTables(spark, path)

    def read(self) -> DataFrame:
        if self.tables.current() is None:
            from quantfold.operators.ingest import empty_bars

            return empty_bars(self.spark)
        from quantfold.operators.ingest import bar_schema

        schema = bar_schema().add("month", "string")
        return self.tables.read("bars", schema=schema).select(*BAR_COLUMNS)

    def publish(self, bars: DataFrame, meta: dict | None = None, append: bool = False) -> DataFrame:
        """Write ``bars`` as a new part; with ``append`` the previous parts stay in the new version."""
        part = write_bars(self.tables, bars)
        prev = self.tables.current()
        parts = (prev.tables["bars"] if (append and prev) else []) + [part]
        self.tables.publish({"bars": parts}, meta)
        return self.read()

    def row_count(self) -> int:
        return self.read().count()


def snapshot_daily_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the first landing of every load date not yet in the bar table; log the table's row count."""
    table = BarTable(spark, out or job_dir(spark, "bars"))
    existing = table.read()
    loaded = load_snapshots(Landings(spark, root).spot_snapshots, existing.select("trade_date"))
    loaded = loaded.checkpoint(eager=True)
    table.publish(loaded, append=True)
    say("bar table rows after snapshot load: %d", table.row_count())
    return loaded


def history_backfill_reload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the whole bar table with each code's newest history fetch (published when complete)."""
    table = BarTable(spark, out or job_dir(spark, "bars"))
    return table.publish(reload_history(Landings(spark, root).history_bars))


def requested_history_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the bar table with the history that was requested: its codes, within each request's dates."""
    L = Landings(spark, root)
    table = BarTable(spark, out or job_dir(spark, "bars"))
    bars = table.publish(load_requested_history(L.history_bars, L.backfill_requests))
    asked = L.backfill_requests.select("code").distinct()
    loaded = asked.join(bars.select(F.col("ts_code").alias("code")), "code", "left_semi")
    say("%d of %d requested codes loaded", loaded.count(), asked.count())
    return bars


def refetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose history must be downloaded again: never loaded, or with prices that no longer join up."""
    p = Pipeline(spark, root)
    return worklist_of(p.bars, p.landings.spot_snapshots, p.landings.history_bars)


def benchmark_index_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete every index bar and insert the newest index landing; returns the index rows."""
    table = BarTable(spark, out or job_dir(spark, "bars"))
    fresh = latest_index_bars(Landings(spark, root).index_bars)
    bars = table.publish(replace_code(table.read(), fresh).checkpoint(eager=True))
    return bars.filter(F.col("ts_code") == "SH000300")


def stock_daily_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay every landing in arrival order into the bar table of stocks and the index.

    The published version records the newest event time it includes; a build
    that resumes from it applies only later landings on top of it.
    """
    L = Landings(spark, root)
    table = BarTable(spark, out or job_dir(spark, "bars"))
    prev = table.tables.current()
    hist, idx, snap = L.history_bars, L.index_bars, L.spot_snapshots
    base = None
    if prev is not None and "applied_through" in prev.meta:
        mark = F.lit(prev.meta["applied_through"]).cast("timestamp_ntz")
        hist, idx, snap = (d.filter(F.col("fetched_at") > mark) for d in (hist, idx, snap))
        base = table.read()
    through = L.history_bars.select("fetched_at").unionByName(L.index_bars.select("fetched_at")).unionByName(
        L.spot_snapshots.select("fetched_at")).agg(F.max("fetched_at")).first()[0]
    bars = replay_landings(hist, idx, snap, base=base)
    return table.publish(bars, meta={"applied_through": str(through)})


def bar_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Bar rows, distinct codes and index rows per trade date, plus a NULL-dated total row."""
    return counts_of(Pipeline(spark, root).bars)


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bar keys held more than once, with how many distinct versions the copies carry."""
    return duplicates_of(Pipeline(spark, root).bars)


def backfill_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per requested code: whether the backfill loaded it, with row count and date range."""
    L = Landings(spark, root)
    summary = backfill_summary(L.backfill_requests, L.history_bars)
    missing = f"{job_dir(spark, 'backfill')}/missing-codes"
    summary.filter(~F.col("loaded")).select("code").write.parquet(missing)
    say("%d requested codes did not load; they are listed in %s", spark.read.parquet(missing).count(), missing)
    return summary


def vendor_junk_audit(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric vendor cells per landing table, column and day, counted before zero-fill."""
    L = Landings(spark, root)
    return junk_of(L.spot_snapshots, L.history_bars)


def snapshot_universe(spark: SparkSession, root: str) -> DataFrame:
    """Codes seen in snapshot landings, their load-date range and presence in the newest landing."""
    return universe_of(Landings(spark, root).spot_snapshots)


def history_revisions(spark: SparkSession, root: str) -> DataFrame:
    """History closes that a later fetch of the same code changed (e.g. forward adjustment)."""
    return revisions_of(Landings(spark, root).history_bars)


def daily_news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean finite news score and its count per exact (ts_code, trade_date)."""
    return daily_sentiment(Landings(spark, root).news_scores)


def strategy_alpha_scores(spark: SparkSession, root: str) -> DataFrame:
    """Largest finite score per code and date for each of the two exported strategies."""
    return strategy_scores(Landings(spark, root).strategy_alphas)


def approx_news_codes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct codes with news per trade date, with the exact item count."""
    from quantfold.operators.audits import approx_codes_per_day

    return approx_codes_per_day(Landings(spark, root).news_scores)
