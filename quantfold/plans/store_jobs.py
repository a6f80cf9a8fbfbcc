"""Export and panel-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators.enrich import ENRICHED_COLUMNS, daily_sentiment, enrich_bars, strategy_scores
from quantfold.operators.ingest import bar_schema, replay_landings
from quantfold.operators.panel import PANEL_COLUMNS, build_store, panel_slice, select_fields
from quantfold.plans.common import Pipeline
from quantfold.plans.ingest_jobs import write_bars
from quantfold.session import job_dir
from quantfold.sources.landings import Landings
from quantfold.sources.quote_files import read_quote_files
from quantfold.sources.store import StoreTables
from quantfold.sources.symbol_files import current_export, export_by_symbol, export_schema, read_symbol_files, write_symbol_files


def enriched_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars joined with daily sentiment and both strategy scores, conformed for the store."""
    return Pipeline(spark, root, reuse=False).enriched.select(*ENRICHED_COLUMNS)


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date of the enriched bars with its zero-based session."""
    return Pipeline(spark, root).calendar.select("date", "session")


def instrument_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last date per normalized symbol."""
    return Pipeline(spark, root).store.instruments


def panel_store_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full build of calendar, instruments and aligned panel, written as one store version."""
    store = StoreTables(spark, out or job_dir(spark, "store"))
    return store.publish_full(Pipeline(spark, root, reuse=False).store).panel


def symbol_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enriched bars written as one headed CSV file set per symbol; returns the files read back."""
    folder = out or job_dir(spark, "export")
    export_by_symbol(spark, Pipeline(spark, root).enriched, folder)
    raw = spark.read.schema(export_schema()).option("header", "true").csv(current_export(spark, folder))
    return raw.select("symbol", F.to_date("date", "yyyy-MM-dd").alias("date"), *ENRICHED_COLUMNS[2:])


def exported_symbol_files_read(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-symbol export files read back as one table, symbols taken from folders and normalized."""
    folder = out or job_dir(spark, "export")
    export_by_symbol(spark, Pipeline(spark, root).enriched, folder)
    return read_symbol_files(spark, current_export(spark, folder))


def landing_to_panel_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The export job end to end: landings → bar table → enrichment → per-symbol files → panel store.

    Bars, files and store are parts of one version, published when all are written,
    so a failure at any step leaves all previous outputs current.
    """
    store, L = StoreTables(spark, out or job_dir(spark, "export-job")), Landings(spark, root)
    written = write_bars(store.tables, replay_landings(L.history_bars, L.index_bars, L.spot_snapshots))
    bars = spark.read.schema(bar_schema()).parquet(written)
    enriched = enrich_bars(bars, daily_sentiment(L.news_scores), strategy_scores(L.strategy_alphas))
    files = write_symbol_files(store.tables, enriched)
    exported = read_symbol_files(spark, files).checkpoint(eager=True)
    return store.publish_full(build_store(exported), extra={"bars": [written], "export": [files]}).panel.select(*PANEL_COLUMNS)


def quote_files_to_store(spark: SparkSession, folder: str, fields: str | list[str] = (), out: str | None = None) -> DataFrame:
    """Build a panel store from a folder of CSV quote files, keeping only ``fields`` (all if none are named).

    The files may have different columns, and a symbol column or one file per symbol.
    """
    rows = select_fields(read_quote_files(spark, folder), fields)
    kept = rows.columns[2:]
    store = build_store(rows.checkpoint(), kept)  # the files are parsed once; calendar, ranges and panel each read the rows
    return StoreTables(spark, out or job_dir(spark, "quote-store"), fields=kept).publish_full(store).panel


def warmup_panel_slice(
    spark: SparkSession, root: str, start: str = "2024-07-01", end: str = "2025-12-30", lookback: int = 20,
    lookahead: int = 1,
) -> DataFrame:
    """Panel rows of a date range plus ``lookback`` sessions before and ``lookahead`` after it."""
    p = Pipeline(spark, root)
    return panel_slice(p.store.by_year, p.calendar, start, end, lookback, lookahead)
