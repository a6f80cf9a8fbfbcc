"""The aligned panel store: full build, incremental update, repair and slices.

A store is three tables: ``calendar(date, session)``, ``instruments(symbol,
start_date, end_date)`` and ``panel`` with one row per (symbol, calendar date)
inside the symbol's range.  Sessions without a bar are gap rows whose fields
are NULL; values are stored at single precision.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions import normalize_symbol, to_float32
from quantfold.operators.calendar import (
    expand_sessions,
    extend_calendar,
    instrument_ranges,
    session_span,
    trading_calendar,
)
from quantfold.operators.enrich import STORE_FIELDS
from quantfold.session import job_dir

PANEL_COLUMNS = ["symbol", "date", "session", *STORE_FIELDS]
#: At most so many repeated keys are sent to every task.
MOST_REPEATED = 500_000


@dataclass
class Store:
    calendar: DataFrame
    instruments: DataFrame
    panel: DataFrame
    #: The panel, with the ``year`` of each row where it is stored in folders by year.
    by_year: DataFrame | None = None

    def __post_init__(self):
        self.by_year = self.panel if self.by_year is None else self.by_year


def select_fields(df: DataFrame, include: str | Iterable[str] = (), exclude: str | Iterable[str] = ()) -> DataFrame:
    """Symbol, date and the fields to store: an include list wins over an exclude list; neither means all.

    A list may be one text with commas.  Names are trimmed, unknown ones are skipped, and
    case doesn't matter; the result's names are lower-cased.
    """
    names = lambda listed: [n.strip().lower() for n in (listed.split(",") if isinstance(listed, str) else listed)]
    present = {c.lower(): c for c in df.columns if c.lower() not in ("symbol", "date")}
    wanted = names(include) if include else [n for n in present if n not in names(exclude)]
    return df.select("symbol", "date", *[F.col(f"`{present[n]}`").alias(n) for n in dict.fromkeys(wanted) if n in present])


def dedupe_rows(df: DataFrame, fields: list[str] = STORE_FIELDS) -> DataFrame:
    """One row per (normalized symbol, date), fields rounded to single precision.

    Repeated keys collapse to the least row by field values, a deterministic
    choice; the aggregate combines map-side, so a hot key never reaches one task
    whole.
    """
    keyed = df.select(
        normalize_symbol(F.col("symbol")).alias("symbol"),
        "date",
        F.struct(*[to_float32(F.col(c)).alias(c) for c in fields]).alias("v"),
    ).filter(F.col("date").isNotNull())
    return keyed.groupBy("symbol", "date").agg(F.min("v").alias("v")).select("symbol", "date", "v.*")


def _fill_grid(grid: DataFrame, values: DataFrame, fields: list[str]) -> DataFrame:
    panel = grid.join(values, ["symbol", "date"], "left")
    return panel.select("symbol", "date", F.col("session").cast("int").alias("session"), *fields)


def _values(enriched: DataFrame, fields: list[str]) -> DataFrame:
    """The rows of :func:`dedupe_rows` that have a symbol; only repeated keys are moved to find the row that stays.

    Most tables have few repeated keys.  With more than ``MOST_REPEATED`` all rows are moved.
    """
    spark, folder = enriched.sparkSession, job_dir(enriched.sparkSession, "repeated-keys")
    keys = enriched.select(normalize_symbol(F.col("symbol")).alias("symbol"), "date").dropna()
    keys.groupBy("symbol", "date").count().filter("count > 1").drop("count").write.parquet(folder)
    repeated = spark.read.schema(keys.schema).parquet(folder)
    if repeated.count() > MOST_REPEATED:
        return dedupe_rows(enriched, fields).filter("symbol is not null")
    rows = enriched.select(normalize_symbol(F.col("symbol")).alias("symbol"), "date", *fields).dropna(subset=["symbol", "date"])
    single = rows.join(F.broadcast(repeated), ["symbol", "date"], "left_anti")
    single = single.select("symbol", "date", *[to_float32(F.col(c)).alias(c) for c in fields])
    return single.unionByName(dedupe_rows(rows.join(F.broadcast(repeated), ["symbol", "date"], "left_semi"), fields))


def _gaps(enriched: DataFrame, calendar: DataFrame) -> DataFrame:
    """(symbol, date, session) of the sessions in each symbol's range that it has no row for.

    Rows without a symbol count as one instrument that has no values.
    """
    rows = enriched.select(normalize_symbol(F.col("symbol")).alias("symbol"), "date").join(F.broadcast(calendar), "date")
    had = rows.groupBy("symbol").agg(
        F.min("session").alias("lo"), F.max("session").alias("hi"),
        F.collect_set(F.when(F.col("symbol").isNotNull(), F.col("session"))).alias("had"),
    )
    missing = had.select("symbol", F.explode(F.array_except(F.sequence("lo", "hi"), "had")).alias("session"))
    return missing.join(F.broadcast(calendar), "session").select("symbol", "date", "session")


def build_store(enriched: DataFrame, fields: list[str] = STORE_FIELDS) -> Store:
    """Full build: calendar, instrument ranges and the aligned panel.

    Rows with values go to the panel where they are; only their keys are moved, to find repeats and gaps.
    """
    calendar = trading_calendar(enriched)
    values = _values(enriched, fields).join(F.broadcast(calendar), "date")
    panel = values.unionByName(_gaps(enriched, calendar), allowMissingColumns=True).select("symbol", "date", "session", *fields)
    return Store(calendar, instrument_ranges(enriched), panel)


def new_instruments(batch: DataFrame, instruments: DataFrame) -> DataFrame:
    """Batch symbols the store has not registered, with their batch date ranges."""
    return instrument_ranges(batch).join(instruments.select("symbol"), "symbol", "left_anti")


def incremental_rows(batch: DataFrame, instruments: DataFrame) -> DataFrame:
    """Batch rows an update adds: every row of a new symbol, rows after a known symbol's end.

    Rows keep their values, with the normalized symbol; repeats are kept.
    """
    rows = batch.withColumn("symbol", normalize_symbol(F.col("symbol")))
    ends = instruments.select("symbol", F.col("end_date").alias("_end"))
    kept = rows.join(ends, "symbol", "left").filter(
        F.col("date").isNotNull() & (F.col("_end").isNull() | (F.col("date") > F.col("_end")))
    )
    return kept.select(*rows.columns)


def merge_instrument_ranges(stored: DataFrame, batch_ranges: DataFrame) -> DataFrame:
    """Known starts stay, ends only move forward, new symbols are added (``is_new``)."""
    s = stored.select("symbol", F.col("start_date").alias("s_start"), F.col("end_date").alias("s_end"))
    b = batch_ranges.select("symbol", F.col("start_date").alias("b_start"), F.col("end_date").alias("b_end"))
    return s.join(b, "symbol", "full").select(
        "symbol",
        F.coalesce("s_start", "b_start").alias("start_date"),
        F.greatest("s_end", "b_end").alias("end_date"),
        F.col("s_start").isNull().alias("is_new"),
    )


def update_store(store: Store, batch: DataFrame, fields: list[str] = STORE_FIELDS) -> tuple[Store, DataFrame]:
    """Extend a store with a batch of newer rows without touching stored rows.

    Returns the new store and the panel rows it adds.  Known symbols gain
    sessions after their stored end up to their last batch date; new symbols
    get sessions from their first to last batch date; batch dates on or before
    the stored calendar's end that it lacks are ignored.  Only the batch, the
    instruments and the calendar are read, never the stored panel rows, so an
    update costs what the batch costs.  A repeated batch adds nothing.
    """
    calendar = extend_calendar(store.calendar, batch).select("date", "session")
    rows = incremental_rows(batch, store.instruments)
    known = store.instruments.select("symbol", F.col("end_date").alias("_end"))
    spans = (
        rows.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .join(known, "symbol", "left")
    )
    old = session_span(spans.filter(F.col("_end").isNotNull()), calendar, "_end", "_last", lo_strict=True)
    new = session_span(spans.filter(F.col("_end").isNull()), calendar, "_first", "_last")
    grid = expand_sessions(old.unionByName(new), calendar, ["symbol"])
    added = _fill_grid(grid, dedupe_rows(rows, fields), fields)
    instruments = merge_instrument_ranges(store.instruments, instrument_ranges(batch)).drop("is_new")
    return Store(calendar, instruments, store.panel.unionByName(added)), added


def repaired_rows(
    store: Store, batch: DataFrame, fields: list[str] = ("open", "close", "high", "low")
) -> tuple[DataFrame, DataFrame]:
    """The panel rows that :func:`repair_store` leaves as they are, and those of the batch's symbols."""
    fields = list(fields)
    columns = store.panel.columns
    others = [c for c in columns if c not in ("symbol", "date", "session", *fields)]
    cal = store.calendar.select("date", "session")
    fixes = dedupe_rows(batch, fields).join(F.broadcast(cal.select("date")), "date", "left_semi")
    touched = F.broadcast(fixes.select("symbol").distinct())
    stored = store.panel.join(touched, "symbol", "left_semi")
    bounds = (
        stored.select("symbol", "date").unionByName(fixes.select("symbol", "date"))
        .groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    )
    grid = expand_sessions(session_span(bounds, cal, "_lo", "_hi"), cal, ["symbol"])
    rebuilt = (
        grid.join(fixes, ["symbol", "date"], "left")
        .join(stored.select("symbol", "date", *others), ["symbol", "date"], "left")
        .select(*columns)
    )
    return store.panel.join(touched, "symbol", "left_anti").select(*columns), rebuilt


def repair_store(
    store: Store, batch: DataFrame, fields: list[str] = ("open", "close", "high", "low")
) -> Store:
    """Rewrite ``fields`` of the batch's symbols with the calendar frozen.

    A batch symbol gets one row per calendar date from the earliest to the
    latest date over its stored and batch rows; repaired fields take the batch
    value where the batch has the date (else NULL) and the other fields keep
    their stored value (else NULL).  Unknown symbols are added the same way,
    other symbols are untouched, batch dates off the calendar are dropped and
    instrument ranges are recomputed from the result.
    """
    kept, rebuilt = repaired_rows(store, batch, fields)
    panel = kept.unionByName(rebuilt)
    instruments = panel.groupBy("symbol").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
    return Store(store.calendar, instruments, panel)


def panel_slice(
    panel: DataFrame, calendar: DataFrame, start, end, lookback: int = 20, lookahead: int = 1, symbols: DataFrame | None = None
) -> DataFrame:
    """Panel rows of ``[start, end]`` widened by ``lookback`` sessions before and ``lookahead`` after.

    The session bounds are read from the (small) calendar first and applied as
    literal filters on ``session`` and ``date``, so they reach the panel scan
    as pushed-down predicates.  A panel with a ``year`` column (a store's
    ``by_year``) is read in the folders of these years only.  ``in_range`` marks
    the rows of the requested dates, to keep after windows are computed.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    bounds = calendar.agg(
        F.min(F.when(F.col("date") >= s, F.col("session"))).alias("a"),
        F.max(F.when(F.col("date") <= e, F.col("session"))).alias("b"),
    ).first()
    rows = panel if symbols is None else panel.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    columns = [c for c in panel.columns if c != "year"]
    if bounds.a is None or bounds.b is None:
        return rows.select(*columns).limit(0).withColumn("in_range", F.lit(False))
    lo, hi = bounds.a - lookback, bounds.b + lookahead
    edge = calendar.filter((F.col("session") >= lo) & (F.col("session") <= hi)).agg(
        F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    sliced = rows.filter((F.col("session") >= lo) & (F.col("session") <= hi))
    if edge.lo is not None:
        sliced = sliced.filter((F.col("date") >= F.lit(edge.lo)) & (F.col("date") <= F.lit(edge.hi)))
        if "year" in panel.columns:
            sliced = sliced.filter(F.col("year").between(edge.lo.year, edge.hi.year))
    return sliced.select(*columns, ((F.col("date") >= s) & (F.col("date") <= e)).alias("in_range"))


def suspension_gaps(panel: DataFrame) -> DataFrame:
    """Per symbol: sessions, gap sessions (NULL close), longest run of consecutive gaps, gap share."""
    from pyspark.sql import Window

    gaps = panel.filter(F.col("close").isNull()).select("symbol", "session")
    runs = (
        gaps.withColumn("_run", F.col("session") - F.row_number().over(Window.partitionBy("symbol").orderBy("session")))
        .groupBy("symbol", "_run").count()
        .groupBy("symbol").agg(F.max("count").alias("longest_gap"))
    )
    totals = panel.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("gap_sessions"),
    )
    return totals.join(runs, "symbol", "left").select(
        "symbol", "sessions", "gap_sessions",
        F.coalesce("longest_gap", F.lit(0)).cast("long").alias("longest_gap"),
        (F.col("gap_sessions") / F.col("sessions")).alias("gap_share"),
    )
