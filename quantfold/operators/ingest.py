"""From vendor landings to the daily bar table.

Three kinds of landing feed one bar table keyed by (ts_code, trade_date):

* a *history fetch* (rows sharing ``requested_code`` and ``fetched_at``) replaces
  every bar of its code with the fetched history;
* an *index landing* (rows sharing ``fetched_at``) replaces every bar of the
  benchmark index code;
* a *snapshot landing* (rows sharing ``fetched_at``) appends one bar per listed
  stock for its load date, unless the table already holds a bar on that date.

Applied in arrival order (at equal times history, then index, then snapshot)
the final table is a function of all events, so it is computed declaratively:
each code's newest replacing event wins, and a snapshot landing's fate is
decided from which bars are alive at its arrival time.  Only landings of the
same load date depend on each other; that short chain is folded per load date
with a higher-order function, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE, safe_ratio, vendor_number

BAR_COLUMNS = [
    "ts_code", "trade_date", "open", "high", "low", "close", "pre_close",
    "change", "pct_chg", "vol", "amount", "turnover_rate",
]
PRICE_COLUMNS = BAR_COLUMNS[2:]

# Order of event kinds that land at the same instant.
HISTORY, INDEX, SNAPSHOT, BASE = 0, 1, 2, -1



def _far_future() -> Column:
    return F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")


def _far_past() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def empty_bars(spark) -> DataFrame:
    return spark.createDataFrame([], bar_schema())


def bar_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    )


# --------------------------------------------------------------------------- snapshots


def snapshot_bars(snapshots: DataFrame) -> DataFrame:
    """Map snapshot rows to bars; ``fetched_at`` and ``load_date`` are kept for bookkeeping."""
    n = vendor_number
    return snapshots.select(
        F.col("code").alias("ts_code"),
        F.col("load_date").alias("trade_date"),
        n(F.col("today_open")).alias("open"),
        n(F.col("high")).alias("high"),
        n(F.col("low")).alias("low"),
        n(F.col("latest_price")).alias("close"),
        n(F.col("prev_close")).alias("pre_close"),
        n(F.col("change_amt")).alias("change"),
        n(F.col("change_pct")).alias("pct_chg"),
        n(F.col("volume")).alias("vol"),
        n(F.col("amount")).alias("amount"),
        n(F.col("turnover_rate")).alias("turnover_rate"),
        "fetched_at",
        "load_date",
    )


def first_landings(snapshots: DataFrame, loaded_dates: DataFrame | None = None) -> DataFrame:
    """(load_date, fetched_at) of the landings that load.

    Landings are taken in ascending ``fetched_at``; a landing loads only when no
    earlier landing, and no date in ``loaded_dates`` (a one-column frame of
    ``trade_date`` already in the bar table), has its load date.
    """
    landings = snapshots.groupBy("load_date").agg(F.min("fetched_at").alias("fetched_at"))
    if loaded_dates is not None:
        landings = landings.join(
            loaded_dates.select(F.col("trade_date").alias("load_date")).distinct(), "load_date", "left_anti"
        )
    return landings


def load_snapshots(snapshots: DataFrame, loaded_dates: DataFrame | None = None) -> DataFrame:
    """Bars of every snapshot landing that loads, repeats within a landing kept."""
    keep = first_landings(snapshots, loaded_dates)
    return snapshot_bars(snapshots.join(keep, ["load_date", "fetched_at"], "left_semi")).select(*BAR_COLUMNS)


# --------------------------------------------------------------------------- history


def history_fetch_bars(history: DataFrame) -> DataFrame:
    """Map every history row to a bar, keeping its fetch (``requested_code``, ``fetched_at``).

    ``pre_close`` is the previous row's close within the fetch, ordered by date,
    when that cell is a finite number, else this row's open.  A malformed date
    fails the job.
    """
    n = vendor_number
    # Rows of one date are ordered by their raw cells too (NULLs last), so that
    # conflicting copies of a date always chain the same way.
    order = ["trade_date", "open", "close", "high", "low", "volume", "amount", "change_pct", "change_amt", "turnover_rate"]
    fetch = Window.partitionBy("requested_code", "fetched_at").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    prev_close = n(F.lag("close").over(fetch), fill=None)
    return (
        history.withColumn("trade_date", F.to_date("date", "yyyy-MM-dd"))
        .select(
            F.col("requested_code").alias("ts_code"),
            "trade_date",
            n(F.col("open")).alias("open"),
            n(F.col("high")).alias("high"),
            n(F.col("low")).alias("low"),
            n(F.col("close")).alias("close"),
            F.coalesce(prev_close, n(F.col("open"))).alias("pre_close"),
            n(F.col("change_amt")).alias("change"),
            n(F.col("change_pct")).alias("pct_chg"),
            n(F.col("volume")).alias("vol"),
            n(F.col("amount")).alias("amount"),
            n(F.col("turnover_rate")).alias("turnover_rate"),
            "fetched_at",
        )
    )


def latest_fetches(history: DataFrame) -> DataFrame:
    """(requested_code, fetched_at) of each code's newest fetch."""
    return history.groupBy("requested_code").agg(F.max("fetched_at").alias("fetched_at"))


def reload_history(history: DataFrame) -> DataFrame:
    """Bars of each code's newest history fetch: the full reload of the bar table."""
    latest = latest_fetches(history)
    return history_fetch_bars(history.join(latest, ["requested_code", "fetched_at"], "left_semi")).select(*BAR_COLUMNS)


def requested_bounds(requests: DataFrame) -> DataFrame:
    """(code, first, last) of each code's newest request; requests with a bound that is no date are ignored."""
    first, last = (F.try_to_date(c, "yyyyMMdd") for c in ("start_date", "end_date"))
    dated = requests.select("code", "requested_at", "request_id", first.alias("first"), last.alias("last")).dropna(subset=["first", "last"])
    newest = dated.groupBy("code").agg(F.max_by(F.struct("first", "last"), F.struct("requested_at", "request_id")).alias("bounds"))
    return newest.select("code", "bounds.*")


def load_requested_history(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Bars of each requested code's newest fetch, within the dates of its newest request.

    Rows outside the bounds are dropped first, so the first row kept has no earlier close.
    """
    day = F.to_date("date", "yyyy-MM-dd")
    newest = history.join(latest_fetches(history), ["requested_code", "fetched_at"], "left_semi")
    wanted = newest.join(requested_bounds(requests).withColumnRenamed("code", "requested_code"), "requested_code")
    return history_fetch_bars(wanted.filter(day.between(F.col("first"), F.col("last")))).select(*BAR_COLUMNS)


# --------------------------------------------------------------------------- index


def index_landing_bars(index: DataFrame, code: str = INDEX_CODE) -> DataFrame:
    """Map every index row to a bar under ``code``, keeping its landing (``fetched_at``).

    Within a landing, ordered by date, ``pre_close`` is the previous row's close
    (this row's open for the first row); change and percent change follow.
    ``vol`` keeps NULLs, ``amount`` and ``turnover_rate`` are 0.
    """
    order = ["date", "open", "high", "low", "close", "volume"]
    w = Window.partitionBy("fetched_at").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    pre = F.coalesce(F.lag("close").over(w), F.col("open"))
    return (
        index.withColumn("pre_close", pre)
        .withColumn("change", F.col("close") - F.col("pre_close"))
        .select(
            F.lit(code).alias("ts_code"),
            F.col("date").alias("trade_date"),
            "open", "high", "low", "close", "pre_close", "change",
            (safe_ratio(F.col("change"), F.col("pre_close")) * 100).alias("pct_chg"),
            F.col("volume").alias("vol"),
            F.lit(0.0).alias("amount"),
            F.lit(0.0).alias("turnover_rate"),
            "fetched_at",
        )
    )


def latest_index_bars(index: DataFrame, code: str = INDEX_CODE) -> DataFrame:
    """Bars of the newest index landing only."""
    latest = index.agg(F.max("fetched_at").alias("fetched_at"))
    return index_landing_bars(index.join(F.broadcast(latest), "fetched_at", "left_semi"), code).select(*BAR_COLUMNS)


def replace_code(bars: DataFrame, fresh: DataFrame, code: str = INDEX_CODE) -> DataFrame:
    """Delete every bar of ``code``, then insert ``fresh``; idempotent."""
    return bars.filter(F.col("ts_code") != F.lit(code)).select(*BAR_COLUMNS).unionByName(fresh.select(*BAR_COLUMNS))


# --------------------------------------------------------------------------- replay


def _fold_landings(items: Column) -> Column:
    """Fold one load date's landings, sorted by arrival, into the arrival times that load.

    Each item is (fetched_at, blocked, alive_until): ``blocked`` when a replacing
    event's bar already sits on the date; ``alive_until`` is when the last of the
    landing's codes is replaced (far future when some code never is).  A landing
    loads when it is not blocked and no loaded predecessor is still alive.
    """
    init = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("alive"),
        F.array().cast("array<timestamp_ntz>").alias("loaded"),
    )

    def step(acc, x):
        loads = (~x["blocked"]) & (acc["alive"].isNull() | (acc["alive"] <= x["fetched_at"]))
        return F.struct(
            F.when(loads, F.greatest(acc["alive"], x["alive_until"])).otherwise(acc["alive"]).alias("alive"),
            F.when(loads, F.concat(acc["loaded"], F.array(x["fetched_at"]))).otherwise(acc["loaded"]).alias("loaded"),
        )

    return F.aggregate(items, init, step)["loaded"]


def replay_landings(
    history: DataFrame,
    index: DataFrame,
    snapshots: DataFrame,
    base: DataFrame | None = None,
    index_code: str = INDEX_CODE,
) -> DataFrame:
    """The bar table after applying every landing in arrival order.

    ``base`` is an optional bar table the events are applied on top of, which
    lets a stopped build resume from its last published table with only the
    later landings.
    """
    event_rows = history_fetch_bars(history).withColumn("kind", F.lit(HISTORY)).unionByName(
        index_landing_bars(index, index_code).withColumn("kind", F.lit(INDEX))
    )
    if base is not None:
        event_rows = event_rows.unionByName(
            base.select(*BAR_COLUMNS).withColumn("fetched_at", _far_past()).withColumn("kind", F.lit(BASE))
        )
    event_rows = event_rows.withColumnRenamed("fetched_at", "t")

    # One row per replacing event, with the time its code is next replaced.
    by_code = Window.partitionBy("ts_code").orderBy("t", "kind")
    events = (
        event_rows.select("ts_code", "t", "kind").distinct()
        .withColumn("next_t", F.lead("t").over(by_code))
    )

    # Rows of each code's last event survive to the final table.
    # That is one event for each code, so it is sent to the rows.
    final_event_rows = event_rows.join(F.broadcast(events.filter(F.col("next_t").isNull())), ["ts_code", "t", "kind"], "left_semi")

    snap = snapshot_bars(snapshots)
    landings = snap.select("load_date", "fetched_at").distinct()

    # A landing is blocked when a bar of a live event already sits on its date.
    landing_dates = landings.select(F.col("load_date").alias("trade_date")).distinct()
    event_dates = event_rows.select("ts_code", "t", "kind", "trade_date").join(F.broadcast(landing_dates), "trade_date", "left_semi")
    live_dates = event_dates.distinct().join(events, ["ts_code", "t", "kind"])
    blocked = landings.alias("l").join(
        live_dates.alias("e"),
        (F.col("e.trade_date") == F.col("l.load_date"))
        & (F.col("e.t") <= F.col("l.fetched_at"))
        & (F.col("e.next_t").isNull() | (F.col("e.next_t") > F.col("l.fetched_at"))),
        "left_semi",
    ).withColumn("blocked", F.lit(True))

    # When is each code of a landing next replaced?  NULL = never.
    replacers = events.filter(F.col("kind") != BASE).select(
        F.col("ts_code").alias("r_code"), F.col("t").alias("r_t")
    )
    landing_codes = snap.select("load_date", "fetched_at", "ts_code").distinct()
    next_replace = (
        landing_codes.join(
            replacers,
            (F.col("r_code") == F.col("ts_code")) & (F.col("r_t") > F.col("fetched_at")),
            "left",
        )
        .groupBy("load_date", "fetched_at", "ts_code")
        .agg(F.min("r_t").alias("replaced_at"))
    )
    alive_until = next_replace.groupBy("load_date", "fetched_at").agg(
        F.when(F.count("replaced_at") < F.count(F.lit(1)), _far_future())
        .otherwise(F.max("replaced_at"))
        .alias("alive_until")
    )

    per_landing = (
        landings.join(blocked, ["load_date", "fetched_at"], "left")
        .join(alive_until, ["load_date", "fetched_at"], "left")
        .select(
            "load_date",
            F.struct(
                "fetched_at",
                F.coalesce("blocked", F.lit(False)).alias("blocked"),
                F.coalesce("alive_until", _far_future()).alias("alive_until"),
            ).alias("item"),
        )
    )
    loaded = (
        per_landing.groupBy("load_date")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .select("load_date", F.explode(_fold_landings(F.col("items"))).alias("fetched_at"))
    )

    surviving_snaps = (
        snap.join(loaded, ["load_date", "fetched_at"], "left_semi")
        .join(next_replace.filter(F.col("replaced_at").isNull()), ["load_date", "fetched_at", "ts_code"], "left_semi")
    )
    return final_event_rows.select(*BAR_COLUMNS).unionByName(surviving_snaps.select(*BAR_COLUMNS))


def with_month(bars: DataFrame) -> DataFrame:
    """Add the ``month`` partition column (yyyy-MM) of the bar table."""
    return bars.withColumn("month", F.date_format("trade_date", "yyyy-MM"))


def bar_counts_by_date(bars: DataFrame) -> DataFrame:
    """Rows, distinct codes and index rows per trade date, plus a total row with NULL date."""
    is_index = F.when(F.col("ts_code") == F.lit(INDEX_CODE), 1).otherwise(0)
    return (
        bars.rollup("trade_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ts_code").alias("codes"),
            F.sum(is_index).cast("long").alias("index_rows"),
            F.grouping("trade_date").alias("_total"),
        )
        .select("trade_date", "rows", "codes", "index_rows")
    )
