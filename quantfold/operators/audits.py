"""Data-quality and load reports over landings and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import is_valid_number, strip_space, vendor_number
from quantfold.operators.ingest import BAR_COLUMNS, latest_fetches

SNAPSHOT_NUMBER_COLUMNS = [
    "latest_price", "change_pct", "change_amt", "volume", "amount", "amplitude", "high", "low",
    "today_open", "prev_close", "volume_ratio", "turnover_rate",
]
HISTORY_NUMBER_COLUMNS = [
    "open", "close", "high", "low", "volume", "amount", "amplitude", "change_pct", "change_amt", "turnover_rate",
]


def _cells(df: DataFrame, source: str, day, columns: list[str]) -> DataFrame:
    return df.select(day.alias("day"), *[F.col(c).cast("string") for c in columns]).unpivot(
        ["day"], columns, "column_name", "value"
    ).withColumn("source", F.lit(source))


def vendor_junk_audit(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Per (source, day, column): cells examined and how many are NULL, '-', blank or other non-numbers.

    Cells are unpivoted inside the scan stage and counted with a partial
    aggregate, so the shuffle carries one row per group and task.
    """
    cells = _cells(snapshots, "spot_snapshots", F.col("load_date"), SNAPSHOT_NUMBER_COLUMNS).unionByName(
        _cells(history, "history_bars", F.try_to_date("date", "yyyy-MM-dd"), HISTORY_NUMBER_COLUMNS)
    )
    text = strip_space(F.col("value"))
    is_null = F.col("value").isNull()
    is_dash = ~is_null & (text == "-")
    is_empty = ~is_null & (text == "")
    is_number = is_valid_number(F.col("value"))
    other = ~is_null & ~is_dash & ~is_empty & ~is_number
    return cells.groupBy("source", "day", "column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(is_null, 1)).alias("nulls"),
        F.count(F.when(is_dash, 1)).alias("dashes"),
        F.count(F.when(is_empty, 1)).alias("empty"),
        F.count(F.when(other, 1)).alias("other_junk"),
    )


def snapshot_universe(snapshots: DataFrame) -> DataFrame:
    """Codes seen in snapshot landings: first and last load date, landings, and presence in the newest one."""
    latest = snapshots.agg(F.max("fetched_at").alias("_latest"))
    return (
        snapshots.crossJoin(F.broadcast(latest))
        .groupBy("code")
        .agg(
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            F.countDistinct("fetched_at").alias("landings"),
            F.max((F.col("fetched_at") == F.col("_latest")).cast("int")).alias("_in"),
        )
        .select("code", "first_load_date", "last_load_date", "landings", (F.col("_in") == 1).alias("in_latest"))
    )


def backfill_summary(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per requested code: requests, rows of its newest fetch, whether it loaded, and the loaded date range."""
    latest = latest_fetches(history)
    loaded = (
        history.join(latest, ["requested_code", "fetched_at"], "left_semi")
        .withColumn("d", F.try_to_date("date", "yyyy-MM-dd"))
        .groupBy(F.col("requested_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("loaded_rows"), F.min("d").alias("first_date"), F.max("d").alias("last_date"))
    )
    asked = requests.groupBy("code").agg(F.count(F.lit(1)).alias("requests"))
    return asked.join(loaded, "code", "left").select(
        "code", "requests",
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        (F.coalesce("loaded_rows", F.lit(0)) > 0).alias("loaded"),
        "first_date", "last_date",
    )


def history_revisions(history: DataFrame) -> DataFrame:
    """Closes that a code's newest fetch changed against the fetch just before it, on shared dates."""
    fetches = history.select("requested_code", "fetched_at").distinct().withColumn(
        "_age", F.row_number().over(Window.partitionBy("requested_code").orderBy(F.desc("fetched_at")))
    ).filter(F.col("_age") <= 2)
    rows = (
        history.join(fetches, ["requested_code", "fetched_at"])
        .select(
            F.col("requested_code").alias("code"), "fetched_at", "_age",
            F.try_to_date("date", "yyyy-MM-dd").alias("trade_date"), vendor_number(F.col("close")).alias("close"),
        )
        .distinct()
    )
    new = rows.filter(F.col("_age") == 1).select(
        "code", "trade_date", F.col("close").alias("new_close"), F.col("fetched_at").alias("new_fetched_at"))
    old = rows.filter(F.col("_age") == 2).select(
        "code", "trade_date", F.col("close").alias("old_close"), F.col("fetched_at").alias("old_fetched_at"))
    return (
        old.join(new, ["code", "trade_date"])
        .filter(F.col("old_close") != F.col("new_close"))
        .select("code", "trade_date", "old_close", "new_close",
                F.try_divide("new_close", "old_close").alias("ratio"), "old_fetched_at", "new_fetched_at")
    )


def refetch_worklist(bars: DataFrame, snapshots: DataFrame, history: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Codes of the newest snapshot landing that were never fetched, or whose stored prices do not join up.

    A date breaks a code's prices when every positive previous close on it is at
    least ``tolerance`` away from every positive close on the code's bar date before.
    """
    newest = snapshots.agg(F.max("fetched_at").alias("fetched_at"))
    codes = snapshots.join(F.broadcast(newest), "fetched_at", "left_semi").select("code").distinct()
    positive = {c: F.collect_set(F.when(F.col(c) > 0, F.col(c))) for c in ("pre_close", "close")}
    days = (
        bars.filter(F.col("trade_date").isNotNull()).withColumnRenamed("ts_code", "code").join(codes, "code", "left_semi")
        .groupBy("code", "trade_date").agg(*[prices.alias(c) for c, prices in positive.items()])
        .withColumn("before", F.lag("close").over(Window.partitionBy("code").orderBy("trade_date")))
    )
    joins_up = F.exists("pre_close", lambda p: F.exists("before", lambda c: F.abs(p - c) < tolerance))
    broken = days.filter((F.size("pre_close") > 0) & (F.size("before") > 0) & ~joins_up)
    breaks = broken.groupBy("code").agg(F.count(F.lit(1)).alias("breaks"), F.min("trade_date").alias("first_break"))
    fetched = history.select(F.col("requested_code").alias("code")).distinct().withColumn("fetched", F.lit(True))
    listed = codes.join(fetched, "code", "left").join(breaks, "code", "left")
    return listed.select(
        "code", F.col("fetched").isNull().alias("never_loaded"), F.coalesce("breaks", F.lit(0)).cast("long").alias("breaks"), "first_break"
    ).filter(F.col("never_loaded") | (F.col("breaks") > 0))


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """(ts_code, trade_date) keys held by two or more bars, with how many distinct versions the copies have.

    Two aggregation levels, both combined map-side: identical copies first,
    then versions per key.
    """
    versions = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("ts_code", "trade_date")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") > 1)
        .select("ts_code", "trade_date", F.col("copies").cast("long"), F.col("versions").cast("long"))
    )


def approx_codes_per_day(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trade date: an HyperLogLog++ estimate of distinct codes (1% relative error) and the exact item count."""
    return news.groupBy("trade_date").agg(
        F.approx_count_distinct("ts_code", rsd).cast("long").alias("codes"), F.count(F.lit(1)).alias("items")
    )
