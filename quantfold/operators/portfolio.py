"""Top-k daily rotation as table operators: tradability, target book, trades and returns.

Every operator is keyed by ``run_id`` so that many backtest runs, each with its
own settings, are evaluated in one job.  Runs are described by a small table
with one row per run (``run_id, k, delay, limit_move, fill_price, cost_rate,
capital, test_start, test_end``), which is broadcast: it holds one row per
configured run, not per data row.

Three clocks: a signal at session t is bought at session t + delay and earns
its first return at the session after that.  Sessions, never date arithmetic,
link them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE, safe_ratio
from quantfold.operators.scoring import daily_top_k
from quantfold.session import shared_dir

DEFAULT_RUN = {
    "run_id": "bt-0001", "k": 5, "delay": 1, "limit_move": 0.095, "fill_price": "close",
    "cost_rate": 0.0, "capital": 1_000_000.0, "test_start": "2024-07-01", "test_end": "2025-12-30",
}
RUN_COLUMNS = ["run_id", "k", "delay", "limit_move", "fill_price", "cost_rate", "capital", "test_start", "test_end"]
REPORT_COLUMNS = ["run_id", "date", "ret", "bench", "turnover", "cost", "account"]


def run_table(spark, **overrides) -> DataFrame:
    """A one-run settings table from :data:`DEFAULT_RUN` and overrides."""
    row = {**DEFAULT_RUN, **overrides}
    return spark.createDataFrame([row]).select(
        F.col("run_id").cast("string"), F.col("k").cast("int"), F.col("delay").cast("int"),
        F.col("limit_move").cast("double"), F.col("fill_price").cast("string"), F.col("cost_rate").cast("double"),
        F.col("capital").cast("double"), F.col("test_start").cast("date"), F.col("test_end").cast("date"),
    )


def price_moves(panel: DataFrame, index_code: str = INDEX_CODE) -> DataFrame:
    """Per stock panel row: close, open, both prices' move against the last traded close before it, and the previous session's close."""
    ordered = Window.partitionBy("symbol").orderBy("session")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    last_close = F.last("close", ignorenulls=True).over(earlier)
    return panel.filter(F.col("symbol") != F.lit(index_code)).select(
        "symbol", "date", "session", "close", "open",
        (safe_ratio(F.col("close"), last_close) - 1).alias("move_close"),
        (safe_ratio(F.col("open"), last_close) - 1).alias("move_open"),
        F.lag("close").over(ordered).alias("prev_close"),
    )


def _price_and_move(fill_price):
    is_open = F.lower(fill_price) == F.lit("open")
    return (
        F.when(is_open, F.col("open")).otherwise(F.col("close")),
        F.when(is_open, F.col("move_open")).otherwise(F.col("move_close")),
    )


def tradability(moves: DataFrame, limit=0.095, price="close") -> DataFrame:
    """can_buy / can_sell per panel row under a ±limit price filter.

    ``limit`` and ``price`` may be literals or column names (per-run settings).
    A row with no earlier close has a NULL move and trades if it has a price.
    """
    lim = F.col(limit) if isinstance(limit, str) and limit in moves.columns else F.lit(limit)
    fill = F.col(price) if price in moves.columns else F.lit(price)
    p, move = _price_and_move(fill)
    return moves.select(
        *[c for c in moves.columns if c not in ("close", "open", "move_close", "move_open", "prev_close")],
        move.alias("move"),
        (p.isNotNull() & (move.isNull() | (move < lim))).alias("can_buy"),
        (p.isNotNull() & (move.isNull() | (move > -lim))).alias("can_sell"),
    )


def target_holdings(
    scores: DataFrame, moves: DataFrame, calendar: DataFrame, runs: DataFrame, restrict_picks: bool = True,
    stop_loss: float | None = None,
) -> DataFrame:
    """Held (run_id, date, session, symbol, weight) of the top-k rotation.

    Each run's top ``k`` scores of session t make candidates on session
    t + ``delay``.  Within a streak of consecutive candidate sessions a symbol
    is held from its first buyable session to the streak's end, at weight 1/k;
    blocked slots stay in cash.  With ``restrict_picks`` only scores dated
    inside the run's test segment are picked.

    With ``stop_loss`` (0.05 for 5%), a symbol held on the previous session is sold when
    its close falls by more than that in one session, and stays out until its streak
    ends.  A missing or zero close triggers nothing.
    """
    cal = F.broadcast(calendar.select("date", "session"))
    # A date's ranking is the same for every run, so scores are ranked once, as deep as any run needs.
    deepest = runs.agg(F.max("k")).first()[0] or 0
    picks = daily_top_k(scores, deepest).join(F.broadcast(runs), F.col("rank") <= F.col("k"))
    if restrict_picks:
        picks = picks.filter((F.col("date") >= F.col("test_start")) & (F.col("date") <= F.col("test_end")))
    cands = (
        picks.join(cal, "date")
        .select("run_id", "symbol", (F.col("session") + F.col("delay")).alias("session"), "k", "limit_move", "fill_price")
        .join(cal, "session")
    )
    # Only the candidates' own price moves are needed: at most k a session, so their keys are sent to the rows.
    shared_dir(scores.sparkSession)
    cands = cands.checkpoint()
    moves = moves.join(F.broadcast(cands.select("symbol", "session").distinct()), ["symbol", "session"], "left_semi")
    streak = Window.partitionBy("run_id", "symbol").orderBy("session")
    marked = cands.withColumn("_streak", F.col("session") - F.row_number().over(streak))
    with_mask = marked.join(moves, ["symbol", "date", "session"], "left")
    p, move = _price_and_move(F.col("fill_price"))
    can_buy = F.coalesce(p.isNotNull() & (move.isNull() | (move < F.col("limit_move"))), F.lit(False))
    held_from = Window.partitionBy("run_id", "symbol", "_streak").orderBy("session").rowsBetween(
        Window.unboundedPreceding, 0
    )
    held = with_mask.withColumn("_held", F.max(can_buy.cast("int")).over(held_from))
    if stop_loss is not None:
        before = Window.partitionBy("run_id", "symbol", "_streak").orderBy("session")
        fell = (F.col("close") > 0) & (F.col("close") < (1 - stop_loss) * F.col("prev_close"))
        held = held.withColumn("_stop", F.coalesce((F.lag("_held").over(before) == 1) & fell, F.lit(False)).cast("int"))
        held = held.withColumn("_held", F.col("_held") - F.least("_held", F.max("_stop").over(held_from)))
    held = held.filter(F.col("_held") == 1)
    return held.select("run_id", "date", "session", "symbol", (F.lit(1.0) / F.col("k")).alias("weight"))


def rebalance_trades(holdings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Buy / sell / keep per symbol between consecutive sessions, with the weight change.

    Each holding contributes its weight to its own session and its previous
    weight to the next one; one aggregation pairs them (no self-join).
    """
    now = holdings.select("run_id", "session", "symbol", F.col("weight"), F.lit(0.0).alias("prev_weight"))
    nxt = holdings.select(
        "run_id", (F.col("session") + 1).alias("session"), "symbol", F.lit(0.0).alias("weight"),
        F.col("weight").alias("prev_weight"),
    )
    pairs = now.unionByName(nxt).groupBy("run_id", "session", "symbol").agg(
        F.sum("prev_weight").alias("prev_weight"), F.sum("weight").alias("weight")
    )
    action = (
        F.when(F.col("prev_weight") == 0, "buy").when(F.col("weight") == 0, "sell").otherwise("keep")
    )
    return pairs.join(F.broadcast(calendar.select("date", "session")), "session").select(
        "run_id", "date", "session", "symbol", "prev_weight", "weight",
        (F.col("weight") - F.col("prev_weight")).alias("delta"), action.alias("action"),
    )


def turnover_summary(report: DataFrame, holdings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: report days, mean daily turnover, return lost to costs, and share of days with all ``k`` slots held.

    ``cost_drag`` is the total return before costs minus the one after them.
    """
    held = holdings.groupBy("run_id", "date").agg(F.count("symbol").alias("held"))
    full = held.join(F.broadcast(runs.select("run_id", "k")), "run_id").filter(F.col("held") >= F.col("k"))
    days = report.join(full.select("run_id", "date", F.lit(True).alias("full")), ["run_id", "date"], "left")
    return days.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("turnover").alias("mean_turnover"),
        (F.product(1 + F.col("ret")) - F.product(1 + F.col("ret") - F.col("cost"))).alias("cost_drag"),
        (F.count("full") / F.count(F.lit(1))).alias("full_share"),
    )


def symbol_returns(panel: DataFrame) -> DataFrame:
    """Close-to-close return of each panel row over the previous session; NULL or zero prices give 0."""
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("session"))
    gain = F.when(F.col("close") != 0, safe_ratio(F.col("close"), prev) - 1)
    return panel.select("symbol", "session", F.coalesce(gain, F.lit(0.0)).alias("r"))


def benchmark_returns(panel: DataFrame, calendar: DataFrame, index_code: str = INDEX_CODE) -> DataFrame:
    """Index close over its close on the previous calendar session, minus one, per calendar date."""
    idx = panel.filter(F.col("symbol") == F.lit(index_code)).select("session", "close")
    prev = F.lag("close").over(Window.partitionBy(F.lit(1)).orderBy("session"))
    rets = idx.select("session", (safe_ratio(F.col("close"), prev) - 1).alias("bench"))
    return calendar.select("date", "session").join(rets, "session", "left").select("date", "session", "bench")


def weak_index(panel: DataFrame, calendar: DataFrame, sessions: int = 20, index_code: str = INDEX_CODE) -> DataFrame:
    """Per calendar date: whether the index's latest close is below the mean of its closes over the last ``sessions``.

    Missing closes are skipped; a date without any close to compare is not weak.
    """
    days = calendar.select("date", "session").join(panel.filter(F.col("symbol") == F.lit(index_code)).select("session", "close"), "session", "left")
    ordered = Window.partitionBy(F.lit(1)).orderBy("session")  # one row per trading day
    latest = F.last("close", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    mean = F.avg("close").over(ordered.rowsBetween(1 - sessions, 0))
    return days.select("date", "session", F.coalesce(latest < mean, F.lit(False)).alias("weak_index"))


def portfolio_returns(
    holdings: DataFrame, trades: DataFrame, panel: DataFrame, calendar: DataFrame, runs: DataFrame,
    bench: DataFrame | None = None,
) -> DataFrame:
    """Daily report per run over its test segment: gross return, turnover, cost, account value.

    ret(s) = sum of weight(s-1) * return(s) over the book held on the previous
    session; an empty book earns 0.  cost = turnover * cost_rate; account =
    capital * running product of (1 + ret - cost).
    """
    held = holdings.select("symbol", (F.col("session") + 1).alias("session")).distinct()  # at most k a session and run
    rets = symbol_returns(panel).join(F.broadcast(held), ["symbol", "session"], "left_semi")
    gains = (
        holdings.select("run_id", (F.col("session") + 1).alias("session"), "symbol", "weight")
        .join(rets, ["symbol", "session"], "left")
        .groupBy("run_id", "session")
        .agg(F.sum(F.col("weight") * F.coalesce(F.col("r"), F.lit(0.0))).alias("ret"))
    )
    turnover = trades.groupBy("run_id", "session").agg(F.sum(F.abs("delta")).alias("turnover"))
    days = calendar.select("date", "session").crossJoin(F.broadcast(runs)).filter(
        (F.col("date") >= F.col("test_start")) & (F.col("date") <= F.col("test_end"))
    )
    report = (
        days.join(gains, ["run_id", "session"], "left")
        .join(turnover, ["run_id", "session"], "left")
        .withColumn("ret", F.coalesce("ret", F.lit(0.0)))
        .withColumn("turnover", F.coalesce("turnover", F.lit(0.0)))
        .withColumn("cost", F.col("turnover") * F.col("cost_rate"))
    )
    growth = Window.partitionBy("run_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    report = report.withColumn("account", F.col("capital") * F.product(1 + F.col("ret") - F.col("cost")).over(growth))
    if bench is not None:
        report = report.join(bench.select("session", "bench"), "session", "left")
    else:
        report = report.withColumn("bench", F.lit(None).cast("double"))
    return report.select(*REPORT_COLUMNS)
