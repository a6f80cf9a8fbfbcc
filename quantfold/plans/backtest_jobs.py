"""Signal, rotation backtest and performance jobs.

The default run mirrors the project's configured backtest: top 5 daily,
bought one session after the signal, ±9.5% price-limit filter on the close,
no costs, 1,000,000 capital, test segment 2024-07-01 to 2025-12-30.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE
from quantfold.operators.calendar import date_sessions
from quantfold.operators.metrics import information_ratio as info_ratio
from quantfold.operators.metrics import (
    drawdown,
    equity_curve,
    index_declines,
    long_returns,
    performance_summary as perf,
    returns_in_declines,
)
from quantfold.operators.portfolio import (
    REPORT_COLUMNS,
    benchmark_returns,
    portfolio_returns,
    price_moves,
    rebalance_trades as trades_of,
    run_table,
    target_holdings as holdings_of,
    tradability,
    turnover_summary,
    weak_index,
)
from quantfold.operators.scoring import daily_top_k, formula_scores as formula_of, roc_auc
from quantfold.plans.common import Pipeline, between
from quantfold.report import say
from quantfold.session import job_dir
from quantfold.sources.landings import read_landing
from quantfold.sources.runs import RunStore


TEST_START, TEST_END = "2024-07-01", "2025-12-30"
LABEL_END = "2025-12-31"


def _scores(p: Pipeline) -> DataFrame:
    return p._get("formula_scores", lambda: formula_of(p.factors))


def formula_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in signal per stock and date: lower shadow ratio minus 20-session return (6 decimals)."""
    return _scores(Pipeline(spark, root))


def formula_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the formula score against the burst class on labelled test rows."""
    labelled = Pipeline(spark, root).factors_and_labels.filter(between("date", TEST_START, LABEL_END) & F.col("label_max_ret").isNotNull())
    return roc_auc(formula_of(labelled, keep=("label_class",)), "score", "label_class")


def daily_top5_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each trading day's five highest formula scores, ties by symbol."""
    return daily_top_k(_scores(Pipeline(spark, root)), 5).select("date", "rank", "symbol", "score")


def tradability_mask(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stock could be bought or sold on each session under the ±9.5% limit."""
    p = Pipeline(spark, root)
    return tradability(price_moves(p.panel), 0.095, "close").select("symbol", "date", "move", "can_buy", "can_sell")


def limit_move_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day: stocks traded, at the up or down limit, and blocked from buying."""
    p = Pipeline(spark, root)
    traded = price_moves(p.panel).filter(F.col("close").isNotNull())
    return tradability(traded, 0.095, "close").groupBy("date").agg(
        F.count(F.lit(1)).alias("traded"),
        F.count(F.when(F.col("move") >= 0.095, 1)).alias("limit_up"),
        F.count(F.when(F.col("move") <= -0.095, 1)).alias("limit_down"),
        F.count(F.when(~F.col("can_buy"), 1)).alias("blocked_buys"),
    )


class Backtest:
    """One or many runs of the rotation over a pipeline's panel and a score table."""

    def __init__(self, p: Pipeline, runs: DataFrame, scores: DataFrame, restrict_picks: bool, stop_loss: float | None = None):
        self.p, self.runs = p, runs
        moves = price_moves(p.panel)
        self.holdings = holdings_of(scores, moves, p.calendar, runs, restrict_picks, stop_loss).checkpoint()
        self.trades = trades_of(self.holdings, p.calendar)
        self.bench = benchmark_returns(p.panel, p.calendar)
        self.report = portfolio_returns(self.holdings, self.trades, p.panel, p.calendar, runs, self.bench)


def _default_backtest(p: Pipeline, restrict_picks: bool = False) -> Backtest:
    return Backtest(p, run_table(p.spark), _scores(p), restrict_picks)


def target_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Daily target book of the top-5 rotation over the whole calendar."""
    bt = _default_backtest(Pipeline(spark, root))
    return bt.holdings.select("date", "session", "symbol", "weight")


def rebalance_trades(spark: SparkSession, root: str) -> DataFrame:
    """Buy, sell or keep per symbol between consecutive sessions, with the weight change."""
    bt = _default_backtest(Pipeline(spark, root))
    return bt.trades.select("date", "symbol", "prev_weight", "weight", "delta", "action")


def portfolio_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross return, turnover, cost and account value of the top-5 book over the test period."""
    bt = _default_backtest(Pipeline(spark, root))
    return bt.report.select("date", "ret", "turnover", "cost", "account")


def benchmark_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily close-to-close return of the index for each report day."""
    p = Pipeline(spark, root)
    return date_sessions(benchmark_returns(p.panel, p.calendar), TEST_START, TEST_END).select("date", "bench")


def _returns(spark: SparkSession, root: str) -> DataFrame:
    bt = _default_backtest(Pipeline(spark, root))
    return long_returns(bt.report.drop("run_id"))


def equity_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative equity of the strategy and the benchmark, day by day."""
    return equity_curve(_returns(spark, root)).select("series", "date", "r", "equity")


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown of each equity curve against its running peak."""
    return drawdown(equity_curve(_returns(spark, root))).select("series", "date", "equity", "peak", "drawdown")


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total and annualized return, Sharpe ratio and maximum drawdown for strategy and benchmark."""
    return perf(_returns(spark, root))


def information_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Annualized information ratio of the strategy's daily returns over the benchmark's."""
    bt = _default_backtest(Pipeline(spark, root))
    return info_ratio(bt.report)


def _print_summary(report: DataFrame, keys=("run_id",)) -> DataFrame:
    summary = perf(long_returns(report), keys=(*keys, "series"))
    for row in summary.orderBy(*keys, "series").collect():  # one row per run and series
        say("performance %s", row.asDict())
    return summary


def say_side_by_side(summary: DataFrame, columns: str) -> None:
    """Print one table: a line per indicator, a column for each value of ``columns``."""
    indicators = ["total_return", "annualized_return", "sharpe", "max_drawdown"]
    rows = sorted(summary.select(columns, *indicators).collect(), key=lambda r: r[columns])  # one row per column
    say("%-20s%s", "", "".join(f"{r[columns]:>16}" for r in rows))
    for name in indicators:
        say("%-20s%s", name, "".join(f"{'-' if r[name] is None else format(r[name], '.4f'):>16}" for r in rows))


def top5_formula_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The top-5 rotation on the formula score over the test segment, recorded as run bt-0001."""
    p = Pipeline(spark, root)
    runs = run_table(spark)
    scores = _scores(p).filter(between("date", TEST_START, TEST_END))
    bt = Backtest(p, runs, scores, restrict_picks=True)
    store = RunStore(spark, out or job_dir(spark, "runs"))
    created = runs.select("run_id", F.localtimestamp().alias("created_at"))
    store.record_scores(scores.withColumn("run_id", F.lit("bt-0001")), created)
    report = store.record_report(bt.report, created)
    _print_summary(report)
    return report.select(*REPORT_COLUMNS)


def risk_controlled_backtest(
    spark: SparkSession, root: str, out: str | None = None, index_sessions: int = 20, stop_loss: float = 0.05
) -> DataFrame:
    """The top-5 rotation with drawdown control, recorded as run bt-risk and printed beside the plain one.

    Nothing is picked on dates when the index closes below its mean of ``index_sessions``,
    and a holding that loses more than ``stop_loss`` in one session is sold.
    """
    p = Pipeline(spark, root)
    scores = _scores(p).filter(between("date", TEST_START, TEST_END)).checkpoint()
    weak = weak_index(p.panel, p.calendar, index_sessions).checkpoint()
    strong = weak.filter(~F.col("weak_index")).select("date")
    runs = run_table(spark, run_id="bt-risk")
    bt = Backtest(p, runs, scores.join(F.broadcast(strong), "date", "left_semi"), restrict_picks=True, stop_loss=stop_loss)
    created = runs.select("run_id", F.localtimestamp().alias("created_at"))
    report = RunStore(spark, out or job_dir(spark, "runs")).record_report(bt.report, created)
    plain = Backtest(p, run_table(spark), scores, restrict_picks=True).report
    both = long_returns(report.select(*REPORT_COLUMNS).unionByName(plain)).filter("series = 'strategy'")
    say_side_by_side(perf(both, keys=("run_id",)), "run_id")
    return report.join(F.broadcast(weak), "date").select(*REPORT_COLUMNS[1:], "weak_index")


def run_configs(spark: SparkSession, root: str) -> DataFrame:
    """Configured runs, repeated rows counted once."""
    return read_landing(spark, root, "run_configs").dropDuplicates(["run_id"])


def index_decline_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """How the top-5 rotation fares in each decline of the index, over the whole history."""
    p = Pipeline(spark, root)
    bt = Backtest(p, run_table(spark, test_start="1900-01-01", test_end="9999-12-31"), _scores(p), restrict_picks=False)
    index = p.panel.filter(F.col("symbol") == INDEX_CODE).select("date", "close")
    return returns_in_declines(index_declines(index).checkpoint(), bt.report.select("date", "ret")).select(
        "peak_date", "trough_date", "end_date", "recovered", "bench_return", "strategy_return", "strategy_drawdown"
    )


def run_turnover_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per configured run: mean daily turnover, return lost to costs, and share of days fully invested."""
    store, bt = _record_all_runs(spark, root, out)
    return turnover_summary(store.reports(), bt.holdings, bt.runs)


def _record_all_runs(spark: SparkSession, root: str, out: str | None) -> tuple[RunStore, Backtest]:
    p = Pipeline(spark, root)
    configs = run_configs(spark, root)
    runs = configs.select(*[c for c in configs.columns if c in
                            ("run_id", "k", "delay", "limit_move", "fill_price", "cost_rate", "capital",
                             "test_start", "test_end")])
    bt = Backtest(p, runs, _scores(p), restrict_picks=True)
    store = RunStore(spark, out or job_dir(spark, "runs"))
    store.record_report(bt.report, configs.select("run_id", "created_at"))
    return store, bt


def multi_run_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every configured run evaluated in one job on the formula score, each report recorded."""
    return _record_all_runs(spark, root, out)[0].reports().select(*REPORT_COLUMNS)


def latest_run_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily report of the most recently recorded run (greatest created_at, then run_id)."""
    return _record_all_runs(spark, root, out)[0].latest_report().select(*REPORT_COLUMNS)


def latest_run_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest recorded run's strategy and benchmark performance, side by side."""
    report = _record_all_runs(spark, root, out)[0].latest_report()
    summary = perf(long_returns(report), keys=("run_id", "series"))
    say_side_by_side(summary, "series")
    return summary.select("run_id", "series", "n", "total_return", "annualized_return", "sharpe", "max_drawdown")


def date_segments(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates tagged with each run's train, valid (= test, as configured) and test segments."""
    p = Pipeline(spark, root)
    configs = run_configs(spark, root)
    segs = configs.select(
        "run_id",
        F.explode(F.array(
            F.struct(F.lit("train").alias("segment"), F.col("train_start").alias("s"), F.col("train_end").alias("e")),
            F.struct(F.lit("valid").alias("segment"), F.col("test_start").alias("s"), F.col("test_end").alias("e")),
            F.struct(F.lit("test").alias("segment"), F.col("test_start").alias("s"), F.col("test_end").alias("e")),
        )).alias("seg"),
    ).select("run_id", "seg.*")
    cal = p.calendar.select("date")
    return segs.join(F.broadcast(cal), (F.col("date") >= F.col("s")) & (F.col("date") <= F.col("e"))).select(
        "run_id", "segment", "date"
    )


def class_balance(spark: SparkSession, root: str, split: str = "2024-07-01") -> DataFrame:
    """Sample count and burst positive rate in the classifier's train and test splits."""
    p = Pipeline(spark, root)
    rows = p.labels.filter(
        (F.col("symbol") != "SH000300") & between("date", "2020-01-01", LABEL_END) & F.col("label_max_ret").isNotNull()
    )
    tagged = rows.withColumn("split", F.when(F.col("date") < F.lit(split).cast("date"), "train").otherwise("test"))
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("label_class").alias("positive_rate")
    )
