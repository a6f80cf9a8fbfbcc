"""Research jobs: ranked training sets, the burst classifier, the rank regressor and their reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE
from quantfold.operators.factors import FACTOR_NAMES
from quantfold.operators.metrics import information_ratio as info_ratio
from quantfold.operators.metrics import long_returns, performance_summary
from quantfold.operators.models import (
    feature_importance,
    judge_rounds,
    predict_probability,
    score_rows,
    staged_scores,
    train_classifier,
    train_rank_regressor,
)
from quantfold.operators.portfolio import REPORT_COLUMNS, run_table
from quantfold.operators.ranking import approx_percentile_ranks, large_group_rank_norm, rank_correlation, rank_dataset, walk_forward_split
from quantfold.operators.scoring import binned_auc as binned_auc_of, formula_scores, roc_auc
from quantfold.plans.backtest_jobs import Backtest
from quantfold.plans.common import Pipeline, between
from quantfold.report import say
from quantfold.session import job_dir
from quantfold.sources.runs import RunStore


HELD_BACK = "2024-04-01"
TRAIN_START, SPLIT, TEST_END = "2020-01-01", "2024-07-01", "2025-12-31"
RANK_TRAIN = ("2021-01-01", "2024-06-30")
RANK_TEST = ("2024-07-01", "2025-12-30")
WALK_FORWARD = [("2024-07-01", "2024-12-31"), ("2025-01-01", "2025-06-30"), ("2025-07-01", "2025-12-30")]
#: MLlib has no L1/L2 leaf penalties; a least leaf of this share of the training rows stands in for heavy ones.
LEAF_SHARE = 0.05


def _stocks(df: DataFrame) -> DataFrame:
    return df.filter(F.col("symbol") != F.lit(INDEX_CODE))


def _ranked(p: Pipeline, with_label: bool) -> DataFrame:
    matrix = _stocks(p.factors_and_labels).select("symbol", "date", *FACTOR_NAMES, "label_next_ret")
    if not with_label:
        return rank_dataset(matrix, FACTOR_NAMES)
    return rank_dataset(matrix, FACTOR_NAMES, "label_next_ret").withColumnRenamed("label_next_ret", "label")


def ranked_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Per-date centred percentile ranks of the eight factors (zero-filled) and of the next-day return label."""
    return _ranked(Pipeline(spark, root), with_label=True).select("symbol", "date", *FACTOR_NAMES, "label")


def approx_cross_section_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-date percentile (0..1) of each factor from quantile sketches, no per-date sort."""
    p = Pipeline(spark, root)
    return approx_percentile_ranks(_stocks(p.factors), FACTOR_NAMES).select("symbol", "date", *FACTOR_NAMES)


def factor_rank_ic(spark: SparkSession, root: str) -> DataFrame:
    """Per date and factor: rank correlation with the next session's return, to see which factors carry signal."""
    rows = _stocks(Pipeline(spark, root).factors_and_labels)
    long = rows.unpivot(["date", "label_next_ret"], FACTOR_NAMES, "factor", "value")
    daily = rank_correlation(long, "value", "label_next_ret", ("date", "factor")).select("date", "factor", "pairs", "ic").checkpoint()
    for row in daily.groupBy("factor").agg(F.avg("ic").alias("mean_ic")).orderBy("factor").collect():  # one row per factor
        say("mean rank correlation of %s: %s", row.factor, row.mean_ic)
    return daily


def pooled_factor_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Where each factor value of a stock stands among those of all stocks and dates.

    One row for each stock, date and factor that has a value: ``value`` and its centred
    rank ``pooled_rank``, from about -1.73 (lowest ever) to 1.73.  Ranks within a date hide that
    a whole market is unusual; these show it.
    """
    rows = _stocks(Pipeline(spark, root).factors)
    values = rows.unpivot(["symbol", "date"], FACTOR_NAMES, "factor", "value").where("value is not null")
    return large_group_rank_norm(values.withColumn("pooled_rank", F.col("value")), "pooled_rank", by=("factor",))


def binned_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the formula score against the burst class from about 1,000 score levels."""
    labelled = Pipeline(spark, root).factors_and_labels.filter(between("date", SPLIT, TEST_END) & F.col("label_max_ret").isNotNull())
    return binned_auc_of(formula_scores(labelled, keep=("label_class",)), "score", "label_class")


class BurstClassifier:
    """The research job's classifier: fitted on labelled stock rows before the split date."""

    def __init__(self, p: Pipeline, max_iter: int = 60):
        self.p = p
        rows = _stocks(p.factors_and_labels).fillna(0.0, subset=FACTOR_NAMES)
        train = rows.filter(
            between("date", TRAIN_START, "2024-06-30") & F.col("label_max_ret").isNotNull()
        )
        self.model = train_classifier(train, FACTOR_NAMES, "label_class", max_iter=max_iter)
        self.rows = rows

    def test_scores(self) -> DataFrame:
        test = self.rows.filter(between("date", SPLIT, TEST_END))
        return predict_probability(self.model, test).select("symbol", "date", "prob_burst")

    def auc(self) -> DataFrame:
        labelled = self.rows.filter(between("date", SPLIT, TEST_END) & F.col("label_max_ret").isNotNull())
        return roc_auc(predict_probability(self.model, labelled), "prob_burst", "label_class")

    def importance(self, path: str) -> DataFrame:
        return feature_importance(self.p.spark, self.model, FACTOR_NAMES, path)

    def picks(self, k: int = 10) -> DataFrame:
        latest = self.p.panel.agg(F.max("date").alias("date"))
        day = self.rows.join(F.broadcast(latest), "date", "left_semi").filter(F.col("close").isNotNull())
        scored = predict_probability(self.model, day)
        top = scored.orderBy(F.desc("prob_burst"), "symbol").limit(k)
        return top.select(
            F.row_number().over(Window.orderBy(F.desc("prob_burst"), "symbol")).cast("int").alias("rank"),
            "symbol", "date", "prob_burst", "turnover", "amplitude", "return_20d",
        )


def burst_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the burst classifier and score every test-period stock row with a burst probability."""
    return BurstClassifier(Pipeline(spark, root)).test_scores()


def burst_round_selection(spark: SparkSession, root: str, out: str | None = None, max_rounds: int = 500) -> DataFrame:
    """Judge every number of boosting rounds up to ``max_rounds`` on the last quarter before the test period.

    One model is fitted on the dates before that quarter; its first so many trees are the model
    of so many rounds.  Both parts leave out their last date, whose label reads the next
    period.  Prints the chosen model's AUC on the test period, which plays no part in the choice.
    """
    p = Pipeline(spark, root)
    rows = _stocks(p.factors_and_labels).filter(F.col("label_max_ret").isNotNull()).fillna(0.0, subset=FACTOR_NAMES)
    rows = rows.select("date", "label_class", *FACTOR_NAMES).checkpoint()
    fitting, _ = walk_forward_split(rows.filter(F.col("date") >= TRAIN_START), p.calendar, HELD_BACK, SPLIT, train_months=1200)
    held_back, test = walk_forward_split(rows.filter(F.col("date") >= HELD_BACK), p.calendar, SPLIT, TEST_END)
    model = train_classifier(fitting, FACTOR_NAMES, "label_class", max_iter=max_rounds)
    path = out or job_dir(spark, "burst-rounds")
    judged = judge_rounds(staged_scores(model, held_back, FACTOR_NAMES, f"{path}/nodes", ["label_class"]), "label_class").checkpoint()
    if chosen := judged.filter("chosen").first():
        scored = staged_scores(model, test, FACTOR_NAMES, f"{path}/chosen", ["label_class"], [chosen.rounds])
        say("%s rounds: AUC %s on held-back dates, %s on the test period", chosen.rounds, chosen.auc, judge_rounds(scored, "label_class").first().auc)
    return judged


def burst_classifier_auc(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out ROC AUC of the burst classifier on labelled test rows."""
    return BurstClassifier(Pipeline(spark, root)).auc()


def burst_feature_importance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split counts and gain shares of the eight factors in the fitted classifier."""
    clf = BurstClassifier(Pipeline(spark, root))
    return clf.importance(out or job_dir(spark, "burst-model"))


def next_day_burst_picks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The research job: fit, report AUC and importances, and list the latest day's ten likeliest bursts."""
    clf = BurstClassifier(Pipeline(spark, root))
    auc = clf.auc().first()
    say("hold-out AUC %s (positives %s, negatives %s)", auc.auc, auc.positives, auc.negatives)
    for row in clf.importance(out or job_dir(spark, "burst-model")).orderBy("rank").limit(10).collect():
        say("importance %s", row.asDict())
    picks = clf.picks()
    for row in picks.collect():  # at most ten rows
        say("pick %s", row.asDict())
    return picks


def _regressor_scores(p: Pipeline, max_iter: int = 100) -> DataFrame:
    """Fit the rank regressor and score the test segment."""
    train = _ranked(p, with_label=True).filter(between("date", *RANK_TRAIN)).checkpoint(eager=True)
    model = train_rank_regressor(train, FACTOR_NAMES, "label", max_iter=max_iter, min_share=LEAF_SHARE)
    rows = _ranked(p, with_label=False).filter(between("date", *RANK_TEST))
    return score_rows(model, rows).select("symbol", "date", "score")


def rank_regressor_signals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the rank regressor on ranked factors and score every test-segment row, recorded as bt-0001."""
    p = Pipeline(spark, root)
    scores = _regressor_scores(p).checkpoint(eager=True)
    created = run_table(spark).select("run_id", F.localtimestamp().alias("created_at"))
    RunStore(spark, out or job_dir(spark, "runs")).record_scores(scores.withColumn("run_id", F.lit("bt-0001")), created)
    return scores


def walk_forward_signals(
    spark: SparkSession, root: str, out: str | None = None, windows: list[tuple[str, str]] = WALK_FORWARD, max_iter: int = 100
) -> DataFrame:
    """Score each window with a rank regressor trained on the three years before it, recorded as bt-walk.

    No model sees a price dated in or after the window that it scores.  Prints each
    window's mean daily rank correlation with the next session's return.
    """
    p = Pipeline(spark, root)
    labelled, rows = _ranked(p, with_label=True).checkpoint(), _ranked(p, with_label=False).checkpoint()
    parts = []
    for start, end in windows:
        train, _ = walk_forward_split(labelled, p.calendar, start, end)
        model = train_rank_regressor(train, FACTOR_NAMES, "label", max_iter=max_iter, min_share=LEAF_SHARE)
        _, window = walk_forward_split(rows, p.calendar, start, end)
        parts.append(score_rows(model, window).select("symbol", "date", F.lit(start).cast("date").alias("window_start"), "score"))
    scores = reduce(DataFrame.unionByName, parts).checkpoint()
    created = run_table(spark, run_id="bt-walk").select("run_id", F.localtimestamp().alias("created_at"))
    RunStore(spark, out or job_dir(spark, "runs")).record_scores(scores.withColumn("run_id", F.lit("bt-walk")), created)
    labels = p.labels.select("symbol", "date", "label_next_ret")
    daily = rank_correlation(scores.join(labels, ["symbol", "date"]), "score", "label_next_ret", ("window_start", "date"))
    for row in daily.groupBy("window_start").agg(F.avg("ic").alias("ic")).orderBy("window_start").collect():  # one row per window
        say("mean daily rank correlation from %s: %s", row.window_start, row.ic)
    return scores


def model_signal_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The backtest job: rank-model signals, top-5 rotation, recorded report and performance indicators."""
    p = Pipeline(spark, root)
    scores = _regressor_scores(p).checkpoint(eager=True)
    runs = run_table(spark)
    bt = Backtest(p, runs, scores, restrict_picks=True)
    store = RunStore(spark, out or job_dir(spark, "runs"))
    created = runs.select("run_id", F.localtimestamp().alias("created_at"))
    store.record_scores(scores.withColumn("run_id", F.lit("bt-0001")), created)
    report = store.record_report(bt.report, created)
    for row in performance_summary(long_returns(report), keys=("run_id", "series")).collect():
        say("performance %s", row.asDict())
    for row in info_ratio(report, keys=("run_id",)).collect():
        say("information ratio %s", row.asDict())
    return report.select(*REPORT_COLUMNS)
