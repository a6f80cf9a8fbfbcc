"""Jobs over the aligned panel: factors, labels, cross-sections and gap reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE
from quantfold.operators.factors import FACTOR_NAMES, feature_matrix
from quantfold.operators.panel import PANEL_COLUMNS, panel_slice, suspension_gaps
from quantfold.plans.common import Pipeline

#: Sessions before a row that its factors read.
LOOKBACK = 20


def latest_day(p: Pipeline, lookback: int = 0) -> DataFrame:
    """Panel rows of the latest calendar date, and of ``lookback`` sessions before it; see ``panel_slice``."""
    latest = p.calendar.agg(F.max("date")).first()[0]
    return panel_slice(p.store.by_year, p.calendar, latest, latest, lookback, lookahead=0)


def factor_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The eight shake-out factors for every panel row, windows counted in calendar sessions."""
    return Pipeline(spark, root).factors


def forward_labels(spark: SparkSession, root: str) -> DataFrame:
    """Next-session high return, its burst class (> 4%) and next-session close return per panel row."""
    return Pipeline(spark, root).labels


def latest_cross_section(spark: SparkSession, root: str) -> DataFrame:
    """All panel rows on the panel's latest date, gap rows included."""
    return latest_day(Pipeline(spark, root)).select(*PANEL_COLUMNS)


def lower_shadow_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """On the latest trading day, the ``k`` stocks with the longest lower shadow and their factors.

    Only the day and the sessions that its factors look back on are read.  The top
    ``k`` are found with an ordered limit (a bounded heap per task, no full sort).
    """
    rows = latest_day(Pipeline(spark, root), LOOKBACK)
    factors = feature_matrix(rows, FACTOR_NAMES, [], keep=["symbol", "date", "session", "close", "in_range"])
    day = factors.filter(
        F.col("in_range") & (F.col("symbol") != F.lit(INDEX_CODE)) & F.col("close").isNotNull() & F.col("lower_shadow_ratio").isNotNull()
    )
    top = day.orderBy(F.desc("lower_shadow_ratio"), "symbol").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("lower_shadow_ratio"), "symbol")).cast("int"))
    return ranked.select("rank", "symbol", "date", *FACTOR_NAMES)


def suspension_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: panel sessions, gap sessions, the longest run of gaps and the gap share."""
    return suspension_gaps(Pipeline(spark, root).panel)
