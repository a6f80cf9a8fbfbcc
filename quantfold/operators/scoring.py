"""Signals, top-k selection and ROC AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import INDEX_CODE, round6
from quantfold.operators.ranking import totals_below


def formula_scores(factors: DataFrame, index_code: str = INDEX_CODE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deterministic signal: lower shadow ratio minus 20-session return, rounded to six decimals.

    ``keep`` names further columns of ``factors`` to return, such as labels.
    """
    return (
        factors.filter(
            (F.col("symbol") != F.lit(index_code))
            & F.col("lower_shadow_ratio").isNotNull()
            & F.col("return_20d").isNotNull()
        )
        .select("symbol", "date", round6(F.col("lower_shadow_ratio") - F.col("return_20d")).alias("score"), *keep)
    )


def daily_top_k(scores: DataFrame, k: int | str = 5, by: tuple[str, ...] = ("date",), score: str = "score") -> DataFrame:
    """Each group's ``k`` highest non-null scores, ties by ascending symbol, with ``rank`` 1..k.

    ``k`` may name a column (a per-run setting).  With a literal ``k`` the
    filter on ``row_number`` plans as a per-group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(score), F.asc("symbol"))
    limit = F.col(k) if isinstance(k, str) else F.lit(k)
    return (
        scores.filter(F.col(score).isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
    )


def _auc_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score; a hot score collapses map-side."""
    return df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC (ties count half) with its positive and negative counts; one row.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    The negatives below each score are summed up in ranges of scores, so no
    step puts all rows in one task.  AUC is NULL when a class is empty.
    """
    wins = totals_below(_auc_counts(df, score, label), "s", "neg").agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("wins"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return wins.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P") * F.col("N"))).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0.0)).cast("long").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0.0)).cast("long").alias("negatives"),
    )


def binned_auc(df: DataFrame, score: str, label: str, levels: int = 1000) -> DataFrame:
    """ROC AUC with scores resolved to about ``levels`` equal-frequency bins; counts stay exact.

    Bin edges come from an approximate quantile sketch (a few thousand numbers,
    not data rows); each row finds its bin by binary search in the JVM.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_score"), F.col(label).alias("_y")
    )
    binner = QuantileDiscretizer(
        numBuckets=levels, inputCol="_score", outputCol="_bin", relativeError=1e-4, handleInvalid="keep"
    )
    return roc_auc(binner.fit(rows).transform(rows), "_bin", "_y")
