import datetime as dt
import random

import pytest
from quantfold.operators.scoring import binned_auc, daily_top_k, roc_auc


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_hand_case_and_brute_force(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert roc_auc(df, "s", "y").first().auc == pytest.approx(0.875)
    rng = random.Random(3)
    pairs = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(3000)] + [(None, 1), (0.5, None)]
    df = spark.createDataFrame(pairs, "s double, y int")
    got = roc_auc(df, "s", "y").first()
    clean = [(s, y) for s, y in pairs if s is not None and y is not None]
    assert got.auc == pytest.approx(brute_auc(clean), abs=1e-12)
    assert got.positives == sum(y for _, y in clean)
    assert abs(binned_auc(df, "s", "y").first().auc - got.auc) <= 0.01


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    row = roc_auc(df, "s", "y").first()
    assert row.auc is None and row.positives == 2 and row.negatives == 0


def test_top_k_ties_by_symbol(spark):
    day = dt.date(2025, 1, 2)
    df = spark.createDataFrame([(day, s, v) for s, v in [("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", None)]],
                               "date date, symbol string, score double")
    got = [(r.rank, r.symbol) for r in daily_top_k(df, 2).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a")]
