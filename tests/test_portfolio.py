import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from quantfold.operators.portfolio import price_moves, run_table, symbol_returns, target_holdings, weak_index
from quantfold.plans.backtest_jobs import risk_controlled_backtest, top5_formula_backtest


def days(n):
    return [dt.date(2025, 1, d) for d in range(1, n + 1)]


def test_holdings_start_at_first_buyable_day_of_a_streak(spark):
    cal = spark.createDataFrame([(d, i) for i, d in enumerate(days(5))], "date date, session int")
    scores = spark.createDataFrame([(d, "A", 1.0) for d in days(5)[:3]], "date date, symbol string, score double")
    # picks on d1..d3 → candidates d2..d4; can_buy false, true, false (limit-up on d2 and d4)
    closes = [10.0, 11.0, 11.1, 12.5, 12.6]
    moves = spark.createDataFrame(
        [("A", d, i, c, c, (c / closes[i - 1] - 1) if i else None, None) for i, (d, c) in enumerate(zip(days(5), closes))],
        "symbol string, date date, session int, close double, open double, move_close double, move_open double",
    )
    runs = run_table(spark, test_start="2025-01-01", test_end="2025-01-05")
    held = sorted(r.date.day for r in target_holdings(scores, moves, cal, runs).collect())
    assert held == [3, 4]


def test_missing_or_zero_close_earns_nothing(spark):
    closes = [10.0, 0.0, 11.0, None, 12.0, 15.0]
    panel = spark.createDataFrame([("a", i, c) for i, c in enumerate(closes)], "symbol string, session int, close double")
    got = [r.r for r in symbol_returns(panel).orderBy("session").collect()]
    assert got == pytest.approx([0, 0, 0, 0, 0, 0.25])


@pytest.mark.parametrize(("closes", "held"), [
    ([10, 10, 10, 9.4, 9.4, 9.4, 9.4], [2, 3, 7]),  # bought on the 2nd, falls 6% on the 4th, out until the streak ends
    ([10, 9.4, 9.4, 9.4, 9.4, 9.4, 9.4], [2, 3, 4, 5, 7]),  # falls on the day it is bought
    ([10, 10, 9.5, 9.5, 9.5, 9.5, 8], [2, 3, 4, 5, 7]),  # exactly 5% is not enough; the fall on the 7th is the first day of a new streak
    ([10, 10, None, 9, 0, 9, 9], [2, 3, 4, 5, 7]),  # a missing or zero close triggers nothing
])
def test_stop_loss_ends_a_holding_for_its_streak(spark, closes, held):
    """Picks on the 1st to 4th and the 6th make candidates one session later."""
    cal = spark.createDataFrame([(d, i) for i, d in enumerate(days(7))], "date date, session int")
    scores = spark.createDataFrame([(days(7)[i], "A", 1.0) for i in (0, 1, 2, 3, 5)], "date date, symbol string, score double")
    panel = spark.createDataFrame([("A", d, i, None if c is None else float(c), None) for i, (d, c) in enumerate(zip(days(7), closes))],
                                  "symbol string, date date, session int, close double, open double")
    runs = run_table(spark, test_start="2025-01-01", test_end="2025-01-07", limit_move=9.0)
    found = lambda **rule: sorted(r.date.day for r in target_holdings(scores, price_moves(panel), cal, runs, **rule).collect())
    assert found(stop_loss=0.05) == held and found() == [2, 3, 4, 5, 7]


def test_index_is_weak_below_its_mean(spark):
    closes = [None, 10.0, 9.0, None, 12.0, 11.0, 8.0]
    cal = spark.createDataFrame([(d, i) for i, d in enumerate(days(7))], "date date, session int")
    panel = spark.createDataFrame([("SH000300", i, c) for i, c in enumerate(closes)], "symbol string, session int, close double")
    weak = [r.weak_index for r in weak_index(panel, cal, sessions=3).orderBy("date").collect()]
    assert weak == [False, False, True, True, False, True, True]


def test_backtest_without_a_trigger_equals_the_plain_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    columns = ["date", "ret", "bench", "turnover", "cost", "account"]
    plain = top5_formula_backtest(spark, root).select(*columns).orderBy("date").collect()
    calm = risk_controlled_backtest(spark, root, index_sessions=1, stop_loss=1.0).orderBy("date")
    assert [tuple(r) for r in calm.select(*columns).collect()] == [tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in r) for r in plain]
    risky = risk_controlled_backtest(spark, root).collect()
    assert len(risky) == len(plain) and any(r.weak_index for r in risky)


def test_only_candidates_meet_their_price_moves(spark):
    """Joining every row of the market for a handful of picks a day would move the whole panel."""
    rows = [(s, d, i, 10.0, 10.0) for i, d in enumerate(days(4)) for s in "ABCDEFGH"]
    panel = spark.createDataFrame(rows, "symbol string, date date, session int, close double, open double")
    scores = panel.select("symbol", "date", F.ascii("symbol").cast("double").alias("score"))
    book = target_holdings(scores, price_moves(panel), panel.select("date", "session").distinct(), run_table(spark, k=2), restrict_picks=False)
    assert sorted((r.session, r.symbol) for r in book.collect()) == [(i, s) for i in (1, 2, 3) for s in "GH"]
    assert "LeftSemi" in book._jdf.queryExecution().optimizedPlan().toString()
