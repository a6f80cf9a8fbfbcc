"""Reports with results worked out by hand, on small made-up rows."""

import datetime as dt

import pytest

from quantfold.operators.audits import refetch_worklist
from quantfold.operators.ingest import bar_schema, load_requested_history, reload_history
from quantfold.operators.portfolio import run_table, turnover_summary
from quantfold.sources.landings import HISTORY_BARS


def day(n):
    return dt.date(2025, 1, n)


def test_turnover_costs_and_full_days(spark):
    report = [("r1", day(1), 0.0, 1.0, 0.01), ("r1", day(2), 0.1, 0.0, 0.0), ("r2", day(1), 0.2, 0.5, 0.0)]
    held = [("r1", day(1), "a"), ("r1", day(2), "a"), ("r1", day(2), "b")]
    runs = run_table(spark, run_id="r1", k=2).unionByName(run_table(spark, run_id="r2", k=2))
    out = turnover_summary(
        spark.createDataFrame(report, "run_id string, date date, ret double, turnover double, cost double"),
        spark.createDataFrame(held, "run_id string, date date, symbol string"), runs,
    )
    got = {r.run_id: r for r in out.collect()}
    assert (got["r1"].days, got["r1"].mean_turnover, got["r1"].full_share) == (2, 0.5, 0.5)
    assert got["r1"].cost_drag == pytest.approx(1.1 - 0.99 * 1.1)
    assert (got["r2"].cost_drag, got["r2"].full_share) == (0.0, 0.0)


def test_worklist_holds_codes_without_history_or_with_broken_prices(spark):
    bars = [
        ("ok", day(1), 9.0, 10.0), ("ok", day(3), 10.0, 11.0), ("ok", day(3), 10.0, 11.0),
        ("split", day(1), 9.0, 10.0), ("split", day(2), 5.0, 5.5), ("split", day(3), 5.5, 5.6), ("split", day(4), 7.0, 7.0),
        ("junk", day(1), 9.0, 0.0), ("junk", day(2), 5.0, 5.5), ("old", day(1), 9.0, 10.0), ("old", day(2), 1.0, 1.0),
        ("either", day(1), 9.0, 10.0), ("either", day(2), 3.0, 4.0), ("either", day(2), 10.0, 12.0),
    ]
    full = [(code, d, None, None, None, close, pre, None, None, None, None, None) for code, d, pre, close in bars]
    at = dt.datetime(2025, 1, 5)
    landed = [(c, at) for c in ("ok", "split", "junk", "new", "either")] + [("old", dt.datetime(2025, 1, 4))]
    out = refetch_worklist(
        spark.createDataFrame(full, bar_schema()), spark.createDataFrame(landed, "code string, fetched_at timestamp_ntz"),
        spark.createDataFrame([(c,) for c in ("ok", "split", "junk", "old", "either")], "requested_code string"),
    )
    assert sorted(map(tuple, out.collect())) == [("new", True, 0, None), ("split", False, 2, day(2))]


def test_requested_history_keeps_to_the_newest_valid_request(spark):
    at = dt.datetime(2025, 1, 9)
    price = {1: "10", 2: "11", 3: "12", 4: "13"}
    history = spark.createDataFrame(
        [(code, at, f"2025-01-0{d}", "9", p, p, p, "1", "1", "1", "1", "1", "1") for code in ("a", "b") for d, p in price.items()], HISTORY_BARS
    )
    kinds = "request_id string, code string, start_date string, end_date string, requested_at timestamp_ntz"
    asked = [("1", "a", "20250101", "20250104", at), ("2", "a", "20250102", "20250103", at), ("3", "a", "20250230", "20250301", at), ("4", "c", "20250101", "20250104", at)]
    got = load_requested_history(history, spark.createDataFrame(asked, kinds)).orderBy("trade_date").collect()
    assert [(r.ts_code, r.trade_date, r.close, r.pre_close) for r in got] == [("a", day(2), 11.0, 9.0), ("a", day(3), 12.0, 11.0)]
    everything = spark.createDataFrame([(c, c, "20240101", "20260101", at) for c in "ab"], kinds)
    assert sorted(map(tuple, load_requested_history(history, everything).collect())) == sorted(map(tuple, reload_history(history).collect()))
