import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantfold.operators import panel
from quantfold.operators.factors import FACTOR_NAMES, LABEL_NAMES, feature_matrix
from quantfold.operators.panel import Store, build_store, update_store
from quantfold.functions import ref
from quantfold.operators.enrich import STORE_FIELDS

SCHEMA = "symbol string, date date, " + ", ".join(f"{f} double" for f in STORE_FIELDS)


def bar(sym, day, close=None, open_=None, high=None, low=None, volume=1.0, turnover=1.0):
    return (sym, dt.date(2025, 1, day), open_, close, high, low, volume, 1.0, 1.0, turnover, 0.0, 0.0, 0.0)


def test_alignment_keeps_gaps_and_drops_dates_after_range(spark):
    rows = [bar("A", 1, 10.0), bar("A", 3, 12.0), bar("B", 2, 5.0), bar("B", 4, 5.0)]
    store = build_store(spark.createDataFrame(rows, SCHEMA))
    panel = {(r.symbol, r.date.day): r for r in store.panel.collect()}
    assert sorted(k for k in panel if k[0] == "A") == [("A", 1), ("A", 2), ("A", 3)]
    assert panel[("A", 2)].close is None
    fm = feature_matrix(store.panel, {"prev": ref(F.col("close"), 1)}, keep=["symbol", "date"])
    prev = {(r.symbol, r.date.day): r.prev for r in fm.collect()}
    assert prev[("A", 3)] is None and prev[("A", 2)] == 10.0


def test_few_and_many_repeated_keys_give_the_same_panel(spark, monkeypatch):
    rows = [bar("A", 1, 10.0), bar("a ", 1, 9.0), bar("A", 4, 12.1), bar("B", 2, None), bar("B", 2, 5.0), bar(None, 1, 3.0), bar(None, 3, 3.0)]
    rows = spark.createDataFrame(rows, SCHEMA)
    found = []
    for most in (panel.MOST_REPEATED, 0):
        monkeypatch.setattr(panel, "MOST_REPEATED", most)
        found.append(sorted(((r.symbol or "", r.date.day, r.session, r.close) for r in build_store(rows).panel.collect()), key=lambda r: r[:2]))
    near = pytest.approx(12.1, abs=1e-6)
    nameless = [("", 1, 0, None), ("", 2, 1, None), ("", 3, 2, None)]  # rows without a symbol keep their sessions, not their values
    assert found[0] == found[1] == [*nameless, ("A", 1, 0, 9.0), ("A", 2, 1, None), ("A", 3, 2, None), ("A", 4, 3, near), ("B", 2, 1, None)]


def test_factor_hand_cases(spark):
    rows = [bar("A", 1, close=10.0, open_=10.0, high=10.0, low=10.0, turnover=0.0),
            bar("A", 2, close=10.5, open_=10.2, high=11.0, low=9.5, turnover=0.0)]
    store = build_store(spark.createDataFrame(rows, SCHEMA))
    out = {r.date.day: r for r in feature_matrix(store.panel, FACTOR_NAMES, LABEL_NAMES).collect()}
    assert out[2].amplitude == pytest.approx(0.15, rel=1e-6)
    assert out[2].lower_shadow_ratio == pytest.approx(0.066667, abs=1e-6)
    assert out[2].turnover_ratio_5d is None
    assert out[1].label_max_ret == pytest.approx(0.1, rel=1e-6) and out[1].label_class == 1
    assert out[2].label_max_ret is None and out[2].label_class == 0


def test_rolling_mean_and_std_skip_nulls(spark):
    rows = [bar("A", 1, close=10.0), bar("A", 2, close=None, open_=1.0), bar("A", 3, close=14.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    store = build_store(df)
    from quantfold.functions import rolling_mean, rolling_std

    out = store.panel.select("date", rolling_mean(F.col("close"), 3).alias("m"), rolling_std(F.col("close"), 3).alias("s"))
    got = {r.date.day: (r.m, r.s) for r in out.collect()}
    assert got[1] == (10.0, None) and got[2] == (10.0, None)
    assert got[3][0] == 12.0 and got[3][1] == pytest.approx(2.828427, abs=1e-6)


def test_rsi_divides_by_fourteen_twice(spark):
    rows = [bar("A", d, close=11.0 if d % 2 else 9.0, open_=10.0) for d in range(1, 15)]
    store = build_store(spark.createDataFrame(rows, SCHEMA))
    out = feature_matrix(store.panel, ["rsi_sim_14"]).orderBy("date").collect()
    assert len(out) == 14 and out[-1].rsi_sim_14 == pytest.approx(0.5 / 14)


def test_update_extends_known_and_adds_new_symbols(spark):
    stored = build_store(spark.createDataFrame([bar("A", 1, 1.0), bar("A", 2, 1.0)], SCHEMA))
    batch = spark.createDataFrame([bar("A", 2, 9.0), bar("A", 4, 2.0), bar("B", 3, 3.0)], SCHEMA)
    new, added = update_store(stored, batch)
    cal = sorted(r.date.day for r in new.calendar.collect())
    assert cal == [1, 2, 3, 4]
    rows = {(r.symbol, r.date.day): r.close for r in new.panel.collect()}
    assert rows == {("A", 1): 1.0, ("A", 2): 1.0, ("A", 3): None, ("A", 4): 2.0, ("B", 3): 3.0}


def test_update_is_idempotent_and_sequential_equals_single(spark):
    base = [bar(s, d, float(d)) for s in "AB" for d in range(1, 4)]
    later = [bar("A", 4, 4.0), bar("C", 4, 1.0), bar("B", 5, 5.0), bar("A", 6, 6.0), bar("C", 6, 2.0)]
    stored = build_store(spark.createDataFrame(base, SCHEMA))
    batch = spark.createDataFrame(later, SCHEMA)
    single, _ = update_store(stored, batch)
    again, added = update_store(Store(single.calendar, single.instruments, single.panel), batch)
    assert added.count() == 0
    step = stored
    for d in (4, 5, 6):
        step, _ = update_store(step, batch.filter(F.dayofmonth("date") == d))
        step = Store(step.calendar.checkpoint(), step.instruments.checkpoint(), step.panel.checkpoint())
    assert sorted(map(tuple, step.panel.collect()), key=lambda t: (t[0], t[1])) == \
        sorted(map(tuple, single.panel.collect()), key=lambda t: (t[0], t[1]))


def test_slice_widens_by_sessions_and_clips_to_calendar(spark):
    from quantfold.operators.panel import panel_slice

    rows = [bar("A", d, float(d)) for d in range(1, 11)]
    store = build_store(spark.createDataFrame(rows, SCHEMA))
    got = panel_slice(store.panel, store.calendar, "2025-01-05", "2025-01-09", lookback=2, lookahead=3)
    days = sorted((r.date.day, r.in_range) for r in got.collect())
    assert days == [(3, False), (4, False)] + [(d, True) for d in range(5, 10)] + [(10, False)]
