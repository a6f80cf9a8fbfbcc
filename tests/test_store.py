import datetime as dt
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from quantfold.operators.enrich import STORE_FIELDS
from quantfold.operators.panel import build_store, panel_slice, repair_store
from quantfold.plans import store_jobs
from quantfold.plans.common import Pipeline
from quantfold.session import shared_dir
from quantfold.sources.store import StoreTables, grow_by_date, symbol_bucket

SCHEMA = "symbol string, date date, " + ", ".join(f"{f} double" for f in STORE_FIELDS)


def bar(sym, day, close):
    return (sym, dt.date(2025, 1, day), close, close, close, close, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0)


def snapshot(store, version):
    s = store.read(version)
    return (sorted(map(tuple, s.calendar.collect())), sorted(map(tuple, s.instruments.collect())),
            sorted(map(tuple, s.panel.collect()), key=lambda t: (t[0], t[1])))


def test_growth_by_date_equals_applying_each_date(spark, scratch):
    base = [bar(s, d, float(d)) for s in "AB" for d in (1, 2, 3)]
    later = [bar("A", 6, 6.0), bar("C", 6, 1.0), bar("B", 7, 7.0), bar("a ", 9, 9.0), bar("C", 9, 2.0),
             bar("B", 2, 99.0), bar("A", 9, 9.5)]
    rows = spark.createDataFrame(later, SCHEMA)
    stored = build_store(spark.createDataFrame(base, SCHEMA))

    looped = StoreTables(spark, f"{scratch}/looped")
    looped.publish_full(stored)
    for d in (2, 6, 7, 9):
        looped.apply_update(rows.filter(f"date = DATE '2025-01-0{d}'"), batch_id=f"date=2025-01-0{d}")

    grown = StoreTables(spark, f"{scratch}/grown")
    grown.publish_full(stored)
    grow_by_date(grown, rows)

    a, b = looped.tables.versions(), grown.tables.versions()
    assert len(a) == len(b) == 5
    for va, vb in zip(a, b):
        assert snapshot(looped, va) == snapshot(grown, vb)


def test_many_updates_are_compacted_without_a_change_of_rows(spark, scratch):
    stored = build_store(spark.createDataFrame([bar("A", 1, 1.0)], SCHEMA))
    few, many = StoreTables(spark, f"{scratch}/few", max_parts=2), StoreTables(spark, f"{scratch}/many")
    for store in (few, many):
        store.publish_full(stored)
        for d in (2, 3, 4):
            store.apply_update(spark.createDataFrame([bar("A", d, float(d))], SCHEMA), batch_id=str(d))
    assert len(few.current().tables["panel"]) == 2 and len(many.current().tables["panel"]) == 4
    assert snapshot(few, few.current()) == snapshot(many, many.current())
    assert few.current().meta == many.current().meta


def test_export_job_publishes_all_outputs_or_none(spark, data_dir, scratch, monkeypatch):
    def fail(*_):
        raise RuntimeError("disk full")

    root = f"{data_dir}/sf0.001"
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(store_jobs, "build_store", fail)
        store_jobs.landing_to_panel_store(spark, root, f"{scratch}/job")
    assert StoreTables(spark, f"{scratch}/job").current() is None
    panel = store_jobs.landing_to_panel_store(spark, root, f"{scratch}/job")
    assert set(StoreTables(spark, f"{scratch}/job").current().tables) == {"bars", "export", "calendar", "instruments", "panel"}
    assert panel.exceptAll(store_jobs.panel_store_build(spark, root).select(panel.columns)).count() == 0


def test_repair_rewrites_only_the_buckets_of_its_symbols(spark, scratch):
    rows = spark.createDataFrame([bar(f"S{i}", d, float(d)) for i in range(30) for d in (1, 2, 3)], SCHEMA)
    store = StoreTables(spark, f"{scratch}/store")
    before = store.publish_full(build_store(rows))
    store.apply_update(spark.createDataFrame([bar("S4", 4, 4.0), bar("S5", 4, 4.0)], SCHEMA))
    batch = spark.createDataFrame([bar("s3", 2, 20.0), bar("NEW", 1, 5.0)], SCHEMA)
    expected = repair_store(store.read(), batch)
    expected = [sorted(map(tuple, t.collect())) for t in (expected.instruments, expected.panel.drop(*STORE_FIELDS))], price_of(expected.panel)
    old = set(store._bucket_folders(store.current()))
    for _ in range(2):  # a repeated repair changes nothing
        repaired = store.apply_repair(batch)
        assert ([sorted(map(tuple, t.collect())) for t in (repaired.instruments, repaired.panel.drop(*STORE_FIELDS))], price_of(repaired.panel)) == expected
    folders = store._bucket_folders(store.current())
    touched = {r[0] for r in spark.createDataFrame([("S3",), ("NEW",)], "s string").select(symbol_bucket(F.col("s"))).collect()}
    assert {b for f, b in folders.items() if f not in old} == touched
    assert {b for f, b in folders.items() if f in old}.isdisjoint(touched) and len(folders) > len(touched)
    assert before.panel.count() == 90


def test_repair_moves_only_the_rows_of_its_symbols(spark, scratch):
    store = StoreTables(spark, f"{scratch}/store")
    store.publish_full(build_store(spark.createDataFrame([bar(f"S{i}", d, float(d)) for i in range(30) for d in (1, 2)], SCHEMA)))
    store.apply_repair(spark.createDataFrame([bar("S3", 2, 20.0)], SCHEMA))
    rebuilt = spark.read.parquet(store.current().tables["panel"][-1])
    assert {r.symbol for r in rebuilt.select("symbol").collect()} == {"S3"} and store.read().panel.count() == 60


def test_jobs_that_read_only_bars_build_no_panel(spark, data_dir, scratch):
    shutil.copytree(f"{data_dir}/sf0.001", f"{scratch}/tables")
    job = Pipeline(spark, f"{scratch}/tables")
    assert job.enriched.count() > 0 and set(job._tables.current().tables) == {"enriched"}
    assert job.panel.count() > 0 and {"enriched", "panel"} < set(job._tables.current().tables)


def price_of(panel):
    return {(r.symbol, r.date): (r.close, r.volume) for r in panel.collect()}


def test_loads_of_some_dates_read_their_years_only(spark, scratch):
    days = [dt.date(y, m, 5) for y in range(2020, 2026) for m in (2, 6, 10)]
    rows = spark.createDataFrame([("A", d, *[1.0] * len(STORE_FIELDS)) for d in days], SCHEMA)
    store = StoreTables(spark, f"{scratch}/store").publish_full(build_store(rows))
    got = panel_slice(store.by_year, store.calendar, "2022-06-05", "2022-10-05", lookback=2, lookahead=0)
    assert got.columns == [*store.panel.columns, "in_range"]
    assert sorted(r.date for r in got.collect()) == days[5:9]
    plan = got._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("PushedFilters")[0]
    assert ">= 2021" in filters and "<= 2022" in filters


def test_published_bars_are_written_once(spark, data_dir, scratch):
    """A checkpoint of the bars beside the published ones would double what a first job writes."""
    shutil.copytree(f"{data_dir}/sf0.001", f"{scratch}/tables")
    kept = lambda: set(glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/rdd-*"))
    shared_dir(spark)
    before = kept()
    assert Pipeline(spark, f"{scratch}/tables").panel.count() > 0
    assert kept() == before
