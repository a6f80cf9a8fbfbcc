"""Jobs compared with their reference SQL run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from quantfold.plans import backtest_jobs, ingest_jobs, panel_jobs, store_jobs
from quantfold.plans import sql as ref

TABLES = ["spot_snapshots", "history_bars", "index_bars", "news_scores", "strategy_alphas", "backfill_requests",
          "run_configs"]

CASES = [
    (ingest_jobs.snapshot_daily_load, ref.SNAPSHOT_DAILY_LOAD),
    (ingest_jobs.history_backfill_reload, ref.HISTORY_BACKFILL_RELOAD),
    (ingest_jobs.vendor_junk_audit, ref.VENDOR_JUNK_AUDIT),
    (ingest_jobs.stock_daily_build, ref.STOCK_DAILY_BUILD),
    (store_jobs.panel_store_build, ref.PANEL_STORE_BUILD),
    (panel_jobs.factor_matrix, ref.FACTOR_MATRIX),
    (panel_jobs.lower_shadow_top10, ref.LOWER_SHADOW_TOP10),
    (panel_jobs.latest_cross_section, ref.LATEST_CROSS_SECTION),
    (store_jobs.warmup_panel_slice, ref.WARMUP_PANEL_SLICE),
    (backtest_jobs.formula_score_auc, ref.FORMULA_SCORE_AUC),
    (backtest_jobs.tradability_mask, ref.TRADABILITY_MASK),
    (backtest_jobs.date_segments, ref.DATE_SEGMENTS),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = job(spark, root).select(*cols).collect()
    assert _sorted(got) == _sorted(want)
