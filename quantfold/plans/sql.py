"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result from the landing tables, registered
as views under their table names.  Tests run these in DuckDB and compare with
the Spark jobs; they restate the rules independently of the DataFrame code.
"""

from __future__ import annotations


def vendor_number(col: str) -> str:
    """DuckDB expression: finite decimal text → its value, anything else → 0.0."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) ELSE 0.0 END)"
    )


def _n(col: str) -> str:
    return vendor_number(col)


DAILY_NEWS_SENTIMENT = """
SELECT ts_code, trade_date, avg(score) AS sentiment, count(score) AS news_count
FROM news_scores
WHERE score IS NOT NULL AND isfinite(score)
GROUP BY ts_code, trade_date
"""

STRATEGY_ALPHA_SCORES = """
SELECT ts_code, trade_date,
       max(CASE WHEN strategy_name = 'sector_rotation_v1' THEN alpha_score END) AS sector_score,
       max(CASE WHEN strategy_name = 'multi_factor_v1' THEN alpha_score END) AS total_score
FROM strategy_alphas
WHERE strategy_name IN ('sector_rotation_v1', 'multi_factor_v1')
  AND alpha_score IS NOT NULL AND isfinite(alpha_score)
GROUP BY ts_code, trade_date
"""

SNAPSHOT_BARS_SELECT = f"""
SELECT code AS ts_code, load_date AS trade_date, {_n('today_open')} AS open, {_n('high')} AS high,
       {_n('low')} AS low, {_n('latest_price')} AS close, {_n('prev_close')} AS pre_close,
       {_n('change_amt')} AS change, {_n('change_pct')} AS pct_chg, {_n('volume')} AS vol,
       {_n('amount')} AS amount, {_n('turnover_rate')} AS turnover_rate
"""

SNAPSHOT_DAILY_LOAD = f"""
WITH firsts AS (SELECT load_date, min(fetched_at) AS fetched_at FROM spot_snapshots GROUP BY load_date)
{SNAPSHOT_BARS_SELECT}
FROM spot_snapshots s SEMI JOIN firsts f USING (load_date, fetched_at)
"""

HISTORY_ROWS = f"""
SELECT requested_code AS ts_code, fetched_at, TRY_CAST(strptime(date, '%Y-%m-%d') AS DATE) AS trade_date,
       {_n('open')} AS open, {_n('high')} AS high, {_n('low')} AS low, {_n('close')} AS close,
       coalesce(
         CASE WHEN regexp_full_match(regexp_replace(lag(close) OVER w, '^\\s+|\\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(regexp_replace(lag(close) OVER w, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(lag(close) OVER w, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END,
         {_n('open')}) AS pre_close,
       {_n('change_amt')} AS change, {_n('change_pct')} AS pct_chg, {_n('volume')} AS vol,
       {_n('amount')} AS amount, {_n('turnover_rate')} AS turnover_rate
FROM history_bars
WINDOW w AS (PARTITION BY requested_code, fetched_at
             ORDER BY TRY_CAST(strptime(date, '%Y-%m-%d') AS DATE), open, close, high, low, volume, amount,
                      change_pct, change_amt, turnover_rate)
"""

BAR_COLUMNS_SQL = "ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount, turnover_rate"

HISTORY_BACKFILL_RELOAD = f"""
WITH latest AS (SELECT requested_code AS ts_code, max(fetched_at) AS fetched_at FROM history_bars GROUP BY 1),
rows AS ({HISTORY_ROWS})
SELECT {BAR_COLUMNS_SQL} FROM rows SEMI JOIN latest USING (ts_code, fetched_at)
"""

INDEX_ROWS = """
SELECT 'SH000300' AS ts_code, fetched_at, date AS trade_date, open, high, low, close,
       coalesce(lag(close) OVER w, open) AS pre_close,
       close - coalesce(lag(close) OVER w, open) AS change,
       (close - coalesce(lag(close) OVER w, open)) / nullif(coalesce(lag(close) OVER w, open), 0) * 100 AS pct_chg,
       volume AS vol, 0.0 AS amount, 0.0 AS turnover_rate
FROM index_bars
WINDOW w AS (PARTITION BY fetched_at ORDER BY date, open, high, low, close, volume)
"""

BENCHMARK_INDEX_LOAD = f"""
WITH rows AS ({INDEX_ROWS})
SELECT {BAR_COLUMNS_SQL} FROM rows WHERE fetched_at = (SELECT max(fetched_at) FROM index_bars)
"""

SNAPSHOT_UNIVERSE = """
SELECT code, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       count(DISTINCT fetched_at) AS landings,
       bool_or(fetched_at = (SELECT max(fetched_at) FROM spot_snapshots)) AS in_latest
FROM spot_snapshots GROUP BY code
"""

BACKFILL_LOAD_SUMMARY = """
WITH latest AS (SELECT requested_code, max(fetched_at) AS fetched_at FROM history_bars GROUP BY 1),
loaded AS (
  SELECT h.requested_code AS code, count(*) AS loaded_rows,
         min(TRY_CAST(strptime(h.date, '%Y-%m-%d') AS DATE)) AS first_date,
         max(TRY_CAST(strptime(h.date, '%Y-%m-%d') AS DATE)) AS last_date
  FROM history_bars h SEMI JOIN latest USING (requested_code, fetched_at) GROUP BY 1),
asked AS (SELECT code, count(*) AS requests FROM backfill_requests GROUP BY code)
SELECT a.code, a.requests, coalesce(l.loaded_rows, 0) AS loaded_rows, coalesce(l.loaded_rows, 0) > 0 AS loaded,
       l.first_date, l.last_date
FROM asked a LEFT JOIN loaded l USING (code)
"""


def _junk_cells(source: str, day: str, cols: list[str], table: str) -> str:
    parts = [f"SELECT '{source}' AS source, {day} AS day, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}"
             for c in cols]
    return "\nUNION ALL\n".join(parts)


_SNAP_COLS = ["latest_price", "change_pct", "change_amt", "volume", "amount", "amplitude", "high", "low",
              "today_open", "prev_close", "volume_ratio", "turnover_rate"]
_HIST_COLS = ["open", "close", "high", "low", "volume", "amount", "amplitude", "change_pct", "change_amt",
              "turnover_rate"]

VENDOR_JUNK_AUDIT = f"""
WITH cells AS (
{_junk_cells('spot_snapshots', 'load_date', _SNAP_COLS, 'spot_snapshots')}
UNION ALL
{_junk_cells('history_bars', "TRY_CAST(strptime(date, '%Y-%m-%d') AS DATE)", _HIST_COLS, 'history_bars')}
), typed AS (
  SELECT source, day, column_name, value, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS t FROM cells
)
SELECT source, day, column_name, count(*) AS cells,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND t = '-') AS dashes,
       count(*) FILTER (WHERE value IS NOT NULL AND t = '') AS empty,
       count(*) FILTER (WHERE value IS NOT NULL AND t <> '-' AND t <> ''
                        AND NOT coalesce(regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                         AND isfinite(TRY_CAST(t AS DOUBLE)), false)) AS other_junk
FROM typed GROUP BY source, day, column_name
"""

HISTORY_REVISIONS = f"""
WITH fetches AS (
  SELECT requested_code, fetched_at, row_number() OVER (PARTITION BY requested_code ORDER BY fetched_at DESC) AS age
  FROM (SELECT DISTINCT requested_code, fetched_at FROM history_bars)),
rows AS (
  SELECT DISTINCT h.requested_code AS code, h.fetched_at, f.age,
         TRY_CAST(strptime(h.date, '%Y-%m-%d') AS DATE) AS trade_date, {_n('h.close')} AS close
  FROM history_bars h JOIN fetches f USING (requested_code, fetched_at) WHERE f.age <= 2)
SELECT o.code, o.trade_date, o.close AS old_close, n.close AS new_close, n.close / nullif(o.close, 0) AS ratio,
       o.fetched_at AS old_fetched_at, n.fetched_at AS new_fetched_at
FROM rows o JOIN rows n ON o.code = n.code AND o.trade_date = n.trade_date AND o.age = 2 AND n.age = 1
WHERE o.close <> n.close
"""


# ---------------------------------------------------------------------------------------------
# The bar table after replaying every landing, and the tables derived from it.  Each constant
# below is a list of named subqueries; ``_query`` joins them under one WITH RECURSIVE clause.

_NORM = "upper(regexp_replace(translate({c}, '/\\', '__'), '^\\s+|\\s+$', '', 'g'))"
_FIELDS = ["open", "close", "high", "low", "volume", "amount", "factor", "turnover", "sentiment",
           "sector_score", "total_score"]
_FACTORS = ["amplitude", "lower_shadow_ratio", "turnover", "turnover_ratio_5d", "vol_shrink_20d",
            "return_20d", "volatility_20d", "rsi_sim_14"]

BARS_CTES = [
    f"hist_rows AS ({HISTORY_ROWS})",
    f"index_rows AS ({INDEX_ROWS})",
    f"""event_rows AS (
  SELECT ts_code, fetched_at AS t, 0 AS kind, {BAR_COLUMNS_SQL.replace('ts_code, ', '')} FROM hist_rows
  UNION ALL
  SELECT ts_code, fetched_at AS t, 1 AS kind, {BAR_COLUMNS_SQL.replace('ts_code, ', '')} FROM index_rows)""",
    """events AS (
  SELECT ts_code, t, kind, lead(t) OVER (PARTITION BY ts_code ORDER BY t, kind) AS next_t
  FROM (SELECT DISTINCT ts_code, t, kind FROM event_rows))""",
    """final_event_rows AS (
  SELECT r.* FROM event_rows r SEMI JOIN (SELECT ts_code, t, kind FROM events WHERE next_t IS NULL) e
  USING (ts_code, t, kind))""",
    f"snap AS ({SNAPSHOT_BARS_SELECT}, load_date, fetched_at FROM spot_snapshots)",
    "landings AS (SELECT DISTINCT load_date, fetched_at FROM spot_snapshots)",
    "live AS (SELECT DISTINCT r.trade_date, e.t, e.next_t FROM event_rows r JOIN events e USING (ts_code, t, kind))",
    """blocked AS (
  SELECT l.load_date, l.fetched_at FROM landings l
  WHERE EXISTS (SELECT 1 FROM live v WHERE v.trade_date = l.load_date AND v.t <= l.fetched_at
                AND (v.next_t IS NULL OR v.next_t > l.fetched_at)))""",
    """next_rep AS (
  SELECT c.load_date, c.fetched_at, c.ts_code, min(e.t) AS replaced_at
  FROM (SELECT DISTINCT load_date, fetched_at, code AS ts_code FROM spot_snapshots) c
  LEFT JOIN events e ON e.ts_code = c.ts_code AND e.t > c.fetched_at
  GROUP BY c.load_date, c.fetched_at, c.ts_code)""",
    """alive AS (
  SELECT load_date, fetched_at,
         CASE WHEN count(replaced_at) < count(*) THEN TIMESTAMP '9999-12-31 00:00:00' ELSE max(replaced_at) END
           AS alive_until
  FROM next_rep GROUP BY load_date, fetched_at)""",
    """items AS (
  SELECT l.load_date, l.fetched_at, b.load_date IS NOT NULL AS is_blocked,
         coalesce(a.alive_until, TIMESTAMP '9999-12-31 00:00:00') AS alive_until,
         row_number() OVER (PARTITION BY l.load_date ORDER BY l.fetched_at) AS rn
  FROM landings l LEFT JOIN blocked b USING (load_date, fetched_at) LEFT JOIN alive a USING (load_date, fetched_at))""",
    """fold(load_date, rn, fetched_at, loads, alive) AS (
  SELECT load_date, rn, fetched_at, NOT is_blocked, CASE WHEN NOT is_blocked THEN alive_until END
  FROM items WHERE rn = 1
  UNION ALL
  SELECT i.load_date, i.rn, i.fetched_at,
         NOT i.is_blocked AND (f.alive IS NULL OR f.alive <= i.fetched_at),
         CASE WHEN NOT i.is_blocked AND (f.alive IS NULL OR f.alive <= i.fetched_at)
              THEN greatest(coalesce(f.alive, i.alive_until), i.alive_until) ELSE f.alive END
  FROM fold f JOIN items i ON i.load_date = f.load_date AND i.rn = f.rn + 1)""",
    f"""bars AS (
  SELECT {BAR_COLUMNS_SQL} FROM final_event_rows
  UNION ALL
  SELECT {BAR_COLUMNS_SQL} FROM snap s
  WHERE (s.load_date, s.fetched_at) IN (SELECT load_date, fetched_at FROM fold WHERE loads)
    AND (s.load_date, s.fetched_at, s.ts_code) IN
        (SELECT load_date, fetched_at, ts_code FROM next_rep WHERE replaced_at IS NULL))""",
]

ENRICHED_CTES = BARS_CTES + [
    f"sentiment AS ({DAILY_NEWS_SENTIMENT})",
    f"alpha AS ({STRATEGY_ALPHA_SCORES})",
    """enriched AS (
  SELECT b.ts_code AS symbol, b.trade_date AS date, b.open, b.close, b.high, b.low, b.vol AS volume, b.amount,
         1.0 AS factor, coalesce(b.turnover_rate, 0.0) AS turnover, coalesce(s.sentiment, 0.0) AS sentiment,
         coalesce(a.sector_score, 0.0) AS sector_score, coalesce(a.total_score, 0.0) AS total_score
  FROM bars b LEFT JOIN sentiment s USING (ts_code, trade_date) LEFT JOIN alpha a USING (ts_code, trade_date))""",
]

_F32 = ", ".join(f"CAST(CAST({f} AS FLOAT) AS DOUBLE) AS {f}" for f in _FIELDS)
_ORDER = ", ".join(f"{f} NULLS FIRST" for f in _FIELDS)
PANEL_CTES = ENRICHED_CTES + [
    """calendar AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS session
  FROM (SELECT DISTINCT date FROM enriched WHERE date IS NOT NULL))""",
    f"""ranges AS (
  SELECT {_NORM.format(c='symbol')} AS symbol, min(date) AS start_date, max(date) AS end_date
  FROM enriched WHERE date IS NOT NULL GROUP BY 1)""",
    f"""vals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY {_ORDER}) AS rn
    FROM (SELECT {_NORM.format(c='symbol')} AS symbol, date, {_F32} FROM enriched WHERE date IS NOT NULL))
  WHERE rn = 1)""",
    f"""panel AS (
  SELECT r.symbol, c.date, c.session, {', '.join('v.' + f for f in _FIELDS)}
  FROM ranges r JOIN calendar c ON c.date BETWEEN r.start_date AND r.end_date
  LEFT JOIN vals v ON v.symbol = r.symbol AND v.date = c.date)""",
]

FACTOR_CTES = PANEL_CTES + [
    """fl AS (
  SELECT symbol, date, session, close,
         (high - low) / nullif(lag(close, 1) OVER w, 0) AS amplitude,
         ((CASE WHEN open < close THEN open ELSE close END) - low) / nullif(close, 0) AS lower_shadow_ratio,
         turnover,
         turnover / nullif(avg(turnover) OVER w5, 0) AS turnover_ratio_5d,
         volume / nullif(avg(volume) OVER w20, 0) AS vol_shrink_20d,
         close / nullif(lag(close, 20) OVER w, 0) - 1 AS return_20d,
         stddev_samp(close) OVER w20 / nullif(avg(close) OVER w20, 0) AS volatility_20d,
         avg(CASE WHEN close > open THEN 1.0 ELSE 0.0 END) OVER w14 / 14 AS rsi_sim_14,
         lead(high, 1) OVER w / nullif(close, 0) - 1 AS label_max_ret,
         lead(close, 1) OVER w / nullif(close, 0) - 1 AS label_next_ret
  FROM panel
  WINDOW w AS (PARTITION BY symbol ORDER BY session),
         w5 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))""",
    """labels AS (
  SELECT symbol, date, label_max_ret, CAST(CASE WHEN label_max_ret > 0.04 THEN 1 ELSE 0 END AS INTEGER) AS label_class,
         label_next_ret FROM fl)""",
    """scores AS (
  SELECT symbol, date, floor((lower_shadow_ratio - return_20d) * 1e6 + 0.5) / 1e6 AS score FROM fl
  WHERE symbol <> 'SH000300' AND lower_shadow_ratio IS NOT NULL AND return_20d IS NOT NULL)""",
]


def _query(ctes: list[str], select: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


STOCK_DAILY_BUILD = _query(BARS_CTES, f"SELECT {BAR_COLUMNS_SQL} FROM bars")

BAR_COUNTS_BY_DATE = _query(BARS_CTES, """
SELECT trade_date, count(*) AS rows, count(DISTINCT ts_code) AS codes,
       count(*) FILTER (WHERE ts_code = 'SH000300') AS index_rows
FROM bars GROUP BY ROLLUP (trade_date)""")

DUPLICATE_BAR_KEYS = _query(BARS_CTES, f"""
SELECT ts_code, trade_date, sum(n) AS copies, count(*) AS versions
FROM (SELECT {BAR_COLUMNS_SQL}, count(*) AS n FROM bars GROUP BY ALL)
GROUP BY ts_code, trade_date HAVING sum(n) > 1""")

ENRICHED_BARS = _query(ENRICHED_CTES, "SELECT * FROM enriched")

TRADING_CALENDAR = _query(PANEL_CTES, "SELECT date, session FROM calendar")

INSTRUMENT_RANGES = _query(PANEL_CTES, "SELECT symbol, start_date, end_date FROM ranges")

PANEL_STORE_BUILD = _query(PANEL_CTES, "SELECT * FROM panel")

LATEST_CROSS_SECTION = _query(PANEL_CTES, "SELECT * FROM panel WHERE date = (SELECT max(date) FROM panel)")

SUSPENSION_GAP_REPORT = _query(PANEL_CTES, """
SELECT symbol, count(*) AS sessions, count(*) FILTER (WHERE close IS NULL) AS gap_sessions,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM (
            SELECT session - row_number() OVER (ORDER BY session) AS g FROM panel q
            WHERE q.symbol = p.symbol AND q.close IS NULL) GROUP BY g)), 0) AS longest_gap,
       count(*) FILTER (WHERE close IS NULL) / count(*) AS gap_share
FROM panel p GROUP BY symbol""")

WARMUP_PANEL_SLICE = _query(PANEL_CTES, """
SELECT *, date BETWEEN DATE '2024-07-01' AND DATE '2025-12-30' AS in_range FROM panel
WHERE session >= (SELECT min(session) FROM calendar WHERE date >= DATE '2024-07-01') - 20
  AND session <= (SELECT max(session) FROM calendar WHERE date <= DATE '2025-12-30') + 1""")

FACTOR_MATRIX = _query(FACTOR_CTES, f"SELECT symbol, date, session, {', '.join(_FACTORS)} FROM fl")

FORWARD_LABELS = _query(FACTOR_CTES, "SELECT * FROM labels")

LOWER_SHADOW_TOP10 = _query(FACTOR_CTES, f"""
SELECT CAST(row_number() OVER (ORDER BY lower_shadow_ratio DESC, symbol) AS INTEGER) AS rank, symbol, date,
       {', '.join(_FACTORS)}
FROM fl WHERE date = (SELECT max(date) FROM panel) AND symbol <> 'SH000300' AND close IS NOT NULL
  AND lower_shadow_ratio IS NOT NULL
ORDER BY lower_shadow_ratio DESC, symbol LIMIT 10""")

FORMULA_SCORES = _query(FACTOR_CTES, "SELECT * FROM scores")

FORMULA_SCORE_AUC = _query(FACTOR_CTES + [
    """t AS (
  SELECT s.score, l.label_class AS y FROM scores s JOIN labels l USING (symbol, date)
  WHERE s.date BETWEEN DATE '2024-07-01' AND DATE '2025-12-31' AND l.label_max_ret IS NOT NULL)""",
    "r AS (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM t)",
], """
SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
            THEN (sum(rk) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auc,
       CAST(coalesce(sum(y), 0) AS BIGINT) AS positives, CAST(coalesce(sum(1 - y), 0) AS BIGINT) AS negatives
FROM r""")

DAILY_TOP5_SCORES = _query(FACTOR_CTES, """
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, score FROM (
  SELECT date, symbol, score, row_number() OVER (PARTITION BY date ORDER BY score DESC, symbol) AS rank
  FROM scores) WHERE rank <= 5""")

TRADABILITY_MASK = _query(PANEL_CTES + [
    """moves AS (
  SELECT symbol, date, session, close,
         close / nullif(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY session
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1 AS move
  FROM panel WHERE symbol <> 'SH000300')""",
], """
SELECT symbol, date, move, close IS NOT NULL AND (move IS NULL OR move < 0.095) AS can_buy,
       close IS NOT NULL AND (move IS NULL OR move > -0.095) AS can_sell
FROM moves""")

LIMIT_MOVE_COUNTS = _query(PANEL_CTES + [
    """moves AS (
  SELECT symbol, date, session, close,
         close / nullif(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY session
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1 AS move
  FROM panel WHERE symbol <> 'SH000300')""",
], """
SELECT date, count(*) AS traded, count(*) FILTER (WHERE move >= 0.095) AS limit_up,
       count(*) FILTER (WHERE move <= -0.095) AS limit_down,
       count(*) FILTER (WHERE NOT (move IS NULL OR move < 0.095)) AS blocked_buys
FROM moves WHERE close IS NOT NULL GROUP BY date""")

CLASS_BALANCE = _query(FACTOR_CTES, """
SELECT CASE WHEN date < DATE '2024-07-01' THEN 'train' ELSE 'test' END AS split, count(*) AS samples,
       avg(label_class) AS positive_rate
FROM labels WHERE symbol <> 'SH000300' AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
  AND label_max_ret IS NOT NULL
GROUP BY 1""")

DATE_SEGMENTS = _query(PANEL_CTES + [
    "runs AS (SELECT DISTINCT * FROM run_configs)",
    """segs AS (
  SELECT run_id, 'train' AS segment, train_start AS s, train_end AS e FROM runs
  UNION ALL SELECT run_id, 'valid', test_start, test_end FROM runs
  UNION ALL SELECT run_id, 'test', test_start, test_end FROM runs)""",
], "SELECT run_id, segment, c.date FROM segs JOIN calendar c ON c.date BETWEEN s AND e")

BENCHMARK_DAILY_RETURNS = _query(PANEL_CTES + [
    """idx AS (SELECT session, close / nullif(lag(close) OVER (ORDER BY session), 0) - 1 AS bench
               FROM panel WHERE symbol = 'SH000300')""",
], """
SELECT c.date, i.bench FROM calendar c LEFT JOIN idx i USING (session)
WHERE c.date BETWEEN DATE '2024-07-01' AND DATE '2025-12-30'""")


# ---------------------------------------------------------------------------------------------
# The top-k rotation for a table of runs (one row per run with its settings).

DEFAULT_RUN_SQL = """SELECT 'bt-0001' AS run_id, 5 AS k, 1 AS delay, 0.095 AS limit_move, 'close' AS fill_price,
       0.0 AS cost_rate, 1000000.0 AS capital, DATE '2024-07-01' AS test_start, DATE '2025-12-30' AS test_end"""
CONFIGURED_RUNS_SQL = """SELECT DISTINCT run_id, k, delay, limit_move, fill_price, cost_rate, capital, test_start,
       test_end FROM run_configs"""


def _backtest_ctes(runs_sql: str, restrict_picks: bool) -> list[str]:
    window = "AND s.date BETWEEN r.test_start AND r.test_end" if restrict_picks else ""
    return FACTOR_CTES + [
        f"runs AS ({runs_sql})",
        """moves AS (
  SELECT symbol, date, session, close, open,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY session
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_close
  FROM panel WHERE symbol <> 'SH000300')""",
        f"""picks AS (
  SELECT r.run_id, s.date, s.symbol FROM scores s JOIN runs r ON TRUE {window}
  QUALIFY row_number() OVER (PARTITION BY r.run_id, s.date ORDER BY s.score DESC, s.symbol) <= r.k)""",
        """cand AS (
  SELECT p.run_id, p.symbol, c2.session, c2.date
  FROM picks p JOIN runs r USING (run_id) JOIN calendar c1 ON c1.date = p.date
  JOIN calendar c2 ON c2.session = c1.session + r.delay)""",
        "streak AS (SELECT *, session - row_number() OVER (PARTITION BY run_id, symbol ORDER BY session) AS g FROM cand)",
        """held AS (
  SELECT s.run_id, s.date, s.session, s.symbol, 1.0 / r.k AS weight,
         max(CASE WHEN p.price IS NOT NULL AND (p.mv IS NULL OR p.mv < r.limit_move) THEN 1 ELSE 0 END)
           OVER (PARTITION BY s.run_id, s.symbol, s.g ORDER BY s.session ROWS UNBOUNDED PRECEDING) AS h
  FROM streak s JOIN runs r USING (run_id)
  LEFT JOIN (SELECT m.symbol, m.session, r2.run_id,
                    CASE WHEN lower(r2.fill_price) = 'open' THEN m.open ELSE m.close END AS price,
                    CASE WHEN lower(r2.fill_price) = 'open' THEN m.open ELSE m.close END
                      / nullif(m.last_close, 0) - 1 AS mv
             FROM moves m CROSS JOIN runs r2) p
    ON p.symbol = s.symbol AND p.session = s.session AND p.run_id = s.run_id)""",
        "holdings AS (SELECT run_id, date, session, symbol, weight FROM held WHERE h = 1)",
        """trades AS (
  SELECT q.run_id, c.date, q.session, q.symbol, q.prev_weight, q.weight, q.weight - q.prev_weight AS delta,
         CASE WHEN q.prev_weight = 0 THEN 'buy' WHEN q.weight = 0 THEN 'sell' ELSE 'keep' END AS action
  FROM (SELECT run_id, session, symbol, sum(prev_weight) AS prev_weight, sum(weight) AS weight FROM (
          SELECT run_id, session, symbol, weight, 0.0 AS prev_weight FROM holdings
          UNION ALL SELECT run_id, session + 1, symbol, 0.0, weight FROM holdings)
        GROUP BY run_id, session, symbol) q
  JOIN calendar c USING (session))""",
        """rets AS (
  SELECT symbol, session,
         coalesce(nullif(close, 0) / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY session), 0) - 1, 0.0) AS r
  FROM panel)""",
        """gains AS (
  SELECT h.run_id, h.session + 1 AS session, sum(h.weight * coalesce(x.r, 0.0)) AS ret
  FROM holdings h LEFT JOIN rets x ON x.symbol = h.symbol AND x.session = h.session + 1
  GROUP BY h.run_id, h.session + 1)""",
        "turn AS (SELECT run_id, session, sum(abs(delta)) AS turnover FROM trades GROUP BY run_id, session)",
        """bench AS (
  SELECT c.session, i.bench FROM calendar c LEFT JOIN (
    SELECT session, close / nullif(lag(close) OVER (ORDER BY session), 0) - 1 AS bench
    FROM panel WHERE symbol = 'SH000300') i USING (session))""",
        """report AS (
  SELECT r.run_id, c.date, coalesce(g.ret, 0.0) AS ret, b.bench, coalesce(t.turnover, 0.0) AS turnover,
         coalesce(t.turnover, 0.0) * r.cost_rate AS cost,
         r.capital * product(1 + coalesce(g.ret, 0.0) - coalesce(t.turnover, 0.0) * r.cost_rate)
           OVER (PARTITION BY r.run_id ORDER BY c.date ROWS UNBOUNDED PRECEDING) AS account
  FROM runs r JOIN calendar c ON c.date BETWEEN r.test_start AND r.test_end
  LEFT JOIN gains g ON g.run_id = r.run_id AND g.session = c.session
  LEFT JOIN turn t ON t.run_id = r.run_id AND t.session = c.session
  LEFT JOIN bench b ON b.session = c.session)""",
        """curves AS (
  SELECT series, date, r, product(1 + coalesce(r, 0.0)) OVER (PARTITION BY series ORDER BY date
                                                              ROWS UNBOUNDED PRECEDING) AS equity
  FROM (SELECT 'strategy' AS series, date, ret AS r FROM report
        UNION ALL SELECT 'benchmark', date, bench FROM report))""",
        """dd AS (
  SELECT series, date, r, equity,
         max(equity) OVER (PARTITION BY series ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM curves)""",
    ]


def _sharpe_sql(x: str) -> str:
    return (f"CASE WHEN count({x}) < 2 THEN NULL WHEN stddev_samp({x}) = 0 THEN 0.0 "
            f"ELSE avg({x}) / stddev_samp({x}) * sqrt(252) END")


_ONE_RUN = _backtest_ctes(DEFAULT_RUN_SQL, restrict_picks=False)
_ONE_RUN_TEST = _backtest_ctes(DEFAULT_RUN_SQL, restrict_picks=True)
_ALL_RUNS = _backtest_ctes(CONFIGURED_RUNS_SQL, restrict_picks=True)

TARGET_HOLDINGS = _query(_ONE_RUN, "SELECT date, session, symbol, weight FROM holdings")
REBALANCE_TRADES = _query(_ONE_RUN, "SELECT date, symbol, prev_weight, weight, delta, action FROM trades")
PORTFOLIO_DAILY_RETURNS = _query(_ONE_RUN, "SELECT date, ret, turnover, cost, account FROM report")
EQUITY_CURVES = _query(_ONE_RUN, "SELECT series, date, r, equity FROM curves")
DRAWDOWN_SERIES = _query(_ONE_RUN, "SELECT series, date, equity, peak, (equity - peak) / nullif(peak, 0) AS drawdown FROM dd")
PERFORMANCE_SUMMARY = _query(_ONE_RUN, f"""
SELECT series, count(*) AS n, product(1 + coalesce(r, 0.0)) - 1 AS total_return,
       pow(product(1 + coalesce(r, 0.0)), 252.0 / count(*)) - 1 AS annualized_return,
       {_sharpe_sql('r')} AS sharpe, min((equity - peak) / nullif(peak, 0)) AS max_drawdown
FROM dd GROUP BY series""")
INFORMATION_RATIO = _query(_ONE_RUN, f"""
SELECT {_sharpe_sql('ret - bench')} AS information_ratio, count(ret - bench) AS days FROM report""")
TOP5_FORMULA_BACKTEST = _query(_ONE_RUN_TEST, "SELECT run_id, date, ret, bench, turnover, cost, account FROM report")
MULTI_RUN_BACKTEST = _query(_ALL_RUNS, "SELECT run_id, date, ret, bench, turnover, cost, account FROM report")
LATEST_RUN_REPORT = _query(_ALL_RUNS + [
    """latest AS (SELECT run_id FROM (SELECT DISTINCT run_id, created_at FROM run_configs)
                 ORDER BY created_at DESC, run_id DESC LIMIT 1)""",
], "SELECT run_id, date, ret, bench, turnover, cost, account FROM report WHERE run_id IN (SELECT run_id FROM latest)")

LATEST_RUN_PERFORMANCE = _query(_ALL_RUNS + [
    """latest AS (SELECT run_id FROM (SELECT DISTINCT run_id, created_at FROM run_configs)
                 ORDER BY created_at DESC, run_id DESC LIMIT 1)""",
    """lr AS (SELECT * FROM report WHERE run_id IN (SELECT run_id FROM latest))""",
    """lc AS (
  SELECT run_id, series, date, r, product(1 + coalesce(r, 0.0)) OVER (PARTITION BY series ORDER BY date
                                                                      ROWS UNBOUNDED PRECEDING) AS equity
  FROM (SELECT run_id, 'strategy' AS series, date, ret AS r FROM lr
        UNION ALL SELECT run_id, 'benchmark', date, bench FROM lr))""",
    """ld AS (SELECT *, max(equity) OVER (PARTITION BY series ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM lc)""",
], f"""
SELECT run_id, series, count(*) AS n, product(1 + coalesce(r, 0.0)) - 1 AS total_return,
       pow(product(1 + coalesce(r, 0.0)), 252.0 / count(*)) - 1 AS annualized_return,
       {_sharpe_sql('r')} AS sharpe, min((equity - peak) / nullif(peak, 0)) AS max_drawdown
FROM ld GROUP BY run_id, series""")

BACKTEST_SQL = {
    "target_holdings": TARGET_HOLDINGS,
    "rebalance_trades": REBALANCE_TRADES,
    "portfolio_daily_returns": PORTFOLIO_DAILY_RETURNS,
    "equity_curves": EQUITY_CURVES,
    "drawdown_series": DRAWDOWN_SERIES,
    "performance_summary": PERFORMANCE_SUMMARY,
    "information_ratio": INFORMATION_RATIO,
    "top5_formula_backtest": TOP5_FORMULA_BACKTEST,
    "multi_run_backtest": MULTI_RUN_BACKTEST,
    "latest_run_report": LATEST_RUN_REPORT,
    "latest_run_performance": LATEST_RUN_PERFORMANCE,
}


def reference_sql() -> dict[str, str]:
    """Job name → reference SQL, for the jobs that have one."""
    return {
        "daily_news_sentiment": DAILY_NEWS_SENTIMENT,
        "strategy_alpha_scores": STRATEGY_ALPHA_SCORES,
        "snapshot_daily_load": SNAPSHOT_DAILY_LOAD,
        "history_backfill_reload": HISTORY_BACKFILL_RELOAD,
        "benchmark_index_load": BENCHMARK_INDEX_LOAD,
        "snapshot_universe": SNAPSHOT_UNIVERSE,
        "backfill_load_summary": BACKFILL_LOAD_SUMMARY,
        "vendor_junk_audit": VENDOR_JUNK_AUDIT,
        "history_revisions": HISTORY_REVISIONS,
        "news_sentiment_stream": DAILY_NEWS_SENTIMENT,
        "alpha_scores_stream": STRATEGY_ALPHA_SCORES,
        "snapshot_stream_load": SNAPSHOT_DAILY_LOAD,
        "stock_daily_build": STOCK_DAILY_BUILD,
        "bar_counts_by_date": BAR_COUNTS_BY_DATE,
        "duplicate_bar_keys": DUPLICATE_BAR_KEYS,
        "enriched_bars": ENRICHED_BARS,
        "symbol_csv_export": ENRICHED_BARS,
        "trading_calendar": TRADING_CALENDAR,
        "instrument_ranges": INSTRUMENT_RANGES,
        "panel_store_build": PANEL_STORE_BUILD,
        "landing_to_panel_store": PANEL_STORE_BUILD,
        "latest_cross_section": LATEST_CROSS_SECTION,
        "suspension_gap_report": SUSPENSION_GAP_REPORT,
        "warmup_panel_slice": WARMUP_PANEL_SLICE,
        "factor_matrix": FACTOR_MATRIX,
        "forward_labels": FORWARD_LABELS,
        "lower_shadow_top10": LOWER_SHADOW_TOP10,
        "formula_scores": FORMULA_SCORES,
        "formula_score_auc": FORMULA_SCORE_AUC,
        "daily_top5_scores": DAILY_TOP5_SCORES,
        "tradability_mask": TRADABILITY_MASK,
        "limit_move_counts": LIMIT_MOVE_COUNTS,
        "class_balance": CLASS_BALANCE,
        "date_segments": DATE_SEGMENTS,
        "benchmark_daily_returns": BENCHMARK_DAILY_RETURNS,
        **BACKTEST_SQL,
    }
