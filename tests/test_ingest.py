"""The landing replay against a direct, event-by-event simulation on small made-up landings."""

import datetime as dt

from pyspark.sql import functions as F

from quantfold.operators.ingest import BAR_COLUMNS, replay_landings
from quantfold.sources.landings import HISTORY_BARS, INDEX_BARS, SPOT_SNAPSHOTS


def T(day, hour):
    return dt.datetime(2025, 1, day, hour)


def D(day):
    return dt.date(2025, 1, day)


# Made-up landings: two codes, an index, snapshots on fetched and unfetched dates, a second
# landing for one load date, a re-fetch that removes earlier snapshot rows, and a repeated row.
HISTORY = [
    ("000001", T(5, 20), "2025-01-02", "10", "10.5", "11", "9.9", "100", "1000", "1", "5", "0.5", "1"),
    ("000001", T(5, 20), "2025-01-03", "10.5", "-", "11", "10", "100", "1000", "1", "5", "0.5", "1"),
    ("000001", T(5, 20), "2025-01-03", "10.5", "-", "11", "10", "100", "1000", "1", "5", "0.5", "1"),
    ("000002", T(5, 21), "2025-01-02", "20", "21", "22", "19", "50", "900", "2", "1", "0.2", "2"),
    ("000002", T(9, 21), "2025-01-02", "19", "20", "21", "18", "50", "900", "2", "1", "0.2", "2"),
    ("000002", T(9, 21), "2025-01-08", "20", "20.5", "21", "19", "50", "900", "2", "1", "0.2", "2"),
]
INDEX = [
    (D(2), 100.0, 101.0, 99.0, 100.5, None, T(4, 18)),
    (D(2), 100.0, 101.0, 99.0, 100.7, 5.0, T(10, 18)),
    (D(3), 100.7, 102.0, 99.0, 101.0, 6.0, T(10, 18)),
]


def snap(load, at, code, price):
    return (D(load), at, code, "n", price, "0", "0", "10", "100", "1", price, price, price, price, "1", "1")


SNAPSHOTS = [
    snap(3, T(3, 15), "000001", "10.4"),   # date later fetched by history
    snap(6, T(6, 15), "000001", "10.8"),
    snap(6, T(6, 15), "000002", "21.0"),
    snap(6, T(6, 17), "000001", "10.9"),   # second landing of the 6th: skipped
    snap(7, T(7, 15), "000002", "21.5"),
    snap(8, T(8, 15), "000002", "22.0"),   # 000002 re-fetched on the 9th: deleted, then date 8 re-added
    snap(8, T(9, 22), "000002", "22.1"),   # date 8 now held by the re-fetch: skipped
    snap(11, T(11, 15), "000001", "-"),
]


def num(x):
    try:
        v = float(x.strip())
        return v if v == v and abs(v) != float("inf") else 0.0
    except (AttributeError, ValueError):
        return 0.0


def simulate():
    """Apply every landing in arrival order to a list of bars."""
    events = []
    fetches = {}
    for r in HISTORY:
        fetches.setdefault((r[0], r[1]), []).append(r)
    for (code, at), rows in fetches.items():
        events.append((at, 0, "history", code, rows))
    landings = {}
    for r in INDEX:
        landings.setdefault(r[6], []).append(r)
    for at, rows in landings.items():
        events.append((at, 1, "index", "SH000300", rows))
    snaps = {}
    for r in SNAPSHOTS:
        snaps.setdefault(r[1], []).append(r)
    for at, rows in snaps.items():
        events.append((at, 2, "snap", None, rows))
    table = []
    for _, _, kind, code, rows in sorted(events, key=lambda e: (e[0], e[1])):
        if kind == "history":
            table = [b for b in table if b[0] != code]
            rows = sorted(rows, key=lambda r: r[2])
            prev = None
            for r in rows:
                pre = num(prev[4]) if prev is not None and num(prev[4]) != 0.0 or (prev is not None and prev[4].strip() in ("0", "0.0")) else num(r[3])
                table.append((code, dt.date.fromisoformat(r[2]), num(r[3]), num(r[5]), num(r[6]), num(r[4]), pre,
                              num(r[11]), num(r[10]), num(r[7]), num(r[8]), num(r[12])))
                prev = r
        elif kind == "index":
            table = [b for b in table if b[0] != code]
            rows = sorted(rows, key=lambda r: r[0])
            prev = None
            for r in rows:
                pre = prev[4] if prev else r[1]
                ch = r[4] - pre
                table.append((code, r[0], r[1], r[2], r[3], r[4], pre, ch, ch / pre * 100 if pre else None, r[5], 0.0, 0.0))
                prev = r
        else:
            day = rows[0][0]
            if any(b[1] == day for b in table):
                continue
            for r in rows:
                table.append((r[2], day, num(r[12]), num(r[10]), num(r[11]), num(r[4]), num(r[13]), num(r[6]),
                              num(r[5]), num(r[7]), num(r[8]), num(r[15])))
    return table


def test_replay_matches_event_simulation(spark):
    hist = spark.createDataFrame(HISTORY, HISTORY_BARS)
    idx = spark.createDataFrame(INDEX, INDEX_BARS)
    snaps = spark.createDataFrame(SNAPSHOTS, SPOT_SNAPSHOTS)
    got = sorted(tuple(r) for r in replay_landings(hist, idx, snaps).select(*BAR_COLUMNS).collect())

    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    assert rounded(got) == rounded(simulate())


def test_replay_resumes_from_a_published_table(spark):
    hist = spark.createDataFrame(HISTORY, HISTORY_BARS)
    idx = spark.createDataFrame(INDEX, INDEX_BARS)
    snaps = spark.createDataFrame(SNAPSHOTS, SPOT_SNAPSHOTS)
    mark = F.lit(T(7, 0)).cast("timestamp_ntz")
    first = replay_landings(*(d.filter(F.col("fetched_at") <= mark) for d in (hist, idx, snaps)))
    resumed = replay_landings(*(d.filter(F.col("fetched_at") > mark) for d in (hist, idx, snaps)), base=first)
    whole = replay_landings(hist, idx, snaps)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
