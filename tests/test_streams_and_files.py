import os

import pytest
from pyspark.sql import functions as F

from quantfold.operators.enrich import daily_sentiment
from quantfold.operators.ingest import load_snapshots
from quantfold.sources.landings import read_landing
from quantfold.sources.symbol_files import current_export, export_by_symbol, read_symbol_files
from quantfold.streaming.news import run_sentiment_stream
from quantfold.streaming.snapshots import run_snapshot_stream


def _stage(df, folder, parts, order_col):
    """Split a table into ``parts`` files in ``order_col`` order, oldest modification time first."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)]).alias("q")).first().q
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.filter(F.col(order_col) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            piece = piece.filter(F.col(order_col) <= F.lit(edges[i + 1]))
        staging = f"{folder}-staging/part{i:03d}"
        piece.coalesce(1).write.parquet(staging)
        os.makedirs(folder, exist_ok=True)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                target = f"{folder}/part{i:03d}.parquet"
                os.replace(f"{staging}/{name}", target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_news_stream_survives_restart(spark, data_dir, scratch):
    news = read_landing(spark, f"{data_dir}/sf0.001", "news_scores")
    _stage(news, f"{scratch}/src", 4, "published_at")
    first = run_sentiment_stream(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt",
                                 glob="*.parquet", max_files_per_trigger=1)
    again = run_sentiment_stream(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt",
                                 glob="*.parquet", max_files_per_trigger=1)
    want = sorted(map(tuple, daily_sentiment(news).collect()))
    rounded = lambda rows: sorted((a, b, round(c, 9), d) for a, b, c, d in rows)
    assert rounded(map(tuple, again.collect())) == rounded(want)
    assert first.count() == len(want)


def test_snapshot_stream_equals_batch_load(spark, data_dir, scratch):
    snaps = read_landing(spark, f"{data_dir}/sf0.01", "spot_snapshots")
    _stage(snaps, f"{scratch}/src", 5, "fetched_at")
    got = run_snapshot_stream(spark, f"{scratch}/src", f"{scratch}/bars", f"{scratch}/ckpt", max_files_per_trigger=2)
    want = load_snapshots(snaps)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_symbol_export_round_trip_and_suffix_check(spark, scratch):
    rows = [("000001", "2025-01-02", 1.1), ("000001", "2025-01-03", 1.0 / 3), ("sh/x ", "2025-01-02", 2.0),
            ("000001", "2025-01-03", 1.0 / 3)]
    df = spark.createDataFrame(rows, "symbol string, d string, v double").select(
        "symbol", F.to_date("d").alias("date"), *[F.col("v").alias(f) for f in
                                                  ["open", "close", "high", "low", "volume", "amount", "factor",
                                                   "turnover", "sentiment", "sector_score", "total_score"]])
    export_by_symbol(spark, df, f"{scratch}/export")
    back = read_symbol_files(spark, current_export(spark, f"{scratch}/export"))
    assert sorted(r.symbol for r in back.collect()) == ["000001", "000001", "000001", "SH_X"]
    assert sorted(r.close for r in back.collect()) == sorted(r.close for r in df.collect())
    with open(f"{current_export(spark, f'{scratch}/export')}/symbol=000001/stray.txt", "w") as fh:
        fh.write("date,open\n")
    with pytest.raises(Exception):
        read_symbol_files(spark, current_export(spark, f"{scratch}/export")).collect()
