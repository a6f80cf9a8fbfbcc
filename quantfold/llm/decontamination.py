"""Benchmark decontamination: find benchmark passages inside documents, with DataFrame functions alone.

Every run of thirteen benchmark words is a window.  A document can hold a window
only if it holds the window's rarest two-word shingle, so documents are joined
with those shingles alone.  The shingle's place gives the place where the window
must lie; windows that would stick out of the text are dropped, and the rest are
compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), separators), lambda w: w != "")


def shingles(frame: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word of ``words`` with its place and ``shingle``, a hash of it and the next word."""
    following = F.slice(F.concat("words", F.array(F.lit(""))), 2, F.greatest(F.size("words"), F.lit(1)))
    zipped = F.arrays_zip(F.col("words").alias("word"), following.alias("next"))
    rows = frame.where(F.size("words") > 0).select(*keep, F.posexplode(zipped).alias("place", "pair"))
    return rows.select(*keep, "place", F.xxhash64("pair.word", "pair.next").alias("shingle"), F.xxhash64("pair.word").alias("alone"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``window`` (words) and ``items`` (ids of the items that have it)."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))).alias("start")
    return items.select("item_id", "words", starts).select("item_id", F.slice("words", F.col("start"), WINDOW).alias("window")).groupBy("window").agg(F.collect_set("item_id").alias("items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark every document word that lies in an occurrence of a benchmark window.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  An item of
    fewer than thirteen words is one window; one without words has none.  Returns,
    per document, doc_id, n_words, n_hit, ``items`` (sorted ids of the items with an
    occurring window) and ``contaminated`` (a twentieth or more of the words are
    hit).  Null and empty texts have no words.  Rows that repeat a doc_id with the
    same text give one row each; texts that differ are judged apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    split = texts.select("doc_id", "key", words("text").alias("words"))
    windows = benchmark_windows(benchmark).withColumn("window_id", F.xxhash64("window")).checkpoint()

    inner = windows.select("window_id", F.col("window").alias("words"))
    parts = shingles(inner, ["window_id", "words"]).withColumn("shingle", F.when(F.size("words") == 1, F.col("alone")).otherwise(F.col("shingle")))
    parts = parts.where((F.size("words") == 1) | (F.col("place") < F.size("words") - 1)).select("window_id", "shingle", F.col("place").alias("offset"), F.size("words").alias("length"))
    parts = parts.checkpoint()
    wanted = parts.select("shingle", (F.col("length") == 1).alias("single")).distinct()

    placed = shingles(split, ["key", "words"]).select("key", "place", F.size("words").alias("n_words"), "shingle", "alone")
    pairs = placed.join(wanted.where("not single").select("shingle"), "shingle", "left_semi").select("key", "place", "n_words", "shingle")
    if not wanted.where("single").isEmpty():
        alone = placed.drop("shingle").withColumnRenamed("alone", "shingle").join(wanted.where("single").select("shingle"), "shingle", "left_semi")
        pairs = pairs.unionByName(alone.select("key", "place", "n_words", "shingle"))
    pairs = pairs.checkpoint()
    rarity = pairs.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    prefix = parts.join(rarity, "shingle").groupBy("window_id", "length").agg(F.min_by(F.struct("shingle", "offset"), F.struct("n", "shingle", "offset")).alias("rarest"), F.count("offset").alias("found"))
    # A window with a shingle that no document has can't occur.
    prefix = prefix.where("found >= greatest(length - 1, 1)").select("window_id", "length", "rarest.shingle", "rarest.offset")

    start = F.col("place") - F.col("offset")
    candidates = pairs.join(prefix, "shingle").withColumn("start", start).where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
    candidates = candidates.select("key", "window_id", "start", "length").distinct()
    grouped = candidates.join(windows.select("window_id", "window", "items"), "window_id").groupBy("key").agg(F.collect_list(F.struct("start", "length", "window", "items")).alias("candidates"))
    checked = split.dropDuplicates(["key"]).join(grouped, "key")
    hits = checked.select("key", F.filter("candidates", lambda c: F.slice(F.col("words"), c["start"] + 1, c["length"]) == c["window"]).alias("hits")).where(F.size("hits") > 0)
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    hits = hits.select("key", F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))

    counted = split.select("doc_id", "key", F.size("words").cast("long").alias("n_words"))
    joined = counted.join(hits, "key", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", "n_hit", items.alias("items"), ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words hit, number of items and their digest, and a verdict for every document."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, "contaminated")
