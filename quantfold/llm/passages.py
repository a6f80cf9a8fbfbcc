"""Substring dedup: remove passages that an earlier document already has.

Passages are found to the word without comparing texts.  Stretches of twelve words
are chosen by their content so that every run of twenty-four words holds one, and
the same one in every document.  Only around stretches that several documents have,
all runs of twenty-four words are looked up, each with the first document that has it.

Lines of twenty words or more are also compared with lines much like them.  Equal
lines count once.  All different lines that share a band of minhashes of their
five-word shingles are candidates, and their whole shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.llm.components import connected_components
from quantfold.llm.text import Block, lists, mix, per_block, record
from quantfold.session import job_dir, shuffles_freed

#: A passage has twice as many words as a stretch, and so one stretch more than a stretch has words.
STRETCH = 12
PASSAGE, CHOSEN_AMONG = 2 * STRETCH, STRETCH + 1
LINE_WORDS, SHINGLE_WORDS, BANDS, ROWS = 20, 5, 5, 2
SIMILARITY = 75
#: Bits of a line's bitmap; it has one for each shingle's hash modulo this.
BITS = 256
#: Lines of each band that all its others are compared with first.
HUBS = 4
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lines(block: Block) -> np.ndarray:
    """First word of every line that has words, then the number of words as an end mark."""
    feeds = np.flatnonzero(block.bytes == 10)
    at = np.unique(np.concatenate((np.searchsorted(block.first, feeds), block.at)))
    return at


def _slide(function: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``function`` over every run of ``size`` values."""
    span = 1
    while 2 * span <= size:
        values, span = function(values[:-span], values[span:]), 2 * span
    return function(values[: len(values) - (size - span)], values[size - span :])


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Whether a value is the lowest of some run of ``size`` values that holds it."""
    if len(values) < size:
        return values == values.min(initial=np.iinfo(np.uint64).max)
    edge = np.zeros(size - 1, np.uint64)
    return values == _slide(np.maximum, np.concatenate((edge, _slide(np.minimum, values, size), edge)), size)


def _line_shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bounds of lines, the shingles within lines that are long enough, and the line of each."""
    bounds = _lines(block)
    shingles, place = block.ngrams(SHINGLE_WORDS, short=False)
    line = np.searchsorted(bounds, place, "right") - 1
    own = (place + SHINGLE_WORDS <= bounds[np.minimum(line + 1, len(bounds) - 1)]) & (np.diff(bounds, append=bounds[-1:])[line] >= LINE_WORDS)
    return bounds, shingles[own], line[own]


def _line_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each line's shingles; ``first`` has the first shingle of every line."""
    return np.add.reduceat(mix(shingles + np.uint64(1)), first)


def _keys(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """Chosen stretches (without bands) and long lines (with bands) by their hash, with their first word and number of words."""
    block = Block(batch.column("text"), lower=True)
    stretches, start = block.ngrams(STRETCH, short=False)
    chosen = _lowest(stretches, CHOSEN_AMONG)
    key, at, size, bands = stretches[chosen], start[chosen], np.full(chosen.sum(), STRETCH), np.empty(0, np.uint64)
    bits = np.empty((0, BITS), bool)
    bounds, shingles, line = _line_shingles(block)
    if len(line):
        first = np.flatnonzero(np.diff(line, prepend=-1))
        bands = np.empty((len(first), BANDS), np.uint64)
        for band in range(BANDS):
            bands[:, band] = band + 1
            for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
                bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(shingles * factor, first))
        bits = np.zeros((len(first), BITS), bool)
        bits[np.repeat(np.arange(len(first)), np.diff(first, append=len(line))), (shingles % np.uint64(BITS)).astype(np.int64)] = True
        line = line[first]
        key = np.concatenate((key, _line_keys(shingles, first)))
        at, size = np.concatenate((at, bounds[line])), np.concatenate((size, bounds[line + 1] - bounds[line]))
    if not len(key):
        return None
    doc = block.doc[at]
    is_line = np.arange(len(key)) >= chosen.sum()
    return record(
        key=key.view(np.int64), doc_id=batch.column("doc_id").take(pa.array(doc)), start=(at - block.at[doc]).astype(np.int32), size=size.astype(np.int32),
        bands=lists(bands.ravel().view(np.int64), BANDS * is_line), bits=lists(np.packbits(bits, axis=1).view(np.int64).ravel(), BITS // 64 * is_line),
    )


def _runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every run of ``PASSAGE`` words that may hold one of the stretches at ``starts``; the hashes of its halves name it."""
    block = Block(batch.column("text"), lower=True)
    starts = batch.column("starts")
    doc = np.repeat(np.arange(block.rows), starts.value_lengths().to_numpy(zero_copy_only=False))
    place = np.minimum(block.at[doc] + starts.flatten().to_numpy(zero_copy_only=False), block.at[doc + 1] - 1)
    near = np.zeros(len(block.first) + 1, np.int32)
    np.add.at(near, np.maximum(place - STRETCH, block.at[doc]), 1)
    np.add.at(near, place + 1, -1)
    halves, start = block.ngrams(STRETCH, short=False)
    half = np.zeros(len(block.first), np.uint64)
    half[start] = halves
    run = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    run = run[run + PASSAGE <= block.at[1:][block.doc[run]]]
    doc = block.doc[run]
    return record(left=half[run].view(np.int64), right=half[run + STRETCH].view(np.int64), doc_id=batch.column("doc_id").take(pa.array(doc)), start=(run - block.at[doc]).astype(np.int32))


def _line_sets(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """The distinct shingles of the long lines whose hashes are in ``lines``."""
    _, shingles, line = _line_shingles(Block(batch.column("text"), lower=True))
    if not len(line):
        return None
    first = np.flatnonzero(np.diff(line, prepend=-1))
    key = _line_keys(shingles, first)
    wanted = np.isin(key, batch.column("lines").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
    line = np.repeat(np.arange(len(first)), np.diff(first, append=len(line)))
    shingles, line = shingles[wanted[line]], line[wanted[line]]
    order = np.lexsort((shingles, line))
    shingles, line = shingles[order], line[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (line[1:] != line[:-1])
    return record(key=key[wanted].view(np.int64), shingles=lists(shingles[new].view(np.int64), np.bincount(line[new], minlength=len(first))[wanted]))


def _may_be_similar() -> Column:
    """False only for pairs of lines that can't be similar enough.

    Sets of a and b shingles with a similarity s differ in at most (a + b)(1 - s) / (1 + s)
    of them, and a bit that one line has alone stands for at least one of these.
    """
    alone = sum((F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("other_bits", F.lit(i)))) for i in range(BITS // 64)), F.lit(0))
    return (100 + SIMILARITY) * alone <= (100 - SIMILARITY) * (F.col("size") + F.col("other_size") - 2 * (SHINGLE_WORDS - 1))


def _other(lines: DataFrame) -> DataFrame:
    return lines.select(*(F.col(c).alias(f"other_{c}") for c in lines.columns))


def confirm_lines(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``pairs`` (key, doc_id, other_key, other_doc_id) of lines whose whole shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    ends = pairs.select("key", "doc_id").unionByName(pairs.select(F.col("other_key").alias("key"), F.col("other_doc_id").alias("doc_id")))
    wanted = ends.groupBy("doc_id").agg(F.collect_set("key").alias("lines"))
    sets = per_block(documents.join(wanted, "doc_id"), _line_sets, "key long, shingles array<long>").dropDuplicates(["key"]).checkpoint()
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    alike = 100 * common >= SIMILARITY * (F.size("shingles") + F.size("other_shingles") - common)
    return pairs.join(sets, "key").join(_other(sets), "other_key").where(alike).select(pairs.columns).checkpoint()


def similar_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs of similar lines: (key, doc_id, earlier), the first documents of a line and of one like it that came before.

    ``lines`` has key, doc_id, size, bands and bits, one row for each different line.
    Every line that has an earlier one like it is in a pair, and pairs connect all
    documents that similar lines connect.  Large groups are linked without
    comparing all their pairs: first, all lines of a band are compared with a few
    of them.  Lines that have found no earlier one by then, or are not connected with
    most others of their band, are compared with all of it.
    """
    both = ("key", "doc_id", "other_key", "other_doc_id")
    placed = lines.select(F.explode("bands").alias("band"), "key", "doc_id", "size", "bits")
    line = F.struct("doc_id", "key", "size", "bits")
    hubs = [F.min(line), *(F.min_by(line, F.xxhash64("key", F.lit(i))) for i in range(1, HUBS))]
    hubs = placed.groupBy("band").agg(F.array_distinct(F.array(*hubs)).alias("hubs")).select("band", F.explode("hubs").alias("hub"))
    hubs = hubs.select("band", *(F.col(f"hub.{c}").alias(f"other_{c}") for c in ("doc_id", "key", "size", "bits"))).checkpoint()
    found = confirm_lines(placed.join(hubs, "band").where("key <> other_key").where(_may_be_similar()).select(*both).distinct(), documents)

    labels = connected_components(found.select(F.col("key").alias("a"), F.col("other_key").alias("b"))).withColumnRenamed("id", "key")
    later = found.where("doc_id <> other_doc_id").select(F.when(F.col("doc_id") > F.col("other_doc_id"), F.col("key")).otherwise(F.col("other_key")).alias("key")).distinct()
    known = lines.join(labels, "key", "left").join(later.withColumn("settled", F.lit(True)), "key", "left")
    known = known.withColumn("label", F.coalesce("component", "key")).withColumn("settled", F.coalesce("settled", F.lit(False))).drop("component").checkpoint()
    placed = known.withColumn("band", F.explode("bands"))
    top = placed.groupBy("band", "label").agg(F.count("key").alias("n")).groupBy("band").agg(F.max_by("label", "n").alias("top"))
    outside = placed.join(top, "band").where("not settled or label <> top").drop("top")
    open_pair = "key <> other_key and (label <> other_label or (doc_id > other_doc_id and not settled) or (doc_id < other_doc_id and not other_settled))"
    least_band = F.col("band") == F.array_min(F.array_intersect("bands", "other_bands"))
    rest = outside.join(_other(placed).withColumnRenamed("other_band", "band"), "band").where(F.expr(open_pair) & _may_be_similar() & least_band).select(*both)
    found = found.unionByName(confirm_lines(rest.join(found.select("key", "other_key"), ["key", "other_key"], "left_anti").select(*both), documents))
    turned = found.select(F.col("other_key").alias("key"), F.col("other_doc_id").alias("doc_id"), F.col("doc_id").alias("earlier"))
    return found.select("key", "doc_id", F.col("other_doc_id").alias("earlier")).unionByName(turned).where("earlier < doc_id").distinct()


def repeated_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, first, start, size) of every long line that an earlier document has, equal or similar."""
    each = [F.any_value(c).alias(c) for c in ("size", "bands", "bits")]
    different = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), *each).checkpoint()
    placed = different.select("key", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("band")
    meeting = different.drop("last").join(placed.join(shared, "band").select("key").distinct(), "key", "left_semi").checkpoint()
    similar = similar_lines(meeting, documents).withColumnRenamed("earlier", "first")
    # Later copies of a line point to its first document, which alone points to those with similar lines.
    copies = different.where("doc_id <> last").select("key", F.col("doc_id").alias("first")).checkpoint()
    lines = lines.select("key", "doc_id", "start", "size")
    equal = lines.join(copies, "key").where("doc_id > first")
    return equal.unionByName(lines.join(similar, ["key", "doc_id"]).select(equal.columns)).drop("key")


def repeated_runs(stretches: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, first, start, size) of every run of ``PASSAGE`` words that an earlier document has."""
    # With a window, stretches are shuffled once, not once to find the shared ones and once to join them.
    same = Window.partitionBy("key")
    placed = stretches.select("key", "doc_id", "start").withColumn("first", F.min("doc_id").over(same)).withColumn("last", F.max("doc_id").over(same))
    starts = placed.where("first <> last").groupBy("doc_id").agg(F.collect_list("start").alias("starts")).checkpoint()
    runs = per_block(documents.join(starts, "doc_id"), _runs, "left long, right long, doc_id long, start int")
    found = runs.withColumn("first", F.min("doc_id").over(Window.partitionBy("left", "right")))
    return found.where("doc_id > first").select("doc_id", "first", "start", F.lit(PASSAGE).alias("size"))


def _spans(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    block = Block(batch.column("text"))
    texts, removed, counts = [], [], []
    for i, text in enumerate(batch.column("text").to_pylist()):
        at, n = int(block.at[i]), int(block.at[i + 1] - block.at[i])
        spans = batch.column("spans")[i].values
        if not spans:
            texts.append(text)
            removed.append([])
            counts.append(0)
            continue
        start, size = (spans.field(c).to_numpy() for c in ("start", "size"))
        opened = np.bincount(np.minimum(start, n), minlength=n + 1) - np.bincount(np.minimum(start + size, n), minlength=n + 1)
        mask = np.cumsum(opened)[:n] > 0
        raw, base, kept, gone, done = text.encode(), int(block.offsets[i]), [], [], 0
        for a, b in _spans(mask):
            begin, end = int(block.first[at + a]) - base, int(block.last[at + b - 1]) - base
            kept.append(raw[done:begin])
            gone.append(raw[begin:end].decode())
            done = end
        texts.append(b"".join([*kept, raw[done:]]).decode().strip())
        removed.append(gone)
        counts.append(int(mask.sum()))
    same = [c for c in batch.schema.names if c not in ("text", "spans")]
    return record(**{c: batch.column(c) for c in same}, text=pa.array(texts, pa.string()), n_words=block.counts().astype(np.int64), n_removed=pa.array(counts, pa.int64()), removed=pa.array(removed, pa.list_(pa.string())))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut passages out of every document that has them from an earlier one.

    ``documents`` has doc_id and text.  A passage is a run of 24 words or more that
    both texts have in the same order, or a line of 20 words or more whose
    five-word shingles have a Jaccard similarity of 0.75 or more with a line of the
    earlier document.  The document with the smallest doc_id keeps its passage, so
    the first document of a cluster stays whole.  Short repeated lines stay.

    Returns doc_id, text (without the passages), n_words, n_removed, removed (the
    passages), earlier (doc_ids they came from) and cluster_id (smallest doc_id of
    the documents connected by shared passages), one row per input row.  Null and
    empty texts come back as they are.  Rows that repeat a doc_id count as one
    document and are not compared; rows without one are not changed.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = rows.where("doc_id is not null")
    spark = documents.sparkSession
    folder = job_dir(spark, "passages")
    with shuffles_freed(spark):
        per_block(named, _keys, "key long, doc_id long, start int, size int, bands array<long>, bits array<long>").write.parquet(f"{folder}/keys")
        keys = spark.read.parquet(f"{folder}/keys")
        runs = repeated_runs(keys.where("size(bands) = 0"), named).groupBy("doc_id", "first").agg(F.collect_list(F.struct("start", "size")).alias("spans")).checkpoint()
        lines = repeated_lines(keys.where("size(bands) > 0"), named).groupBy("doc_id", "first").agg(F.collect_list(F.struct("start", "size")).alias("spans")).checkpoint()
        repeats = runs.unionByName(lines)
        clusters = connected_components(repeats.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))).checkpoint()
    found = repeats.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.collect_set("first")).alias("earlier"))
    found = clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster_id")).join(found, "doc_id", "left")
    nothing = F.array().cast("array<bigint>")
    joined = rows.join(found, "doc_id", "left").select("doc_id", F.coalesce("earlier", nothing).alias("earlier"), F.coalesce("cluster_id", "doc_id").alias("cluster_id"), "text", "spans")
    return per_block(joined, _cut, "doc_id long, earlier array<bigint>, cluster_id long, text string, n_words long, n_removed long, removed array<string>")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
