"""Near-duplicate documents by MinHash with tensored banding.

A banding table needs a key of several minhashes.  Instead of new minhashes for
each table, two small collections of keys are computed, and every pair of one key
from each is a table's key: 16 + 16 short keys give 256 tables.  Candidates are
confirmed on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.components import connected_components
from quantfold.llm.text import Block, lists, mix, per_block, record, sets_of, sums
from quantfold.session import shuffles_freed

SHINGLE_WORDS = 5
SIMILARITY = 75
KEYS, HASHES = 16, 3
HUBS, ROUNDS = 4, 1
#: Words of 64 bits in a document's bitmap; it has one bit for each shingle's hash modulo 1024.
BITMAP = 16
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, 2 * KEYS * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of some texts as 64-bit keys in order of text, and the size of each text's set."""
    block = Block(texts, lower=True)
    grams, start = block.ngrams(SHINGLE_WORDS)
    keys = sets_of(block.doc[start], grams)
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=block.rows)


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, sizes = shingle_sets(batch.column("text"))
    shingles = mix(keys & np.uint64((1 << 52) - 1))
    at = np.concatenate(([0], np.cumsum(sizes)))
    filled = np.flatnonzero(sizes)
    bands = np.zeros((len(filled), 2 * KEYS), np.uint64)
    for i, factor in enumerate(_FACTORS if len(filled) else ()):
        bands[:, i // HASHES] = mix(bands[:, i // HASHES] + np.minimum.reduceat(shingles * factor, at[:-1][filled]) + np.uint64(i))
    counts = np.where(sizes > 0, KEYS, 0)
    bits = np.zeros((len(sizes), 64 * BITMAP), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), (shingles % np.uint64(64 * BITMAP)).astype(np.int64)] = True
    whole = [sums(mix(shingles + np.uint64(salt)), at).view(np.int64) for salt in (1, 2)]
    return record(
        doc_id=batch.column("doc_id"), n_shingles=sizes.astype(np.int64), set_a=whole[0], set_b=whole[1],
        left=lists(bands[:, :KEYS].ravel().view(np.int64), counts), right=lists(bands[:, KEYS:].ravel().view(np.int64), counts),
        bits=lists(np.column_stack((bits.sum(1), np.packbits(bits, axis=1).view(np.int64))).ravel(), np.full(len(sizes), BITMAP + 1)),
    )


def _confirm(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the pairs whose full sets are similar enough."""
    own, n_own = shingle_sets(batch.column("text"))
    other, n_other = shingle_sets(batch.column("other_text"))
    both = np.concatenate((own, other))
    both.sort()
    common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(52)).astype(np.int64), minlength=batch.num_rows)
    good = pa.array((common > 0) & (100 * common >= SIMILARITY * (n_own + n_other - common)))
    return record(a=batch.column("a").filter(good), b=batch.column("b").filter(good))


def confirm(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose whole texts are similar enough."""
    own = documents.select(F.col("doc_id").cast("long").alias("a"), "text")
    other = documents.select(F.col("doc_id").cast("long").alias("b"), F.col("text").alias("other_text"))
    # Many pairs may share b, so its text is attached first and the comparison is dealt out by a.
    return per_block(pairs.join(other, "b").join(own, "a"), _confirm, "a long, b long").distinct()


def may_be_similar(bits: Column, other_bits: Column, size: Column, other_size: Column) -> Column:
    """False only for pairs that can't be similar enough.

    A bit that one document has alone stands for at least one shingle that the other lacks.
    The first element of ``bits`` is the number of bits set in the others.
    """
    both = sum((F.bit_count(F.get(bits, F.lit(i)).bitwiseAND(F.get(other_bits, F.lit(i)))) for i in range(1, BITMAP + 1)), F.lit(0))
    common = both + F.least(size - F.get(bits, F.lit(0)), other_size - F.get(other_bits, F.lit(0)))
    return (100 + SIMILARITY) * common >= SIMILARITY * (size + other_size)


def shared_tables(sketches: DataFrame) -> DataFrame:
    """(bucket, id, size) for every table in which a document meets another.

    A short key that nobody else has can't lead to a meeting, so only shared ones are paired.
    """
    keys = sketches.select("id", "size", F.explode("left").alias("key"), F.lit(True).alias("is_left")).unionByName(
        sketches.select("id", "size", F.explode("right").alias("key"), F.lit(False).alias("is_left"))
    )
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("key")
    met = keys.join(shared, "key").groupBy("id", "size").agg(
        F.collect_set(F.when(F.col("is_left"), F.col("key"))).alias("lefts"), F.collect_set(F.when(~F.col("is_left"), F.col("key"))).alias("rights")
    )
    tables = met.select("id", "size", F.explode("lefts").alias("l"), "rights").select("id", "size", "l", F.explode("rights").alias("r"))
    tables = tables.select(F.xxhash64("l", "r").alias("bucket"), "id", "size").checkpoint()
    met = tables.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("bucket")
    return tables.join(met, "bucket").checkpoint()


def link(tables: DataFrame, documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """Component labels (id, component) of the documents that meet in ``tables`` and are similar.

    Large groups of copies are linked without comparing all their pairs.  First,
    each bucket's largest component offers one member as a hub, and documents
    of other components are compared with the hubs they meet most often.  What
    still meets across components after that is compared pair by pair.
    The bitmaps in ``sketches`` (id, size, bits, left) rule out most pairs
    that are not similar before their texts are read, such as documents that share
    a long passage only.
    """
    labels = tables.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    # Only texts that meet another are shuffled again, and most documents meet none.
    documents = documents.join(labels.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").checkpoint()
    own = sketches.join(labels, "id", "left_semi").select(F.col("id").alias("a"), "size", "bits", "left").checkpoint()
    other = own.select(F.col("a").alias("b"), *(F.col(c).alias(f"other_{c}") for c in ("size", "bits", "left")))
    possible = may_be_similar(F.col("bits"), F.col("other_bits"), F.col("size"), F.col("other_size"))
    # Documents that share a table share one of its left keys; only the least of these gives out their pair.
    by_key = own.select(F.col("a").alias("id"), "size", F.explode("left").alias("bucket"))
    least_key = F.col("bucket") == F.array_min(F.array_intersect("left", "other_left"))
    links = tested = None
    close = "100 * least(size, other_size) >= 75 * greatest(size, other_size)"
    for step in range(ROUNDS + 1):
        placed = (tables if step < ROUNDS else by_key).join(labels, "id")
        groups = placed.groupBy("bucket", "label").agg(F.count("id").alias("n"), F.min_by(F.struct("id", "size"), F.xxhash64("id", F.lit(step))).alias("hub"))
        mixed = groups.groupBy("bucket").agg(F.max_by("hub", "n").alias("hub"), F.max_by("label", "n").alias("top"), F.count("label").alias("c")).where("c > 1")
        outside = placed.join(mixed, "bucket").where("label <> top")
        if step < ROUNDS:
            pairs = outside.select(F.col("id").alias("a"), F.col("hub.id").alias("b"), "size", F.col("hub.size").alias("other_size")).where(close)
            pairs = pairs.groupBy("a", "b").agg(F.count("size").alias("n"))
        else:
            others = placed.join(mixed, "bucket", "left_semi").select("bucket", F.col("id").alias("b"), F.col("label").alias("other_label")).join(other, "b")
            pairs = outside.select("bucket", F.col("id").alias("a"), "label", "top").join(own, "a").join(others, "bucket")
            pairs = pairs.where("label <> other_label and (other_label = top or a < b)").where(possible).where(least_key).select("a", "b")
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        if step < ROUNDS:
            best = pairs.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), False), 1, HUBS).alias("hubs"))
            pairs = best.select("a", F.explode("hubs.b").alias("b"))
        pairs = pairs.checkpoint()
        tested = pairs if tested is None else tested.unionByName(pairs)
        if step < ROUNDS:
            pairs = pairs.join(own, "a").join(other, "b").where(possible).select("a", "b")
        found = confirm(pairs, documents).checkpoint()
        links = found if links is None else links.unionByName(found)
        components = connected_components(links).checkpoint()
        if step < ROUNDS:
            labels = own.select(F.col("a").alias("id")).join(components, "id", "left").select("id", F.coalesce("component", "id").alias("label")).checkpoint()
    return components


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``documents`` has doc_id and text.  Words are split at ASCII white space and
    lower-cased in ASCII; a document's set holds its five-word shingles, or all its
    words as one when there are fewer.  Two documents are linked when their sets
    have a Jaccard similarity of 0.75 or more, always after comparing full sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead
    to, the document's own included) and kept (it is that document), one row per
    input row.  Null and empty texts have no shingles and are linked with nothing.
    Rows that repeat a doc_id count as one document.  A row without doc_id is a
    copy like any other, but is not named: it has no component and is kept.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kinds = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>, bits array<long>"
    sketches = per_block(rows, _sketch, kinds).checkpoint()
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    firsts = named.join(copies.withColumnRenamed("first", "doc_id"), ["set_a", "set_b", "doc_id"])
    firsts = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "left", "right", "bits")
    with shuffles_freed(documents.sparkSession):
        near = link(shared_tables(firsts), rows.where("doc_id is not null"), firsts)
    members = named.select("doc_id", "set_a", "set_b").join(copies, ["set_a", "set_b"]).select("doc_id", "first")
    classes = members.join(near.withColumnRenamed("id", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    classes = classes.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group and keep-or-drop flag of every document."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
