"""Exact similarity join of documents on their word shingles, by prefixes of token combinations.

Two sets that are similar enough differ in few shingles, so they share one of the first
few in any common order (rare ones first).  A rare shingle is a key of its own.
Frequent ones would bring too many documents together, so they are dealt into groups and
only pairs of one group are keys; a prefix is extended by one shingle for each group that
it uses, as a group with one shingle in common gives no pair.  Documents that share a key
are compared on their full sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.llm.components import connected_components
from quantfold.llm.text import Block, blocks, lists, mix, per_block, record, sets_of, sums
from quantfold.session import shuffles_freed

SHINGLE_WORDS = 4
SIMILARITY = 85
#: Occurrences are counted in so many buckets (as a power of 2), whatever the number of documents.
TABLE_BITS, SLICES = 24, 64
#: A shingle is frequent if its bucket holds so many times the mean, and so many occurrences at least.
FREQUENT = 16
#: Frequent shingles of a document for each of their groups, if all are frequent.
GROUP = 4
#: So many ids (of 8 bytes) are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Least number of 64-bit words in a document's bitmap; it doubles until there is a bit for each shingle.
BITMAP = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of some texts as 64-bit keys in order of text, and the size of each text's set."""
    block = Block(texts, lower=True)
    grams, start = block.ngrams(SHINGLE_WORDS)
    keys = sets_of(block.doc[start], grams)
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=block.rows)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def occurrence_levels(rows: DataFrame) -> tuple[np.ndarray, int]:
    """Binary magnitude of the documents counted in each bucket of shingles, and the magnitude that is frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TABLE_BITS, np.int32)
        for block in blocks(batches):
            np.add.at(total, _bucket(shingle_sets(block.column("text"))[0]), 1)
        if total.any():
            # Low bytes first, then the others, which are nearly all zero and take no room.
            parts = (part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in np.split(total, SLICES))
            yield record(slice=np.arange(SLICES, dtype=np.int32), counts=[zlib.compress(part, 1) for part in parts])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                part = np.frombuffer(zlib.decompress(counts), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
                totals[number] = totals.get(number, 0) + part.astype(np.int64)
        for number, part in totals.items():
            yield record(slice=pa.array([number], pa.int32()), levels=[np.frexp(part)[1].astype(np.uint8).tobytes()], total=[int(part.sum())])

    parts = rows.select("text").mapInArrow(count, "slice int, counts binary").repartition(SLICES, "slice")
    levels, total = np.zeros((SLICES, (1 << TABLE_BITS) // SLICES), np.uint8), 0
    for part in parts.mapInArrow(add, "slice int, levels binary, total long").collect():  # one row per slice
        levels[part["slice"]] = np.frombuffer(part["levels"], np.uint8)
        total += part["total"]
    return levels.ravel(), int(np.frexp(FREQUENT * max(1, total >> TABLE_BITS))[1])


def _size_class(size: int) -> int:
    """Sets that are similar enough are in the same or in neighbouring classes."""
    return int(np.log(size) / -np.log(SIMILARITY / 100 - 0.01))


def combinations(shingles: np.ndarray, size: int, needed: int) -> np.ndarray:
    """Keys of pairs of frequent shingles for a set of ``size``, where ``needed`` must count.

    Groups depend on the size class, so keys are made for the set's own class and the next one.
    """
    keys = []
    for size_class in (_size_class(size), _size_class(size) + 1):
        groups = max(1, int((SIMILARITY / 100 - 0.01) ** -size_class / GROUP))
        group = mix(shingles) % np.uint64(groups)
        order = np.lexsort((shingles, group))
        ordered, group = shingles[order], group[order]
        counts = np.append(False, group[1:] == group[:-1])  # the first of a group adds nothing
        stop = int(np.searchsorted(np.cumsum(counts), needed)) + 1
        ordered, group = ordered[:stop], group[:stop]
        begin = np.searchsorted(group, group)
        before = np.arange(len(group)) - begin
        right = np.repeat(np.arange(len(group)), before)
        left = np.arange(len(right)) - np.repeat(np.cumsum(before) - before, before) + begin[right]
        keys.append(mix(mix(ordered[left] + np.uint64(size_class)) * _FACTOR + ordered[right]))
    return np.concatenate(keys)


def prefix_keys(keys: np.ndarray, sizes: np.ndarray, levels: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which each set meets all similar ones, the number of keys, and of frequent shingles, of each set."""
    shingles, doc = keys & np.uint64((1 << 52) - 1), np.repeat(np.arange(len(sizes)), sizes)
    level = levels[_bucket(shingles)]
    order = np.lexsort((shingles, level, doc))
    shingles, common = shingles[order], level[order] >= frequent
    first = np.cumsum(sizes) - sizes
    missing = (100 - SIMILARITY) * sizes // 100  # shingles that a similar set may lack
    # Where a set with one shingle more isn't similar, only copies are.
    needed = np.where(100 * sizes >= SIMILARITY * (sizes + 1), missing + 1, 0)
    n_common = sums(common.astype(np.int64), np.append(first, len(shingles)))
    single = ~common & (np.arange(len(doc)) - first[doc] < needed[doc])
    out, owner = [mix(shingles[single])], [doc[single]]
    for i in np.flatnonzero(sizes - n_common < needed):
        stop = first[i] + sizes[i]
        pairs = combinations(shingles[stop - n_common[i] : stop], int(sizes[i]), int(needed[i] - sizes[i] + n_common[i]))
        out.append(pairs)
        owner.append(np.full(len(pairs), i))
    owner = np.concatenate(owner)
    return np.concatenate(out)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes)), n_common


def bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """A bitmap of each set's shingles, and the number of bits set in it."""
    words = BITMAP << np.maximum(0, np.frexp(np.maximum(sizes - 1, 0) / (64 * BITMAP))[1])
    first = np.cumsum(words) - words
    bits = np.zeros(64 * int(words.sum()), bool)
    bits[np.repeat(64 * first, sizes) + (shingles % np.repeat(64 * words, sizes).astype(np.uint64)).astype(np.int64)] = True
    n_bits = np.add.reduceat(bits, 64 * first, dtype=np.int64) if len(sizes) else sizes
    return lists(np.packbits(bits).view(np.int64), words), n_bits


def may_be_similar(own: Column, other: Column) -> Column:
    """False only for pairs that can't be similar enough; a bit that one set has alone stands for a shingle that the other lacks."""
    met = lambda a, b: F.bit_count(a.bitwiseAND(b))
    both = sum((met(own["bits"][i], other["bits"][i]) for i in range(BITMAP)), F.lit(0))
    rest = F.zip_with(F.slice(own["bits"], BITMAP + 1, F.size(own["bits"])), F.slice(other["bits"], BITMAP + 1, F.size(other["bits"])), met)
    both += F.when(F.size(own["bits"]) == BITMAP, 0).otherwise(F.aggregate(rest, F.lit(0), lambda total, n: total + n))
    common = both + F.least(own["size"] - own["n_bits"], other["size"] - other["n_bits"])
    enough = (100 + SIMILARITY) * common >= SIMILARITY * (own["size"] + other["size"])
    close = 100 * F.least(own["size"], other["size"]) >= SIMILARITY * F.greatest(own["size"], other["size"])
    return close & ((F.size(own["bits"]) != F.size(other["bits"])) | enough)


def by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep or drop the rows whose id is in ``ids``; few ids are broadcast, so that the rows stay where they are."""
    ids = ids.select("id").distinct().checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", how)


def _confirm(batch: pa.RecordBatch) -> pa.RecordBatch:
    own, n_own = shingle_sets(batch.column("text"))
    other, n_other = shingle_sets(batch.column("other_text"))
    both = np.concatenate((own, other))
    both.sort()
    common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(52)).astype(np.int64), minlength=batch.num_rows)
    good = pa.array((common > 0) & (100 * common >= SIMILARITY * (n_own + n_other - common)))
    return record(a=batch.column("a").filter(good), b=batch.column("b").filter(good))


def confirm(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; only texts that are in a pair are shuffled."""
    texts = by_id(documents, pairs.select(F.explode(F.array("a", "b")).alias("id")), "left_semi").checkpoint()
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("other_text"))
    return per_block(pairs.join(other, "b").join(texts.withColumnRenamed("id", "a"), "a"), _confirm, "a long, b long")


def link(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Component (id, component) of every set that has a similar one.

    The members of a key are first compared with its most typical set, the one with the
    largest share of frequent shingles: most of a large group of near copies is linked by it.
    Then sets of one key that are not connected yet are compared with each other, unless their
    bitmaps rule it out.
    """
    members = Window.partitionBy("key").orderBy(F.desc("typical"), "id")
    placed = sets.select("id", (100 * F.col("typical")).cast("byte").alias("typical"), F.explode("keys").alias("key"))
    placed = placed.select("id", "key", F.first("id").over(members).alias("b"), F.lead("id").over(members).alias("next"))
    placed = placed.where("id <> b or next is not null").drop("next").checkpoint()
    sets = sets.drop("keys", "typical").join(placed.select("id").distinct(), "id", "left_semi").checkpoint()
    own = sets.select(F.col("id").alias("a"), F.struct("size", "n_bits", "bits").alias("own"))
    other = own.select(F.col("a").alias("b"), F.col("own").alias("other"))
    possible = may_be_similar(F.col("own"), F.col("other"))

    pairs = placed.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    pairs = pairs.join(own, "a").join(other, "b").where(possible).select("a", "b").checkpoint()
    links = confirm(pairs, documents).checkpoint()
    labels = sets.select("id").join(connected_components(links), "id", "left").select("id", F.coalesce("component", "id").alias("label")).checkpoint()

    placed = placed.drop("b").join(labels, "id")
    groups = placed.groupBy("key", "label").agg(F.count("id").alias("n"))
    mixed = groups.groupBy("key").agg(F.max_by("label", "n").alias("top"), F.count("n").alias("labels")).where("labels > 1").drop("labels")
    left = placed.join(mixed, "key").where("label <> top").withColumnRenamed("id", "a").join(own, "a")
    right = placed.join(mixed.select("key"), "key").select("key", F.col("id").alias("b"), F.col("label").alias("other_label")).join(other, "b")
    apart = "label <> other_label and (other_label = top or a < b)"
    pairs = left.join(right, "key").where(apart).where(possible).select("a", "b").distinct().checkpoint()
    return connected_components(links.unionByName(confirm(pairs, documents)).checkpoint())


def join_similar_documents(documents: DataFrame) -> DataFrame:
    """Connect all documents whose four-word shingles have a Jaccard similarity of 0.85 or more.

    ``documents`` has doc_id and text.  Words are split at ASCII white space and lower-cased
    in ASCII; a text with fewer than four words has all of them as one shingle.  No pair of
    different texts is missed; copies count once.

    Returns doc_id, n_shingles and component_id (the smallest doc_id that links lead to, the
    document's own included), one row per input row.  Null and empty texts have no shingles
    and are linked with nothing.  Rows that repeat a doc_id count as one document; a row
    without doc_id gets no component.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels, frequent = occurrence_levels(rows)
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, sizes = shingle_sets(batch.column("text"))
        shingles, at = mix(keys & np.uint64((1 << 52) - 1)), np.concatenate(([0], np.cumsum(sizes)))
        prefix, counts, n_common = prefix_keys(keys, sizes, shared.value, frequent)
        bits, n_bits = bitmaps(shingles, sizes)
        whole = [sums(mix(shingles + np.uint64(salt)), at).view(np.int64) for salt in (1, 2)]
        return record(
            doc_id=batch.column("doc_id"), size=sizes.astype(np.int64), set_a=whole[0], set_b=whole[1], typical=n_common / np.maximum(sizes, 1),
            n_bits=n_bits, bits=bits, keys=lists(prefix.view(np.int64), counts),
        )

    kinds = "doc_id long, size long, set_a long, set_b long, typical double, n_bits long, bits array<long>, keys array<long>"
    sketches = per_block(rows, sketch, kinds).checkpoint()
    named = sketches.where("size > 0 and doc_id is not null")
    copies = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    members = named.select(F.col("doc_id").alias("id"), "set_a", "set_b").join(copies, ["set_a", "set_b"]).select("id", "first").checkpoint()
    firsts = by_id(named.withColumnRenamed("doc_id", "id"), members.where("id <> first"), "left_anti")
    with shuffles_freed(documents.sparkSession):
        near = link(firsts.drop("set_a", "set_b"), rows.where("doc_id is not null").withColumnRenamed("doc_id", "id")).checkpoint()
    classes = members.join(near.withColumnRenamed("id", "first"), "first", "left").groupBy(F.col("id").alias("doc_id"))
    classes = classes.agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    out = sketches.select("doc_id", F.col("size").alias("n_shingles")).join(classes, "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the shingle set and component of every document."""
    return join_similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
