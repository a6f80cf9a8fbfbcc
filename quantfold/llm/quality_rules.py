"""Quality rules: repetition counts, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed byte n-grams are counted, one over the documents
labelled as good and one over the whole corpus.  A document's score is its mean
log ratio between them.  It is kept when the score is at most twice as far below the
good documents' median as all but a small share of them are, so every document
gets the same verdict in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.shingle_join import by_id
from quantfold.llm.text import Block, byte_grams, per_block, record, sets_of, sums, within

GRAM, BITS = 4, 18
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
REPEAT_WORDS = 8
LOST_TRUSTED = 0.002


def base_rules(block: Block) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, repeated lines, and words in repeated eight-word windows."""
    raw, at = block.bytes, block.offsets
    n_words = block.counts()
    depth = np.zeros(len(raw) + 1, np.int8)
    depth[block.first] += 1
    inner = depth.copy()
    np.subtract.at(inner, block.last, 1)
    in_word = np.cumsum(inner[:-1], dtype=np.int32) > 0
    word_chars = sums(in_word & ((raw & 0xC0) != 0x80), at)

    feeds = np.flatnonzero(raw == 10)
    first = np.unique(np.concatenate((at[:-1], feeds + 1)))
    first = first[first < len(raw)]
    # A line stops at its feed, which may be its first byte, or where its text ends.
    last = np.minimum(np.append(feeds, len(raw))[np.searchsorted(feeds, first)], at[np.searchsorted(at, first, "right")])
    worded = np.searchsorted(block.first, last) > np.searchsorted(block.first, first)
    first, last = first[worded], last[worded]
    line_doc = np.searchsorted(at, first, "right") - 1
    distinct = sets_of(line_doc, block.hashes(first, last)) >> np.uint64(52)
    lines = np.bincount(line_doc, minlength=block.rows) - np.bincount(distinct.astype(np.int64), minlength=block.rows)

    grams, start = block.ngrams(REPEAT_WORDS, short=False)
    keys = (block.doc[start].astype(np.uint64) << np.uint64(52)) | (grams >> np.uint64(12))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(order) else np.empty(0, bool)
    opened = np.zeros(len(block.word) + REPEAT_WORDS, np.int32)
    opened[start[order[twice]]] = 1
    opened[REPEAT_WORDS:] -= opened[:-REPEAT_WORDS].copy()
    repeated = sums(np.cumsum(opened)[: len(block.word)] > 0, block.at)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": sums(SYMBOLS[raw], at), "n_dup_lines": lines, "n_repeat_words": repeated}


def gram_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in the trusted documents to its share in all of them.

    ``trusted`` holds doc_ids.  Each block of texts adds up its own counts before the shuffle.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = Block(batch.column("text"))
        grams = byte_grams(block, GRAM, BITS)[within(block, GRAM)]
        used, n = np.unique(grams, return_counts=True)
        return record(bucket=used, n=n)

    counted = []
    good = by_id(documents.select(F.col("doc_id").cast("long").alias("id"), "text"), trusted.withColumnRenamed("doc_id", "id"), "left_semi")
    for rows in (documents.select("text"), good.select("text")):
        counts = np.ones(1 << BITS)
        found = per_block(rows, count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        counts[found["bucket"]] += found["n"]
        counted.append(np.log(counts / counts.sum()))
    return (counted[1] - counted[0]).astype(np.float32)


def score_quality(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Each document's counts by ``base_rules`` and ``log_ratio``, its mean n-gram log ratio (0 without n-grams)."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = Block(batch.column("text"))
        inside = within(block, GRAM)
        total = sums(np.where(inside, shared.value[byte_grams(block, GRAM, BITS)], 0).astype(np.float64), block.offsets)
        rules = {k: v.astype(np.int64) for k, v in base_rules(block).items()}
        return record(doc_id=batch.column("doc_id"), **rules, log_ratio=np.round(total / np.maximum(1, sums(inside, block.offsets)), 9))

    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    return per_block(documents.select(F.col("doc_id").cast("long"), "text"), score, f"doc_id long, {columns}")


def filter_quality(documents: DataFrame, labels: DataFrame, lost: float = LOST_TRUSTED) -> DataFrame:
    """Judge every document by the base rules and the log ratio.

    ``labels`` has doc_id and quality (1: good).  ``lost`` is the share of good
    documents left out when their spread is measured.  A text that is
    null or has no words fails the base rules; without any good document the log
    ratio rejects nothing.  Every input row gives one row.
    """
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    scored = score_quality(documents, gram_ratios(documents, trusted)).checkpoint()
    good = scored.join(trusted, "doc_id", "left_semi").where("n_words >= 20")
    found = good.agg(F.percentile_approx("log_ratio", F.array(F.lit(lost), F.lit(0.5)), F.lit(100_000)).alias("levels")).first().levels
    # The good documents' own n-grams raised their scores, so others get as much room again below them.
    level = 2 * found[0] - found[1] if found else None
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passed = F.lit(True) if level is None else F.col("log_ratio") >= F.lit(level)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & passed)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and a keep-or-drop verdict for every document."""
    return filter_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
