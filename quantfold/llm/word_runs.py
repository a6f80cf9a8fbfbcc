"""Runs of words that repeat with a fixed period, as left by copied templates and looping generators.

All suffixes of a text are sorted, and neighbours in that order are united from the
longest common prefix down, as Kruskal's algorithm unites the ends of edges.  A class
then holds, in order, the positions that start with the same words.  Two positions
that become neighbours in a class at a distance within their common prefix start a
run: what follows the first repeats at that distance, and no smaller one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.text import Block, mix, per_block, record

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _repeating(block: Block, width: int) -> np.ndarray:
    """Texts in which some stretch of at least ``width`` / 2 words stands twice; no other can hold a common prefix of ``width``."""
    grams, step = block.word, 1
    while 2 * step <= width:
        grams = mix(grams * _FACTOR + np.concatenate((grams[step:], np.zeros(min(step, len(grams)), np.uint64))))
        step *= 2
    whole = np.arange(len(grams)) + step <= block.at[1:][block.doc]
    keys = (block.doc[whole].astype(np.uint64) << np.uint64(52)) | (grams[whole] >> np.uint64(12))
    keys.sort()
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(52)).astype(np.int64)


def common_prefixes(word: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix order of each text (two arrays) and the length of their common prefix, in words."""
    n, position = len(word), np.arange(len(word))
    end = np.searchsorted(doc, doc, "right")
    ranks = [np.unique(mix(word + doc.astype(np.uint64) * _FACTOR), return_inverse=True)[1] + 1]
    while ranks[-1].max() < n:
        later = position + (1 << (len(ranks) - 1))
        follows = np.where(later < end, ranks[-1][np.minimum(later, n - 1)], 0)
        ranks.append(np.unique(ranks[-1] * (n + 1) + follows, return_inverse=True)[1] + 1)
    order = np.empty(n, np.int64)
    order[ranks[-1] - 1] = position
    left, right = order[:-1], order[1:]
    length = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], 0)
        length += (rank[left + length] == rank[right + length]).astype(np.int64) << level
    return left, right, length


def _runs(word: np.ndarray, doc: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), where start counts the words given."""
    left, right, length = common_prefixes(word, doc)
    # A run of period q has a common prefix of at least (periods - 1) * q and of words - q.
    worth = length >= -(-least_words * (least_periods - 1) // least_periods)
    left, right, length = left[worth], right[worth], length[worth]
    order = np.argsort(-length, kind="stable")
    edges = zip(length[order].tolist(), left[order].tolist(), right[order].tolist(), strict=True)
    first = np.searchsorted(doc, doc)
    owner: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def top(x: int) -> int:
        if x not in owner:
            owner[x], places[x] = x, [x]
        while owner[x] != x:
            owner[x] = x = owner[owner[x]]
        return x

    found = []
    for common, level in groupby(edges, key=lambda edge: edge[0]):
        met = []
        for _, a, b in level:
            a, b = top(a), top(b)
            if len(places[a]) < len(places[b]):
                a, b = b, a
            large, small, owner[b] = places[a], places.pop(b), a
            for x in small:
                insort(large, x)
            for x in small:
                at = bisect_left(large, x)
                met += [(p, q) for p, q in zip(large[max(at - 1, 0) : at + 1], large[max(at, 1) : at + 2], strict=False) if (q - p) * (least_periods - 1) <= common]
        for p, q in set(met):
            # Others of the same level may have come between, and two that were in one class before have a longer prefix.
            period, row = q - p, places[top(p)]
            if period + common < least_words or row[bisect_left(row, p) + 1] != q or (p > first[p] and word[p - 1] == word[q - 1]):
                continue
            if q + common == len(word) or doc[q + common] != doc[p] or word[p + common] != word[q + common]:
                found.append((p, period + common, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def block_runs(block: Block, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of all texts as (start, length, period), where start counts the words of the block."""
    texts = _repeating(block, least_words * (least_periods - 1) // least_periods)
    chosen = np.flatnonzero(np.isin(block.doc, texts))
    runs = _runs(block.word[chosen], block.doc[chosen], least_words, least_periods) if len(chosen) > 1 else []
    return [(int(chosen[start]), length, period) for start, length, period in runs]


def joined(block: Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    first, last, doc = block.first[kept], block.last[kept], block.doc[kept]
    size = last - first
    room = size + np.append(doc[1:] == doc[:-1], np.zeros(min(1, len(doc)), bool))
    stop = np.cumsum(room)
    out = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(stop - room, size) + step] = block.bytes[np.repeat(first, size) + step]
    offsets = np.concatenate(([0], stop))[np.searchsorted(doc, np.arange(block.rows + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(out))


def find_word_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find every run of periodically repeated words, and the text without the repeats.

    ``documents`` has doc_id and text; words are split at ASCII white space and
    numbered from 0.  A run is a stretch of words with smallest period q (words q apart
    are identical) that has at least ``least_words`` words and ``least_periods``
    periods and can't be extended on either side.

    Returns doc_id, ``runs`` (array of start, length, period, in order of start, then
    period) and ``collapsed`` (the words left when every run keeps its first
    period only, joined by one space), one row per input row.  A null or empty text has no
    runs and an empty ``collapsed``; repeated rows are repeated; other columns are ignored.
    """

    def runs_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = Block(batch.column("text"))
        found = block_runs(block, least_words, least_periods)
        start, length, period = np.array(found, np.int64).reshape(-1, 3).T
        change = np.zeros(len(block.word) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        doc = block.doc[start]
        fields = pa.StructArray.from_arrays([pa.array(start - block.at[doc]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(doc, np.arange(block.rows + 1)).astype(np.int32))
        return record(doc_id=batch.column("doc_id"), runs=pa.ListArray.from_arrays(offsets, fields), collapsed=joined(block, np.cumsum(change)[:-1] == 0))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_block(rows, runs_of, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most periods, and SHA-256 of all runs and of the collapsed text.

    Of runs with equally many periods, the first counts, then the shortest period.
    """
    found = find_word_runs(documents)
    exponent = lambda run: run["length"] / run["period"]
    best = F.array_max(F.transform("runs", lambda run: F.struct(exponent(run).alias("exponent"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
