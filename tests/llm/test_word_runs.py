"""Runs of repeated words against a search over all stretches and periods."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quantfold.llm.text import Block
from quantfold.llm.word_runs import block_runs, find_word_runs, run_digests


def brute_force(words, least_words=24, least_periods=3):
    found = []
    for q in range(1, len(words) // least_periods + 1):
        same = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + q
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
                if length >= max(least_words, least_periods * q) and not smaller:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(rng):
    """Words of few kinds, with stretches that repeat, so that runs overlap and nest."""
    words = []
    while len(words) < rng.choice((5, 60, 200)):
        part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 12))]
        words += part * rng.choice((1, 1, 2, 5, 9)) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize(("least_words", "least_periods"), [(24, 3), (6, 2), (10, 4)])
def test_runs_equal_brute_force(least_words, least_periods):
    rng = random.Random(least_words)
    texts = [made_up_words(rng) for _ in range(150)]
    block = Block(pa.array([" ".join(t) for t in texts]))
    found = {i: [] for i in range(len(texts))}
    for start, length, period in block_runs(block, least_words, least_periods):
        found[int(block.doc[start])].append((start - int(block.at[block.doc[start]]), length, period))
    assert found == {i: brute_force(t, least_words, least_periods) for i, t in enumerate(texts)}


def test_odd_texts_and_digests(spark):
    loop = "one\ttwo three " * 9
    texts = [None, "", " \n ", "word", loop + "end", loop + "end", "é " * 5000, "a b c\x1cd e"]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, "x " * 30)], "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {r.doc_id: r for r in find_word_runs(rows).collect()}
    assert [len(found[i].runs) for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 0] and len(found[None].runs) == 1
    for i, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        assert [tuple(r) for r in found[i].runs] == brute_force(words)
        assert found[i].collapsed == collapse(words, found[i].runs)
    digests = {r.doc_id: r for r in run_digests(rows).collect()}
    assert tuple(digests[4])[1:6] == (1, 0, 27, 3, 9000)
    assert digests[4].runs_sha256 == hashlib.sha256(b"0,27,3\n").hexdigest()
    assert digests[4].collapsed_sha256 == hashlib.sha256(b"one two three end").hexdigest()
    assert digests[0].start is None and digests[0].exponent_milli is None and digests[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_word_runs(rows.limit(0)).count() == 0
