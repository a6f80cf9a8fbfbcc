"""The similarity join against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quantfold.llm import shingle_join
from quantfold.llm.shingle_join import combinations, join_similar_documents

WORDS = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def shingles(text):
    words = [w.lower() for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(texts):
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def made_up_texts(rng):
    """Unrelated texts, texts that share a long passage, and families of near copies of which some are only linked through others."""
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    passage, texts = prose(40), [prose(rng.randint(1, 60)) for _ in range(40)]
    texts += [prose(rng.randint(3, 30)) + passage for _ in range(30)]
    for size in (6, 30, 90, 250):
        base = prose(size)
        for _ in range(30):
            copy = list(base)
            for at in rng.sample(range(size), rng.randint(0, max(1, size // 30))):
                copy[at] = rng.choice(WORDS)
            texts.append(copy[rng.randint(0, size // 20) :])
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("frequent", [16, 1, 0])
def test_components_equal_all_pairs(spark, monkeypatch, frequent):
    """Also when many or all shingles count as frequent, so that only combinations bring documents together."""
    levels = shingle_join.occurrence_levels
    monkeypatch.setattr(shingle_join, "occurrence_levels", lambda rows: (levels(rows)[0], {16: levels(rows)[1], 1: 2, 0: 0}[frequent]))
    texts = dict(enumerate(made_up_texts(random.Random(frequent))))
    found = join_similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(texts)


@pytest.mark.parametrize("frequent", [1, 0])
def test_short_texts_meet_those_with_one_word_more(frequent):
    """Six shingles of seven are similar enough, though the smaller set has none that the other lacks."""
    texts = [" ".join(WORDS[: n + more]) for n in range(9, 14) for more in (0, 1)]
    keys, sizes = shingle_join.shingle_sets(pa.array(texts))
    found, counts, _ = shingle_join.prefix_keys(keys, sizes, np.zeros(1 << shingle_join.TABLE_BITS, np.uint8), frequent)
    found = np.split(found, np.cumsum(counts)[:-1])
    assert all(np.isin(found[i], found[i + 1]).any() for i in range(0, len(texts), 2))


def test_odd_rows(spark):
    long = " ".join(random.Random(1).choices(WORDS, k=20_000))
    texts = {0: None, 1: "", 2: " \n\t", 3: "One", 4: "one", 5: "one two", 6: long, 7: long + " more", 8: "a b c d", 9: "A B\tC\nD"}
    rows = [*texts.items(), (3, "One"), (None, "one two")]
    found = join_similar_documents(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as size", "3 as key")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == brute_force(texts)
    assert [(r.n_shingles, r.component_id) for r in found if r.doc_id is None] == [(1, None)]
    assert join_similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_of_frequent_shingles_share_a_combination():
    rng = np.random.default_rng(5)
    for size in (7, 12, 40, 300, 3000):
        for _ in range(20):
            own = rng.integers(0, 1 << 52, size, dtype=np.uint64)
            other = own[: size - 15 * size // 100]
            needed = lambda s: 15 * len(s) // 100 + 1
            assert len(other) < 7 or np.isin(combinations(own, size, needed(own)), combinations(other, len(other), needed(other))).any()
