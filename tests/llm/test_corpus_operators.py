"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import os
import random
import re
import time
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from quantfold.llm.components import connected_components
from quantfold.llm.decontamination import find_contamination
from quantfold.llm.labelled_pages import labelled_pages
from quantfold.llm.main_text import best_labels, extract_main_text, extract_texts, leaf_blocks, train_field
from quantfold.llm.near_duplicates import group_near_duplicates
from quantfold.llm.passages import remove_repeated_passages
from quantfold.llm.pieces import encode_pieces
from quantfold.llm.quality_rules import base_rules, filter_quality
from quantfold.llm.text import Block, blocks
from quantfold.llm.token_files import ByteTokens, Frequencies, decode_block, encode_block, read_token_files, write_token_files
from quantfold.llm.toxicity import score_toxicity, train_toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
chance = random.Random(4)
WORDS = ["".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 7))) for _ in range(400)]


def prose(n, rng=chance):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(text, n):
    words = text.split()
    for i in chance.sample(range(len(words)), n):
        words[i] = chance.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Odd rows, exact copies, near copies and unrelated texts; made up for the tests."""
    base = prose(200)
    rows = [None, "", " \n\t ", "one", "one", "ONE", "two words", prose(30_000), "é ß 中文 ​ x\x1cy <s>", "a" * 5000]
    rows += [base] * 5 + [changed(base, k) for k in (1, 2, 3, 4, 5, 9, 20)] + [prose(chance.randint(3, 120)) for _ in range(60)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)] + [(12, texts[12], None, None), (None, "a text without id", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").repartition(3)


def test_encoding_agrees_with_the_library_and_reads_back(documents, texts):
    rows = encode_pieces(documents, f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    assert len(rows) == len(texts) + 2 and all(r.agrees for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].ids == [] and by_id[0].decoded == "" and by_id[10].decoded == texts[10]


def test_components_do_not_depend_on_the_method(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200)]
    frame = spark.createDataFrame(links, "a long, b long")
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert dict(connected_components(frame).collect()) == dict(connected_components(frame, one_task=0).collect()) == expected
    assert connected_components(frame.limit(0)).count() == 0


def test_long_chains_keep_size_estimates_short(spark, capsys):
    """Estimates that multiply from step to step grow to millions of digits in Spark's driver."""
    chain = spark.range(500).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain, one_task=0)
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert sizes and not [size for size in sizes if "E+" in size]
    assert found.where("component = 0").count() == 501


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    rows = group_near_duplicates(documents).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)


def test_documents_with_a_shared_passage_are_no_near_duplicates(spark):
    passage = prose(100)
    rows = [(i, f"{prose(60)} {passage}") for i in range(60)] + [(100 + i, f"{passage} {prose(8)}") for i in range(30)]
    got = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(60)} | {100 + i: 100 for i in range(30)}


def test_passages_go_from_all_but_the_first_document(spark):
    passage, line = prose(60), prose(40)
    rows = [(1, f"{prose(50)} {passage} {prose(30)}"), (2, f"{prose(20)} {passage} {prose(70)}\nshort line"), (3, f"{prose(90)}\nshort line"), (4, f"{line}\n{prose(30)}"), (5, f"{prose(30)}\n{changed(line, 1)}"), (6, None), (7, "")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.n_removed} == {2, 5}
    assert got[2].removed == [passage] and got[2].earlier == [1] and got[2].cluster_id == 1 and "short line" in got[2].text
    assert got[5].n_removed == 40 and got[1].text == rows[0][1] and got[6].text is None and got[7].text == ""


def test_near_copies_of_lines_are_found_behind_a_common_template(spark):
    """Earlier lines share most shingles with each pair of near copies, but are not similar enough themselves."""
    own, rows = random.Random(8), []
    with_words = lambda words, new: " ".join(new.get(i, w) for i, w in enumerate(words))
    for k in range(12):
        line = prose(47, own).split()
        rows += [(100 * k + i, with_words(line, {11: f"a{i}", 35: f"b{i}"})) for i in range(40)]
        rows += [(5000 + k, " ".join(line)), (6000 + k, with_words(line, {23: "changed"}))]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.earlier for i, r in got.items() if r.n_removed} == {6000 + k: [5000 + k] for k in range(12)}


def test_passages_go_whole_when_an_earlier_document_has_their_middle(spark):
    for _ in range(5):
        words = prose(100).split()
        rows = [(1, f"{prose(9)} {' '.join(words[24:76])} {prose(9)}"), (2, f"{prose(9)} {' '.join(words)} {prose(9)}"), (3, f"{prose(9)} {' '.join(words)} {prose(9)}"), (4, f"{prose(40)} {' '.join(words[:24])} {prose(40)}")]
        got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert [got[i].n_removed for i in (1, 2, 3, 4)] == [0, 52, 100, 24] and got[3].removed == [" ".join(words)]


def test_contamination_equals_brute_force(spark):
    items = {"a": prose(40), "b": prose(5), "c": None, "d": "", "e": prose(13), "f": "solitary"}
    texts = [prose(100), f"{prose(20)} {items['a']}", f"{' '.join(items['a'].split()[5:19])} {prose(300)}", f"x {items['b'].upper()}! y", items["e"], " ".join(items["e"].split()[:12]), None, "", "a solitary word"]
    found = find_contamination(spark.createDataFrame(list(enumerate(texts)) + [(None, items["e"])], "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id string, text string")).collect()
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    assert len(found) == len(texts) + 1
    for r in found:
        words, hit, who = split(items["e"] if r.doc_id is None else texts[r.doc_id]), set(), set()
        for name, item in items.items():
            item = split(item)
            for k in range(max(1, len(item) - 12) if item else 0):
                window = item[k : k + 13]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        who.add(name)
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(words), len(hit), sorted(who), bool(hit) and 20 * len(hit) >= len(words))


def test_blocks_read_back_also_from_a_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 200_001) % 900
    table = Frequencies(np.bincount(ids, minlength=1000))
    data = encode_block(ids, table)
    assert np.array_equal(decode_block(data, table), ids) and np.array_equal(decode_block(data, table, 1, 2), ids[65536:131072])
    assert len(decode_block(encode_block(ids[:0], table), table)) == 0
    with pytest.raises(ValueError):
        decode_block(data[:50] + b"x" + data[51:], table)


def test_words_are_encoded_once_whatever_follows_them():
    tokens = ByteTokens(f"{TOKENIZERS}/byte_bpe_50k.json")
    texts = ["word word, word. word", None, "", " word\n\n word,word  ", "caf\u00e9, 3.5 \u00d7, don't", "a\tb c \u200b d", "<|endoftext|> x"]
    ids, at = tokens.encode(pa.array(texts[:1]))
    assert sorted(tokens) == [" word", ",", ".", "word"]
    ids, at = tokens.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(at)] == [tokens.library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_keep_order_and_ids(spark, documents, texts, scratch):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    # Made up: a text that spells out a special token, which the library takes for the token itself.
    texts = [*texts, "a <|endoftext|> b<|endoftext|>"]
    special = spark.createDataFrame([(len(texts) - 1, texts[-1], "en", None)], documents.schema)
    write_token_files(documents.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(special), path, scratch + "/ids")
    library, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in read_token_files(spark, scratch + "/ids").collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, zlib.crc32(got[i].ids)) == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts, symbol-ridden texts and texts with an insult, made up for the tests, with labels."""
    rows = []
    for i in range(600):
        text = prose(chance.randint(25, 80))
        if i % 5 == 0:
            text = " ".join(f"{w}##%" for w in text.split())
        if i % 7 == 0:
            text = f"{text} you blockhead {prose(5)}"
        rows.append((i, text, "en", int(i % 5 > 0), int(i % 7 == 0)))
    rows += [(1000, None, None, 1, 0), (1001, "", "xx", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").repartition(4)


def test_rule_counts(spark):
    eight = "a b c d e f g h"
    rows = [(1, f"x y\n\nx y\n z#\nx y"), (2, f"{eight} {eight}"), (3, None), (4, "é  ß|")]
    got = {r.doc_id: r for r in filter_quality(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")).collect()}
    counts = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
    assert [counts(got[i]) for i in (1, 2, 3, 4)] == [(7, 8, 1, 2, 0, True), (16, 16, 0, 0, 16, True), (0, 0, 0, 0, 0, True), (2, 3, 1, 0, 0, True)]


def test_first_lines_count_in_every_text_of_a_block():
    texts = ["x y\nx y", "x y\nz\nx y", "", None, "\nx\n\nx\n", "x\n x\nx\n", "\n", "x"]
    assert base_rules(Block(pa.array(texts)))["n_dup_lines"].tolist() == [1, 1, 0, 0, 1, 1, 0, 0]


def test_toxicity_on_held_out_texts(labelled):
    model = train_toxicity(labelled.drop("toxic"), labelled.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    rows = {r.doc_id: r.score for r in score_toxicity(labelled, *model).collect()}
    assert len(rows) == 602 and all(0 <= s <= 1 for s in rows.values())
    assert np.mean([(rows[i] >= 0.7) == (i % 7 == 0) for i in range(1, 600, 2)]) > 0.97


def test_main_text_of_unseen_pages(spark):
    field, right, seen = train_field(labelled_pages(300)), 0, labelled_pages(60, seed=77)
    for page in seen:
        whole = "".join(markup for markup, _ in page)
        own = re.sub(r"\s+", " ", " ".join(re.sub(r"<[^>]*>", " ", markup) for markup, main in page if main)).strip()
        right += re.sub(r"\s+", " ", extract_texts([whole], field)[0]) == own
    assert right >= 54
    html = "<nav><a href='/'>Home</a></nav><article><h1>Fish &amp; chips</h1><p>They  are\neaten <b>hot</b>, by the sea, in many towns.</p></article><footer>&copy; me</footer>"
    rows = extract_main_text(spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {1: "Fish & chips\nThey are eaten hot, by the sea, in many towns.", 2: "", 3: ""}


@pytest.mark.parametrize("page", [
    "<html><head><title>Fish</title><meta name=a>{}<body>{}", "<html><head><title>Fish</title>{}{}",
    "<div title=it's>{}</div>{}", "<div class=\"a\"\">{}</div>{}", "<div data-x='>' title = \"a > b\">{}</div>{}",
])
def test_odd_markup_neither_hides_the_article_nor_stays_in_it(page):
    """Pages made up for the test: a head without end, and quotes in odd places."""
    article = "<article><h1 title=it's>Fish</h1><p>They are eaten hot, by the sea, in many towns.</p></article>"
    assert [x.text for x in leaf_blocks(page.format("", article))] == ["Fish", "They are eaten hot, by the sea, in many towns."]


def test_best_labels_equal_a_search_over_all_sequences():
    rng = np.random.default_rng(2)
    weights, move = rng.normal(size=4096), rng.normal(size=(2, 2))
    pages = [[rng.integers(0, 4096, 3).tolist() for _ in range(n)] for n in (1, 2, 5, 7)]
    for page, found in zip(pages, best_labels(pages, (weights, move)), strict=True):
        score = lambda labels, page=page: sum(weights[b].sum() for b, y in zip(page, labels) if y) + sum(move[a, b] for a, b in pairwise(labels))
        assert tuple(found.astype(int)) == max(product((0, 1), repeat=len(page)), key=score)


def test_pipeline_stages_take_odd_rows(documents):
    """Null texts, repeated rows, ids without text and columns with names that the stages use themselves."""
    from corpus_pipeline import near_duplicates, repeated_passages

    passage = prose(80)
    rows = [(0, None, 0), (1, "", 0), (2, f"{prose(50)}\n{passage}", 9), (3, f"{prose(50)}\n{passage}", 9), (4, passage, 9), (5, prose(50), 9), (5, prose(50), 9)]
    docs = documents.sparkSession.createDataFrame(rows, "doc_id long, text string, n_chars int").selectExpr("*", "doc_id as rest", "'x' as cut", "1 as label")
    for stage in (near_duplicates, repeated_passages):
        kept = stage(docs.sparkSession, docs, "")
        assert kept.columns == docs.columns and {2, 3, 5} <= {r.doc_id for r in kept.collect()} and stage(docs.sparkSession, docs.limit(0), "").count() == 0
    cut = {r.doc_id: r for r in kept.collect()}
    assert passage in cut[2].text and passage not in cut[3].text and cut[3].n_chars == len(cut[3].text) and 4 not in cut


def test_blocks_hold_a_megabyte_of_text():
    texts = pa.RecordBatch.from_arrays([pa.array(["a" * 300_000] * 7 + ["b" * 2_000_000])], names=["text"])
    assert [b.num_rows for b in blocks([texts])] == [3, 3, 1, 1]


def test_steps_of_passage_removal_leave_no_shuffle_files(spark):
    files = lambda: {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    passage = prose(60)
    documents = spark.createDataFrame([(i, f"{prose(30)} {passage} {prose(30)}") for i in range(6)], "doc_id long, text string").checkpoint()
    before = files()
    found = remove_repeated_passages(documents)
    until = time.monotonic() + 20  # files are deleted in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before
    assert [r.n_removed >= 60 for r in found.orderBy("doc_id").collect()] == [False] + [True] * 5
