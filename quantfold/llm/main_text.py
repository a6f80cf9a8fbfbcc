"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of a page.

A leaf block is the text between two block-level tags.  Its features are the tags,
classes and ids above it and the shape of its text.  The field is trained on
labelled pages, and the best sequence of labels is found by the Viterbi algorithm
for all pages of a batch at once.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.labelled_pages import labelled_pages
from quantfold.llm.text import per_block, record

#: A quote opens a value only right after the equals sign; anywhere else it is an ordinary character.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A head may lack its end tag; without a body either, it is a block like others.
    r"|<head\b[^>]*>.*?(?:</head\s*>|(?=<body\b))|<title\b[^>]*>.*?</title\s*>"
    rf"|<(script|style|noscript|template|svg|textarea|select)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PART = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br button input".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BUCKETS = 1 << 12


class Leaf:
    __slots__ = ("above", "linked", "start", "text")

    def __init__(self, text: str, above: frozenset[str], linked: int, start: int):
        self.text, self.above, self.linked, self.start = text, above, linked, start


def leaf_blocks(page: str) -> list[Leaf]:
    """The texts between block-level tags, in page order, with the names of what holds them."""
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    leaves, pieces, linked, begun, done, in_link, above = [], [], 0, 0, 0, 0, stack[0][1]

    def close() -> None:
        nonlocal pieces, linked
        if pieces and (text := " ".join("".join(pieces).split())):
            leaves.append(Leaf(text, above, linked, begun))
        pieces, linked = [], 0

    def add(raw: str, at: int) -> None:
        nonlocal linked, begun, above
        if not pieces:
            begun, above = at, stack[-1][1]
        elif not stack[-1][1] <= above:
            above |= stack[-1][1]
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        linked += len(text) * (in_link > 0)

    for found in MARKUP.finditer(page):
        if found.start() > done:
            add(page[done : found.start()], done)
        done = found.end()
        if not (tag := found[3]):
            continue
        tag, closing = tag.lower(), found[2]
        if tag == "a":
            in_link = 0 if closing else 1
        if tag == "br" and pieces:
            pieces.append(" ")
        if tag not in INLINE:
            close()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID and tag not in INLINE or tag == "button":
            if tag in ("p", "li", "td", "tr", "option") and stack[-1][0] == tag or stack[-1][0] == "p" and tag not in INLINE:
                stack.pop()
            names = [tag]
            for values in NAMED.findall(found[4]) if found[4] else ():
                names += PART.findall("".join(values).lower())
            stack.append((tag, stack[-1][1].union(names)))
    if done < len(page):
        rest = page[done:]
        add(rest if not re.match(r"<[a-zA-Z/!]", rest) else "", done)
    close()
    return leaves


@lru_cache(100_000)
def _bucket(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % BUCKETS


def _features(leaf: Leaf, place: int, count: int) -> list[int]:
    words = leaf.text.count(" ") + 1
    shape = [
        f"words {min(words.bit_length(), 7)}", f"links {4 * leaf.linked // (len(leaf.text) + 1)}", f"ends {leaf.text[-1] in '.!?…。'}",
        f"mark {leaf.text[0] in '©|»'}", f"from start {min(place, 3)}", f"from end {min(count - place, 3)}",
    ]
    return [_bucket(n) for n in (*leaf.above, *shape)]


def _emissions(pages: list[list[list[int]]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of the label "article" for each block, padded to (pages, blocks), and which places are filled."""
    sizes = np.array([len(p) for p in pages])
    filled = np.arange(max(1, sizes.max(initial=1)))[None, :] < sizes[:, None]
    blocks = [b for p in pages for b in p]
    index = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    flat = np.fromiter((f for b in blocks for f in b), np.int64, len(index))
    scores = np.zeros(filled.shape)
    scores[filled] = np.bincount(index, weights[flat], len(blocks))
    return scores, filled


def train_field(pages: list[list[tuple[str, bool]]], steps: int = 150, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and the 2 x 2 label transitions by maximum likelihood (forward-backward, Adam).

    A third of the names above a block are hidden in training, so that the text's
    shape and the neighbours count as well.
    """
    chance = np.random.default_rng(seed)
    inputs, targets = [], []
    for page in pages:
        ends = np.cumsum([len(markup) for markup, _ in page])
        leaves = leaf_blocks("".join(markup for markup, _ in page))
        seen = [Leaf(x.text, frozenset(n for n in sorted(x.above) if chance.random() > 0.33), x.linked, x.start) for x in leaves]
        inputs.append([_features(x, i, len(seen)) for i, x in enumerate(seen)])
        targets.append([page[int(np.searchsorted(ends, x.start, "right"))][1] for x in leaves])
    values = np.zeros(BUCKETS + 4)
    _, filled = _emissions(inputs, values)
    truth = np.zeros(filled.shape, int)
    truth[filled] = np.concatenate(targets)
    blocks = [b for p in inputs for b in p]
    index, flat = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), np.concatenate(blocks)
    both = filled[:, 1:]
    seen_moves = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[both], minlength=4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores, _ = _emissions(inputs, values[:BUCKETS])
        node = np.stack((np.zeros_like(scores), scores), -1)
        move = values[BUCKETS:].reshape(2, 2)
        length = filled.shape[1]
        ahead, back = np.zeros_like(node), np.zeros_like(node)
        ahead[:, 0] = node[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.where(filled[:, t, None], node[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1), ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            back[:, t] = np.where(filled[:, t + 1, None], np.logaddexp.reduce(move + (node[:, t + 1] + back[:, t + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=-1)
        chance_of = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None])
        pair = np.exp(ahead[:, :-1, :, None] + move + (node + back)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate((np.bincount(flat, (chance_of - truth)[filled][index], BUCKETS), pair[both].sum(0).ravel() - seen_moves)) / len(pages) + 1e-3 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:BUCKETS], values[BUCKETS:].reshape(2, 2)


def best_labels(pages: list[list[list[int]]], field: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The likeliest labels of each page's blocks (Viterbi)."""
    scores, filled = _emissions(pages, field[0])
    move, length = field[1], filled.shape[1]
    best = np.stack((np.zeros(len(pages)), scores[:, 0]), -1)
    came = np.zeros((length, len(pages), 2), int)
    for t in range(1, length):
        options = best[:, :, None] + move
        came[t] = np.where(filled[:, t, None], options.argmax(1), [0, 1])
        best = np.where(filled[:, t, None], options.max(1) + np.stack((np.zeros(len(pages)), scores[:, t]), -1), best)
    labels = np.zeros(filled.shape, int)
    labels[:, -1] = best.argmax(1)
    for t in range(length - 1, 0, -1):
        labels[:, t - 1] = came[t][np.arange(len(pages)), labels[:, t]]
    return [labels[i, : len(p)] > 0 for i, p in enumerate(pages)]


def extract_texts(pages: list[str], field: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The article text of each page, one block per line."""
    leaves = [leaf_blocks(p) for p in pages]
    labels = best_labels([[_features(x, i, len(p)) for i, x in enumerate(p)] for p in leaves], field) if pages else []
    return ["\n".join(x.text for x, main in zip(p, own, strict=True) if main) for p, own in zip(leaves, labels, strict=True)]


def extract_main_text(pages: DataFrame, labelled: list[list[tuple[str, bool]]] | None = None) -> DataFrame:
    """Returns page_id, url and ``text``, the article of each whole page of ``pages`` (page_id, url, html).

    ``labelled`` are the training pages, by default those of ``labelled_pages``.  A
    null or empty page gives an empty text.  Every input row gives one row.
    """
    field = train_field(labelled or labelled_pages())

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts: list[str] = []
        whole = [p or "" for p in batch.column("html").to_pylist()]
        for i in range(0, len(whole), 64):
            texts += extract_texts(whole[i : i + 64], field)
        return record(page_id=batch.column("page_id"), url=batch.column("url"), text=pa.array(texts, pa.string()))

    kinds = dict(pages.dtypes)
    return per_block(pages.select("page_id", "url", "html"), extract, f"page_id {kinds['page_id']}, url string, text string", text="html")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
