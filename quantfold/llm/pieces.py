"""Subword encoding and decoding with a merge-type SentencePiece vocabulary.

Text is cut where no piece can span (before a space mark that follows another
character).  Within such a segment, adjacent symbol pairs that form a piece wait
in an agenda ordered by score; the best pair merges first and offers its new
neighbours.  Segments repeat a lot, so each is encoded once per task and
remembered.  The sentencepiece library encodes the new segments of every batch as well,
as a check.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.text import blocks, lists, record

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Segments kept by a task, of some 250 bytes each.
REMEMBERED = 300_000


class Pieces(dict):
    """Maps the segments learnt to their piece ids, as 32-bit integers."""

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.library
        self.ids, self.scores = {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            self.ids[piece] = i
            self.scores[piece] = -model.get_score(i)
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = model.unk_id()
        probe = " a  b ﬁ Å\t１\n "
        self.plain = model.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        self.corrected: set[str] = set()
        self.spanning = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)

    def merged(self, segment: str) -> list[str]:
        """Merge adjacent symbols in order of score (then from the left) until no pair forms a piece."""
        scores, symbol = self.scores, list(segment)
        n = len(symbol)
        agenda = [(scores[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(pairwise(symbol)) if a + b in scores]
        if not agenda:
            return symbol
        heapify(agenda)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while agenda:
            _, left, right, piece = heappop(agenda)
            if symbol[left] is None or symbol[right] is None or after[left] != right or symbol[left] + symbol[right] != piece:
                continue
            symbol[left], symbol[right] = piece, None
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
                if (pair := piece + symbol[follower]) in scores:
                    heappush(agenda, (scores[pair], left, follower, pair))
            if (leader := before[left]) >= 0 and (pair := symbol[leader] + piece) in scores:
                heappush(agenda, (scores[pair], leader, left, pair))
        return [s for s in symbol if s is not None]

    def learn(self, segments: set[str]) -> None:
        """Encode segments that are not known yet, and check all of them with the library in one call."""
        if len(self) > REMEMBERED:
            self.clear()
        new = list(segments.difference(self))
        # A segment can't join what stands before it, unless pieces may span segments.
        lead = "" if self.spanning else "x"
        skipped = len(self.library.encode(lead))
        texts = [lead + s.replace(SPACE, " ") if lead else s.removeprefix(SPACE).replace(SPACE, " ") for s in new]
        for segment, expected in zip(new, self.library.encode(texts, num_threads=1), strict=True):
            self[segment] = found = self.fresh(segment)
            if found != (known := array("i", expected[skipped:]).tobytes()):
                self[segment] = known
                self.corrected.add(segment)

    def fresh(self, segment: str) -> bytes:
        out, unknown = [], False
        for piece in self.merged(segment):
            if (i := self.ids.get(piece)) is not None:
                out.append(i)
            elif self.byte[0] != self.unknown:
                out += [self.byte[b] for b in piece.encode()]
            elif not unknown:
                out.append(self.unknown)
            unknown = i is None
        return array("i", out).tobytes()

    def segments(self, text: str) -> list[str]:
        text = (SPACE + text.replace(" ", SPACE) if text else "") if self.plain else self.library.normalize(text)
        return [text] if self.spanning else SEGMENT.findall(text)


@lru_cache(1)
def load(path: str) -> Pieces:
    """The vocabulary at ``path``; a Python worker keeps it from task to task."""
    return Pieces(path)


def share_file(spark: SparkSession, path: str) -> str:
    """Send a model file to every executor; the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_pieces(documents: DataFrame, model: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode and decode every whole text.

    Returns the columns in ``keep``, ``ids`` (array of int), ``decoded`` (the text
    read back from the ids) and ``agrees``, which is false where the library encodes a
    segment otherwise; its ids then stand for that segment.  A null text counts as empty: no
    ids and an empty decoded text.  Every input row gives one row, repeated or not.
    """
    spark = documents.sparkSession
    name = share_file(spark, model)
    rows = documents.select(*keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(SparkFiles.get(name))
        for block in blocks(batches):
            rows = [pieces.segments(t or "") for t in block.column("text").to_pylist()]
            pieces.learn(set().union(*rows))
            ids = [np.frombuffer(b"".join(map(pieces.__getitem__, row)), np.int32) for row in rows]
            agrees = [pieces.corrected.isdisjoint(row) for row in rows] if pieces.corrected else [True] * len(rows)
            decoded = pieces.library.decode([i.tolist() for i in ids], num_threads=1)
            yield record(**{c: block.column(c) for c in keep}, ids=lists(np.concatenate(ids), [len(i) for i in ids]), decoded=decoded, agrees=agrees)
        pieces.clear()  # the worker lives on, and later stages need the memory

    return rows.mapInArrow(run, f"{schema}, ids array<int>, decoded string, agrees boolean")


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: number of piece ids, SHA-256 of the ids joined by commas and of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "agrees",
    )
