"""Token ids as compressed binary blocks that can be decoded in parallel.

Ids are entropy-coded with a static range asymmetric numeral system.  All blocks
share one frequency table, counted over the whole corpus.  A block holds whole
documents, codes its ids on interleaved lanes that numpy steps together, keeps
the lane states at regular checkpoints so that a reader can start inside it, and
ends with a checksum.

Layout of a block (little-endian): magic ``RANS``, then unsigned 32-bit lanes,
ids, steps between checkpoints, checkpoints, words and alphabet size; per
checkpoint the position in the words (64-bit); the lane states per checkpoint
(64-bit each); the words (32-bit); the CRC-32 of everything before it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.llm.pieces import share_file
from quantfold.llm.text import Block, blocks, record
from quantfold.session import job_dir

LANES = 1024
CHECKPOINT_STEPS = 64
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
HEADER = struct.Struct("<4s6I")
BLOCK_IDS = 1 << 18
ENCODED_BYTES = 6_000_000

#: White space other than spaces and newlines, and characters that some tables count as such.
OTHER_SPACE = "[\\t\\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]"
REMEMBERED = 800_000
#: New stretches that the tokenizer gets as one text.
JOINED = 1000


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Stretches of the texts that encode alone as they do in the text, and the number of stretches before each text and at the end.

    Byte-level pre-tokenization always breaks before a space or newline that
    follows another character, and before a comma or full stop that follows a
    letter.  Texts with any other white space are one stretch.
    """
    block = Block(texts)
    raw, at = block.bytes, block.offsets
    space, accent = (raw == 32) | (raw == 10), np.zeros(len(raw), bool)
    accent[1:] = (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122) | accent
    starts = np.zeros(len(raw) + 1, bool)
    starts[1:-1] = (space[1:] & ~space[:-1]) | (((raw[1:] == 44) | (raw[1:] == 46)) & letter[:-1])
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, OTHER_SPACE), False).to_numpy(zero_copy_only=False)):
        starts[at[i] : at[i + 1]] = False
    starts[at] = True
    first = np.flatnonzero(starts[:-1])
    bounds = np.append(first, len(raw))
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(raw)), np.searchsorted(first, at)


class ByteTokens(dict):
    """Maps a stretch of text to its ids (little-endian 32-bit); a tokenizer finds those not seen before."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.size = self.library.get_vocab_size()
        # A byte-level vocabulary writes every byte as one character.
        vocabulary = self.library.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text and at the end."""
        found, at = stretches(texts)
        found = found.dictionary_encode()
        different, place = found.dictionary.to_pylist(), found.indices.to_numpy()
        if len(self) >= REMEMBERED:
            self.clear()
        self._learn([s for s in different if s not in self])
        coded = [self[s] for s in different]
        ids, size = np.frombuffer(b"".join(coded), "<u4"), np.array([len(c) // 4 for c in coded], np.int64)
        start, size = (np.cumsum(size) - size)[place], size[place]
        ends = np.concatenate(([0], np.cumsum(size)))
        return ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])], ends[at]

    def _learn(self, new: list[str]) -> None:
        # Stretches that begin with white space and end without it also encode end to end as they do alone.
        joined = [s for s in new if s[0] in " \n" and s[-1] != " " and s[-1].isprintable()]
        for i in range(0, len(joined), JOINED):
            self._learn_joined(joined[i : i + JOINED])
        new = [s for s in new if s not in self]
        for stretch, found in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[stretch] = np.array(found.ids, "<u4").tobytes()

    def _learn_joined(self, new: list[str]) -> None:
        """Encode stretches as one text and tell their ids apart by the bytes these stand for; learn none if that fails."""
        ids = np.array(self.library.encode_batch_fast(["".join(new)], add_special_tokens=False)[0].ids, "<u4")
        ends, sizes = np.cumsum([len(s.encode()) for s in new]), np.cumsum(self.sizes[ids])
        last = np.searchsorted(sizes, ends)
        if last[-1] < len(ids) and np.array_equal(sizes[last], ends):
            raw, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
            self.update(zip(new, [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))


@lru_cache(1)
def load(path: str) -> ByteTokens:
    """The tokenizer at ``path`` with the stretches seen so far; a Python worker keeps it from task to task."""
    return ByteTokens(path)


class Frequencies:
    """Shares of the ids in ``1 << SCALE_BITS`` slots; every id of the alphabet keeps at least one slot."""

    def __init__(self, counts: np.ndarray):
        total, slots = 1 << SCALE_BITS, len(counts)
        if slots > total // 2:
            raise ValueError(f"an alphabet of {slots} ids needs a wider scale")
        share = np.floor((total - slots) * (counts / max(1, counts.sum()))).astype(np.int64) + 1
        share[np.argmax(share)] += total - share.sum()
        self.share = share.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(share)[:-1])).astype(np.uint64)
        self.at_slot = np.repeat(np.arange(slots, dtype=np.uint32), share)


def encode_block(ids: np.ndarray, table: Frequencies) -> bytes:
    """Code ``ids`` on interleaved lanes, last step first, so that a reader goes forward."""
    steps = -(-len(ids) // LANES)
    filled = np.zeros(steps * LANES, np.int64)
    filled[: len(ids)] = ids
    state = np.full(LANES, LOWEST, np.uint64)
    words, states, positions, written = [], [], [], 0
    shift, mask = np.uint64(SCALE_BITS), np.uint64(0xFFFFFFFF)
    for step in range(steps - 1, -1, -1):
        symbol = filled[step * LANES : (step + 1) * LANES]
        share = table.share[symbol]
        full = (state >> np.uint64(63 - SCALE_BITS)) >= share
        if full.any():
            words.append((state[full] & mask).astype("<u4"))
            written += len(words[-1])
            state[full] >>= np.uint64(32)
        quotient = state // share
        state = (quotient << shift) + (state - quotient * share) + table.start[symbol]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.astype("<u8"))
            positions.append(written)
    stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    head = HEADER.pack(b"RANS", LANES, len(ids), CHECKPOINT_STEPS, len(states), len(stream), len(table.share))
    at = (written - np.array(positions[::-1], "<u8")).astype("<u8")
    body = head + at.tobytes() + b"".join(s.tobytes() for s in states[::-1]) + stream.tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(data: bytes, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block from checkpoint ``first`` up to, not including, checkpoint ``last``.

    Raises ValueError when the block is damaged or was coded with another alphabet.
    """
    if len(data) < HEADER.size + 4 or struct.unpack("<I", data[-4:])[0] != zlib.crc32(data[:-4]):
        raise ValueError("damaged block: its checksum differs")
    magic, lanes, count, every, checkpoints, size, alphabet = HEADER.unpack_from(data)
    if magic != b"RANS" or alphabet != len(table.share):
        raise ValueError("not a block of this alphabet")
    last = checkpoints if last is None else min(last, checkpoints)
    if first >= last:
        return np.empty(0, "<u4")
    at = np.frombuffer(data, "<u8", checkpoints, HEADER.size)
    states = np.frombuffer(data, "<u8", checkpoints * lanes, HEADER.size + 8 * checkpoints)
    words = np.frombuffer(data, "<u4", size, HEADER.size + 8 * checkpoints * (1 + lanes)).astype(np.uint64)
    state, position = states[first * lanes : (first + 1) * lanes].astype(np.uint64), int(at[first])
    begin, end = first * every, min(last * every, -(-count // lanes))
    out = np.empty((end - begin, lanes), "<u4")
    shift, low = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for step in range(end - begin):
        slot = state & low
        symbol = table.at_slot[slot]
        out[step] = symbol
        state = table.share[symbol] * (state >> shift) + slot - table.start[symbol]
        short = state < LOWEST
        if n := np.count_nonzero(short):
            state[short] = (state[short] << np.uint64(32)) | words[position : position + n]
            position += n
    return out.reshape(-1)[: count - begin * lanes]


def encode_texts(documents: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, np.ndarray]:
    """Each row's doc_id and ids with ``end_id`` (as bytes, 16 bits an id where the alphabet allows), and how often each id occurs."""
    name = share_file(documents.sparkSession, tokenizer)
    alphabet = max(load(tokenizer).size, end_id + 1)
    width = id_type(alphabet)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(SparkFiles.get(name))
        # Larger blocks repeat more words.
        for block in blocks(batches, limit=ENCODED_BYTES):
            ids, at = tokens.encode(block.column("text"))
            ids = np.insert(ids, at[1:], end_id).astype(width)
            at = ((at + np.arange(len(at))) * ids.itemsize).astype(np.int32)
            yield record(doc_id=block.column("doc_id"), ids=pa.BinaryArray.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(at), pa.py_buffer(ids)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(alphabet, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), width), minlength=alphabet)
        used = np.flatnonzero(counts)
        yield record(id=used, n=counts[used])

    # Encoding is the costly part, so its result is stored for the two passes that need it.
    encoded = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary").checkpoint()
    counts = np.zeros(alphabet, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return encoded, counts


def id_type(alphabet: int) -> str:
    return "<u2" if alphabet <= 1 << 16 else "<u4"


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> Frequencies:
    """Write the ids of every whole text, each followed by ``end_id``, to ``folder`` in ascending ``doc_id`` order.

    Parts follow each other in that order, and so do the blocks of a part.
    Rows without a doc_id come first; rows that repeat one stand next to each
    other.  A null text counts as empty and gives the end id alone.  Returns the
    frequency table, which is also kept in ``folder``.
    """
    spark = documents.sparkSession
    encoded, counts = encode_texts(documents, tokenizer, end_id)
    spark.createDataFrame([(counts.astype("<i8").tobytes(),)], "counts binary").coalesce(1).write.parquet(f"{folder}/table")
    shared = spark.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, width = Frequencies(shared.value), id_type(len(shared.value))
        part, number, docs, sizes, pending, held = None, 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pending), width)
            return record(
                part=pa.array([part], pa.int32()), block=pa.array([number], pa.int32()), n_ids=pa.array([len(ids)], pa.int64()),
                doc_ids=pa.array([docs], pa.list_(pa.int64())), sizes=pa.array([sizes], pa.list_(pa.int64())), data=pa.array([encode_block(ids, table)], pa.binary()),
            )

        for rows in batches:
            if not rows.num_rows:
                continue
            part = rows.column("part")[0].as_py() if part is None else part
            for doc, ids in zip(rows.column("doc_id").to_pylist(), rows.column("ids").to_pylist(), strict=True):
                docs.append(doc)
                sizes.append(len(ids) // np.dtype(width).itemsize)
                pending.append(ids)
                held += sizes[-1]
                if held >= BLOCK_IDS:
                    yield flush()
                    number, docs, sizes, pending, held = number + 1, [], [], [], 0
        if docs:
            yield flush()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(run, "part int, block int, n_ids long, doc_ids array<long>, sizes array<long>, data binary").write.parquet(f"{folder}/blocks")
    return Frequencies(counts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every block of ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers, end id included).
    """
    counts = spark.sparkContext.broadcast(np.frombuffer(spark.read.parquet(f"{folder}/table").first().counts, "<i8"))
    stored = spark.read.parquet(f"{folder}/blocks")
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip([p.part for p in parts], np.cumsum([0, *[p.n for p in parts]]).tolist(), strict=False))
    starts = spark.createDataFrame(list(before.items()), "part int, before long")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    places = stored.select("part", "block", "n_ids").withColumn("within", F.coalesce(within, F.lit(0))).join(F.broadcast(starts), "part")
    placed = stored.join(places.select("part", "block", (F.col("before") + F.col("within")).alias("start")), ["part", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies(counts.value)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode_block(batch.column("data")[row].as_py(), table)
                sizes = batch.column("sizes")[row].values.to_numpy()
                ends = np.cumsum(sizes)
                raw = ids.tobytes()
                yield record(
                    doc_id=batch.column("doc_ids")[row].values,
                    start=batch.column("start")[row].as_py() + ends - sizes,
                    ids=pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                )

    return placed.select("start", "doc_ids", "sizes", "data").mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, length and CRC-32."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = job_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, target)
    read = read_token_files(spark, target)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
