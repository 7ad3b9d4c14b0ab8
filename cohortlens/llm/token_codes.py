"""Token ids in directly addressable codes.

An id is cut into eight-bit chunks.  Level 0 holds the lowest chunk of every
id; a continuation bit says whether more follow, and the next level holds only
those.  The number of set bits before a place is the place in the next level,
and a directory with one count per block makes that a constant-time look-up.
So any token can be read without decoding the ones before it.

A token file set is a folder with ``documents`` (Parquet, in ascending
``doc_id`` order from file to file, one row per document with its levels) and
``parts`` (how many tokens come before each file).
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Slab, slabs

CHUNK_BITS = 8
RANK_BLOCK = 512
#: Word pieces whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 600_000

LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of one id sequence; no ids give no levels."""
    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while len(rest):
        more = rest >= (1 << CHUNK_BITS)
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.uint32)
        ranks = np.concatenate(([0], np.cumsum(blocks)[:-1])).astype("<u4")
        levels.append({
            "chunks": (rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> CHUNK_BITS
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a sequence."""
    out = np.zeros(0, dtype=np.uint32)
    for level in reversed(levels or []):
        chunks = np.frombuffer(level["chunks"], dtype=np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(chunks), bitorder="little")
        chunks[more.view(bool)] |= out << np.uint32(CHUNK_BITS)
        out = chunks
    return out


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place``, without decoding any other."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (CHUNK_BITS * depth)
        bits = level["more"]
        if not bits[place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BLOCK
        head = int.from_bytes(bits[block * RANK_BLOCK // 8:place // 8 + 1], "little")
        head &= (1 << (place - block * RANK_BLOCK)) - 1
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + head.bit_count()
    return value


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if
    it is printable in Latin-1, else the next free one from U+0100 on."""
    hidden = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encode texts piece by piece, remembering the ids of pieces.

    For a byte-level tokenizer that starts a new pre-token at a lone space or
    line end between visible characters, and at punctuation after a letter,
    the ids of a text are those of the pieces cut there.  Most pieces are words
    seen before, which need no new encoding.  Texts that hold an added token of
    the tokenizer, such as an end mark, are encoded whole: cuts could split it.
    """

    GRAPH = np.array([0x21 <= b <= 0x7E for b in range(256)])
    LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
    # An apostrophe may open a contraction such as 's.
    MARK = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() and b != 0x27 for b in range(256)])

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.letters = _byte_letters()

    @classmethod
    def cuts(cls, slab: Slab) -> np.ndarray:
        """Start of every piece.  Of non-ASCII characters only those with the
        lead byte C3 (accented Latin letters) count as visible, so nothing is
        cut next to a character that might be white space."""
        data = slab.data
        lead = data == 0xC3
        tail = np.zeros(len(data), dtype=bool)
        tail[1:] = lead[:-1]
        graph = cls.GRAPH[data]
        letter = cls.LETTER[data] | (tail & (data != 0x97) & (data != 0xB7))  # not the signs for times and divided by
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = letter[:-1] & cls.MARK[data[1:]]
        line_end = data[1:-1] == 0x0A
        lone = ((data[1:-1] == 0x20) | line_end) & (graph | tail)[:-2] & (graph | lead)[2:]
        cut[1:-2] |= lone
        cut[2:-1] |= lone & line_end
        cut[slab.bounds] = True
        cut[len(data)] = False
        return np.flatnonzero(cut)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces.  One that is a single word goes straight to the
        tokenizer's merge model."""
        mixed = []
        for piece in pieces:
            if piece[piece[:1] == " ":].isalpha():
                tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
                self.known[piece] = np.array([t.id for t in tokens], dtype=np.uint32).tobytes()
            else:
                mixed.append(piece)
        for piece, coded in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
            self.known[piece] = np.array(coded.ids, dtype=np.uint32).tobytes()

    def with_added(self, slab: Slab) -> set[int]:
        """The texts in ``slab`` that hold an added token."""
        data, found = slab.data.tobytes(), set()
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                text = int(np.searchsorted(slab.bounds, at, side="right")) - 1
                found.add(text)
                at = data.find(token, int(slab.bounds[text + 1]))
        return found

    def encode(self, slab: Slab) -> Iterator[np.ndarray]:
        """The ids of each text in ``slab``."""
        if not len(slab.data):
            yield from (np.zeros(0, dtype=np.uint32) for _ in range(len(slab)))
            return
        start = self.cuts(slab)
        ends = np.append(start, len(slab.data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_utf8(), len(start), [
            None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(slab.data))]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([p for p in distinct if p not in self.known])
        held = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, held), dtype=np.int64, count=len(held)) // 4
        ids = np.frombuffer(b"".join(held), dtype=np.uint32)
        code = pieces.indices.to_numpy()
        length = sizes[code]
        out_end = np.cumsum(length)
        shift = (np.cumsum(sizes) - sizes)[code] - (out_end - length)
        flat = ids[np.arange(out_end[-1]) + np.repeat(shift, length)]
        before = np.concatenate(([0], out_end))[np.searchsorted(start, slab.bounds)]
        whole = self.with_added(slab)
        for i in range(len(slab)):
            if i in whole:
                text = slab.data[slab.bounds[i]:slab.bounds[i + 1]].tobytes().decode()
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            else:
                yield flat[before[i]:before[i + 1]]


def _encoder(tokenizer_file: str, changed: int) -> PieceEncoder:
    """The encoder of a tokenizer file as of its time of change.  The tasks that
    a worker runs in turn share it, with the pieces it knows.

    Each task brings its own copy of this code, so the encoder is kept in a module
    that exists in the worker only, not in a variable here.
    """
    kept = sys.modules.setdefault("_kept_encoder", ModuleType("_kept_encoder"))
    if getattr(kept, "source", None) != (tokenizer_file, changed):
        kept.encoder, kept.source = PieceEncoder(tokenizer_file), (tokenizer_file, changed)
    return kept.encoder


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the texts of ``docs`` (``doc_id``, ``text``), append ``end_id`` to
    each, and write them to ``folder`` in ascending ``doc_id`` order.

    Null texts count as empty and hold the end id alone; rows with equal
    ``doc_id`` are all written, next to each other; an empty table gives empty
    files.  ``tokenizer_file`` must be readable on every executor.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for slab in slabs(batch.column("text"), 4 << 20):
                rows = []
                for ids in encoder.encode(slab):
                    rows.append((before, len(ids) + 1, pack(np.append(ids, np.uint32(end_id)))))
                    before += len(ids) + 1
                offset, count, levels = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(rows), pa.int32()), batch.column("doc_id").slice(slab.first, len(rows)),
                    pa.array(offset, pa.int64()), pa.array(count, pa.int64()),
                    pa.array(levels, pa.list_(pa.struct([
                        (name, pa.binary()) for name in ("chunks", "more", "ranks")])))],
                    ["part", "doc_id", "offset", "n_tokens", "levels"])

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, f"part int, doc_id {key}, offset long, n_tokens long, levels {LEVELS}",
    ).write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/documents")
    sizes = docs.sparkSession.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_token")) \
        .write.mode("errorifexists").parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``levels``."""
    parts = spark.read.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/documents").join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first_token") + F.col("offset")).alias("start"), "n_tokens", "levels")


def checksums(tokens: DataFrame) -> DataFrame:
    """Decode every document of :func:`read_tokens`: ``doc_id``, ``start``,
    ``n_tokens`` as found in the levels, and ``ids_crc32`` over the ids as
    little-endian 32-bit numbers."""
    import zlib

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack(levels) for levels in batch.column("levels").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("start"), pa.array(map(len, ids), pa.int64()),
                pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "levels").mapInArrow(
        decode, f"doc_id {key}, start long, n_tokens long, ids_crc32 long")
