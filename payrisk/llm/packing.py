"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document's bag of tokens is hashed and projected to three dimensions.  Its
cell there gives a Hilbert key, so documents close on the curve are alike.  Rows
are range-partitioned by that key and each partition is cut, in key order, into
sequences without gaps: neighbours on the curve share sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.tokens import RANK_FILE, byte_bpe, encode, tokenizer_file
from payrisk.session import materialize, ship_package

#: Dimensions of the projection and bits of each in the Hilbert key.
DIMENSIONS, BITS = 3, 16
PROJECTION = np.random.default_rng(11).standard_normal((1 << 12, DIMENSIONS)).astype(np.float32)

ENCODED = "doc_id long, curve_key long, ids binary"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points (rows) with ``bits`` bits a coordinate.

    Skilling's transform: undo the curve's rotations from the highest bit
    down, Gray-decode across coordinates, then interleave their bits.
    """
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    for bit in range(bits - 1, 0, -1):
        q, low = 1 << bit, (1 << bit) - 1
        for i in range(dimensions):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _cell(ids: np.ndarray) -> np.ndarray:
    """Grid cell of a document: its unit-length hashed token vector, projected."""
    counts = np.bincount((ids * np.uint32(2654435761)) >> np.uint32(20), minlength=1 << 12)
    length = np.sqrt(np.dot(counts, counts)) or 1.0
    point = counts.astype(np.float32) @ PROJECTION / length
    return np.clip((np.tanh(point / 2) + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1).astype(np.int64)


def sequence_lengths(tokens: int, room: int) -> Iterator[int]:
    """Lengths of the sequences for a run of tokens: full ones, then powers of two.

    Sequences are padded to ``room`` unless their length is a power of two, so no
    sequence needs padding.
    """
    while tokens >= room:
        yield room
        tokens -= room
    while tokens:
        yield (size := 1 << (tokens.bit_length() - 1))
        tokens -= size


def encode_documents(docs: DataFrame, rank_file: str, end_id: int = 1) -> DataFrame:
    """Token ids of each document, ended by ``end_id``, as 16-bit integers, with its curve key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(rank_file)
        for batch in batches:
            texts = batch.column("text")
            for first in range(0, len(batch), 256):
                ids = [np.append(encode(encoding, t.as_py()), np.uint32(end_id)) for t in texts[first:first + 256]]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:first + 256],
                    pa.array(hilbert_keys(np.array([_cell(i) for i in ids]))),
                    pa.array([i.astype("<u2").tobytes() for i in ids], pa.binary())],
                    ["doc_id", "curve_key", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def cut_sequences(encoded: DataFrame, room: int) -> DataFrame:
    """Cut each partition, in its order, into sequences of at most ``room`` tokens; one row a piece.

    The length of a partition's last sequences depends on all its tokens, so
    pieces that end in the last, partly filled sequence are held back until then.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in PIECES.split(", ")]
        sequence = TaskContext.get().partitionId() << 36
        filled, held = 0, []

        def pieces(parts: list, lengths: Iterator[int]) -> Iterator[tuple]:
            """Deal (doc_id, start, ids, doc_tokens) parts out to sequences of the given lengths."""
            nonlocal sequence
            size, offset = next(lengths, 0), 0
            for doc_id, start, ids, total in parts:
                while len(ids):
                    own = ids[:size - offset]
                    yield (doc_id, start, len(own), crc32(own.astype("<u4").tobytes()), total, sequence, offset, size)
                    start, ids, offset = start + len(own), ids[len(own):], offset + len(own)
                    if offset == size:
                        sequence, size, offset = sequence + 1, next(lengths, 0), 0

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(data.as_buffer(), "<u2")
                held.append((doc_id, 0, ids, len(ids)))
                filled += len(ids)
                if filled >= room:
                    over = filled % room
                    last, start, ids, total = held.pop()
                    cut = len(ids) - over
                    rows += pieces([*held, (last, start, ids[:cut], total)], iter([room] * (filled // room)))
                    held = [(last, cut, ids[cut:].copy(), total)] if over else []
                    filled = over
            if rows:
                yield table(rows)
            held = [(d, s, ids.copy(), n) for d, s, ids, n in held]  # let go of the batch
        if held:
            yield table(list(pieces(held, sequence_lengths(filled, room))))

    return encoded.mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, rank_file: str | None = None, room: int = 2048) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``room`` tokens.

    One row a piece: ``doc_id``; ``start``, the document's tokens before it;
    ``length``; ``ids_crc32`` of its ids as little-endian 32-bit integers;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence; and
    ``sequence_tokens``.  Null and empty texts are one end token.  Repeated rows
    are packed as often as they occur, rows without an id too; other columns are ignored.
    Equal documents share a key; the id breaks the tie, so any number of
    copies spreads over partitions.
    """
    ship_package(docs.sparkSession)
    encoded = materialize(encode_documents(docs, rank_file or tokenizer_file(RANK_FILE)), "encoded-documents")
    return cut_sequences(encoded.repartitionByRange("curve_key", "doc_id")
                         .sortWithinPartitions("curve_key", "doc_id", F.xxhash64("ids")), room)
