"""Sampled SentencePiece segmentations, reproducible by row, and lossless decoding.

All ways to cut a text into pieces form a lattice.  Filtering forward sums the
weight of every path to each position; sampling backward from the end then draws
whole segmentations in proportion to their weight.  No piece holds a space or
line break after other characters, so a text's lattice is a chain of word lattices,
and each distinct word is filtered once a batch.  Random numbers depend on the row's key and the
position in the text only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from payrisk.llm.corpus import text_slices, utf8_buffers
from payrisk.llm.shingles import mix
from payrisk.llm.tokens import tokenizer_file
from payrisk.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for that character where the text has it itself; no valid text has a lone surrogate.
LITERAL = "\ud800"
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Words up to this length are filtered together, in arrays.
LONG = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Pieces of a model with log weights, and the bytes that each id stands for."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.bytes = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(size):
            if model.is_byte(i):
                self.byte_ids[int(names[i][3:-1], 16)] = i
                self.bytes[i] = bytes([int(names[i][3:-1], 16)])
        for i in usual:
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
        # A merge model ranks its pieces; their frequencies fall about as 1 / rank.
        rank = np.array([max(0.0, -model.get_score(i)) for i in usual])
        weight = -np.log(rank + 3)
        weight -= np.log(np.exp(weight).sum())
        self.longest = max(len(names[i]) for i in usual)
        self.ids = {names[i]: (i, w) for i, w in zip(usual, weight)}
        self.byte_weight = float(weight.min()) - 1
        keys = np.array([self._key(names[i]) for i in usual], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids, self.key_weights = keys[order], np.array(usual, np.int32)[order], weight[order]

    @staticmethod
    def _key(name: str) -> np.uint64:
        key = 0
        for c in name:
            key = (key * int(_BASE) + ord(c) + 1) % 2**64
        return np.uint64(key)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and log weight of the pieces with these keys; -inf where there is none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.key_ids[at], 0), np.where(known, self.key_weights[at], -np.inf)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _filter_words(pieces: Pieces, letters: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward filtering of words of one length (rows of code points).

    For each word, end position and piece length: the piece's id (-1 minus the code
    point, where a character is spelt in bytes) and the cumulative chance of
    pieces up to that length.
    """
    count, length = letters.shape
    reach = min(length, pieces.longest)
    ids = np.zeros((count, length + 1, reach), np.int32)
    weights = np.full((count, length + 1, reach), -np.inf)
    for start in range(length):
        key = np.zeros(count, np.uint64)
        for size in range(1, min(reach, length - start) + 1):
            key = key * _BASE + letters[:, start + size - 1].astype(np.uint64) + np.uint64(1)
            found, weight = pieces.find(key)
            if size == 1:
                found = np.where(np.isinf(weight), -1 - letters[:, start].astype(np.int32), found)
                weight = np.where(np.isinf(weight), pieces.byte_weight, weight)
            ids[:, start + size, size - 1], weights[:, start + size, size - 1] = found, weight * sharpness
    total = np.full((count, length + 1), -np.inf)
    total[:, 0] = 0
    for end in range(1, length + 1):
        sizes = min(end, reach)
        paths = weights[:, end, :sizes] + total[:, end - sizes:end][:, ::-1]
        most = paths.max(1, keepdims=True)
        chance = np.exp(paths - most)
        mass = chance.sum(1, keepdims=True)
        total[:, end] = (most + np.log(mass))[:, 0]
        weights[:, end, :sizes] = np.cumsum(chance / mass, 1)
        weights[:, end, sizes - 1:] = 1.0
    return ids, weights


def _uniform(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for each seed and place."""
    return (mix(seeds ^ mix(places.astype(np.uint64) + np.uint64(1))) >> np.uint64(11)) * 2.0**-53


def _sample_long(pieces: Pieces, word: str, seed: np.uint64, place: int, sharpness: float) -> list[tuple[int, int]]:
    """The same for one long word: (start, id) of its pieces."""
    total, arcs = np.zeros(len(word) + 1), [None]
    for end in range(1, len(word) + 1):
        own = []
        for start in range(max(0, end - pieces.longest), end):
            if known := pieces.ids.get(word[start:end]):
                own.append((start, known[0], known[1]))
            elif start == end - 1:
                own.append((start, -1 - ord(word[start]), pieces.byte_weight))
        paths = np.array([total[s] + w * sharpness for s, _, w in own])
        chance = np.exp(paths - paths.max())
        total[end] = paths.max() + np.log(chance.sum())
        arcs.append((own, np.cumsum(chance / chance.sum())))
    found, end = [], len(word)
    draws = _uniform(np.full(len(word) + 1, seed), place + np.arange(len(word) + 1))
    while end:
        own, chance = arcs[end]
        start, piece, _ = own[min(int(np.searchsorted(chance, draws[end], side="right")), len(own) - 1)]
        found.append((start, piece))
        end = start
    return found


def sample_pieces(pieces: Pieces, texts: list[str], seeds: np.ndarray, sharpness: float) -> list[np.ndarray]:
    """Ids of one sampled segmentation of each text."""
    marked = [(SPACE + t.replace(SPACE, LITERAL).replace(" ", SPACE)) if t else "" for t in texts]
    words = [WORD.findall(t) for t in marked]
    sizes = np.array([len(w) for w in words])
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(x, len(numbers)) for w in words for x in w), np.int64, int(sizes.sum()))
    distinct = np.array([*numbers, None], object)[:-1]
    if not len(codes):
        return [np.zeros(0, np.int32) for _ in texts]
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    first = np.concatenate([[0], np.cumsum([len(t) for t in marked])])  # of each text, in characters
    begins = np.concatenate([[0], np.cumsum(lengths[codes])[:-1]])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    places, ids = [], []
    by_length = np.argsort(lengths, kind="stable")
    rows_by_word = np.argsort(codes, kind="stable")
    word_starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(distinct)))])
    for length in np.unique(lengths):
        same = by_length[slice(*np.searchsorted(lengths[by_length], [length, length + 1]))]
        for part in np.array_split(same, len(same) * length // 200_000 + 1):
            rows = np.concatenate([rows_by_word[word_starts[w]:word_starts[w + 1]] for w in part])
            if length > LONG:
                for row in rows:
                    seed, place = seeds[text_of[row]], begins[row] - first[text_of[row]]
                    found = _sample_long(pieces, distinct[codes[row]], seed, place, sharpness)
                    places.append(begins[row] + np.array([s for s, _ in found]))
                    ids.append(np.array([i for _, i in found], np.int32))
                continue
            letters = np.array(distinct[part], f"U{length}").view(np.uint32).reshape(-1, length)
            names, chances = _filter_words(pieces, letters, sharpness)
            word = np.repeat(np.arange(len(part)), np.diff(word_starts)[part])
            end = np.full(len(rows), length)
            while len(rows):
                draw = _uniform(seeds[text_of[rows]], begins[rows] - first[text_of[rows]] + end)
                size = np.minimum((chances[word, end] <= draw[:, None]).sum(1), chances.shape[2] - 1)
                ids.append(names[word, end, size])
                end = end - size - 1
                places.append(begins[rows] + end)
                on = end > 0
                rows, word, end = rows[on], word[on], end[on]
    places, ids = np.concatenate(places), np.concatenate(ids)
    order = np.argsort(places)
    places, ids = places[order], ids[order]
    if (spelt := np.flatnonzero(ids < 0)).size:
        letters, kind = np.unique(-1 - ids[spelt], return_inverse=True)
        spelling = [pieces.byte_ids[list((SPACE if c == ord(LITERAL) else chr(c)).encode())] for c in letters]
        width = np.ones(len(ids), np.int64)
        width[spelt] = np.array([len(s) for s in spelling])[kind]
        at = np.concatenate([[0], np.cumsum(width)])
        places, ids = np.repeat(places, width), np.repeat(ids, width)
        for k, s in enumerate(spelling):
            for j, byte in enumerate(s):
                ids[at[spelt[kind == k]] + j] = byte
    return np.split(ids, np.searchsorted(places, first[1:-1]))


def segment(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "pieces",
            model_file: str | None = None, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with a sampled segmentation of each whole text: an array of piece ids in column ``into``.

    Rows with equal key and text get equal pieces, wherever they are; a null
    key is a key too.  A null text has null pieces, an empty one none.  The larger
    ``sharpness``, the likelier the best segmentation.
    """
    ship_package(docs.sparkSession)
    path = model_file or tokenizer_file(MODEL_FILE)

    @F.arrow_udf("array<int>")
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = load_pieces(path)
        for texts, seeds in batches:
            keys, parts = seeds.to_numpy(zero_copy_only=False).view(np.uint64), []
            for first, last in text_slices(utf8_buffers(texts)[1], 1 << 20):
                part = texts[first:last].to_pylist()
                parts += [None if t is None else i for t, i in
                          zip(part, sample_pieces(pieces, part, mix(keys[first:last]), sharpness))]
            sizes = np.array([0 if p is None else len(p) for p in parts])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32(),
                            mask=np.array([p is None for p in parts] + [False]))
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate([p for p in parts if p is not None] or [[]]), pa.int32()))

    return docs.withColumn(into, sample(F.col(text), F.xxhash64(key)))


def decode(pieces_column: Column, model_file: str | None = None) -> Column:
    """The text that piece ids stand for; exactly that which ``segment`` was given."""
    path = model_file or tokenizer_file(MODEL_FILE)

    @F.arrow_udf("string")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array(load_pieces(path).bytes, object)
        for batch in batches:
            yield pa.array([b"".join(table[ids.values.to_numpy()].tolist())[1:].decode() if ids.is_valid else None
                            for ids in batch], pa.string())

    return join(pieces_column)
