"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from payrisk.llm.corpus import text_slices, utf8_buffers

#: Words a shingle.
WORDS = 5
#: ASCII white space separates words; only A-Z change case.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: The same, and every other ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_draw = np.random.default_rng(5)
_BYTE = _draw.integers(1, 2**63, 256, np.uint64)
_PLACE = _draw.integers(1, 2**62, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (SplitMix64's finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 20), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, in order, and the number of words of each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~separators[data]
    before = np.concatenate([[False], inside[:-1]])
    bounds = offsets[1:-1]
    before[bounds[bounds < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[bounds[bounds > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    # A word's hash is its part of one running polynomial, moved to position 0.
    running = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[LOWER[data]] * _power(_BASE, len(data)))])
    words = (running[ends] - running[starts]) * _power(_INVERSE, len(data))[starts]
    return mix(words + (ends - starts).astype(np.uint64)), np.diff(np.searchsorted(starts, offsets))


def text_shingles(texts: pa.Array, ascii_punctuation: bool = False) -> Iterator[np.ndarray]:
    """For each text, its five-word shingles in order, repeats included.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.  White space separates words, and ASCII
    punctuation too if asked for.
    """
    data, offsets = utf8_buffers(texts)
    for first, last in text_slices(offsets, 1 << 20):
        own = offsets[first:last + 1]
        words, counts = word_hashes(data[own[0]:own[-1]], own - own[0], PUNCTUATION if ascii_punctuation else SPACE)
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            runs += words[i:i + len(runs)] * _PLACE[i]
        runs = mix(runs)
        at = 0
        for n in counts.tolist():
            if n >= WORDS:
                yield runs[at:at + n - WORDS + 1]
            elif n:
                yield mix((words[at:at + n] * _PLACE[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
            else:
                yield runs[:0]
            at += n


def shingle_set(shingles: np.ndarray) -> np.ndarray:
    """Distinct shingles in ascending order."""
    return np.unique(shingles)
