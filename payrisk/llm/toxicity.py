"""Toxicity by compression distance.

Two zstandard dictionaries of equal length are made from labelled text: one of
ordinary text, and one that also holds the passages that recur in toxic
documents and are practically absent from ordinary ones.  A window of text that the
toxic dictionary compresses better than the ordinary one contains such
passages.  The largest gain over all windows of a text, set against a threshold
calibrated on labelled texts kept out of the dictionaries, gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.corpus import labelled_sample
from payrisk.session import ship_package

#: Bytes compressed at a time, and the bytes a window shares with the next one.
WINDOW, OVERLAP = 256, 16
#: Shortest passage, in bytes, that tells toxic from ordinary text and that the compressor matches.
PASSAGE = 6
ORDINARY_DICTIONARY_BYTES = 16_384
#: Chance that texts dealt at random put all of a passage's occurrences into toxic ones, up to which it counts.
CHANCE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents of equal length and the gain in bytes from which a text is toxic."""

    ordinary: bytes
    toxic: bytes
    threshold: float


def _encode(text: str | None) -> bytes:
    return f" {(text or '').lower()} ".encode("utf-8", "replace")


def _passages(text: bytes) -> np.ndarray:
    """Every run of PASSAGE bytes as one integer, in order of position."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = max(0, len(data) - PASSAGE + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(PASSAGE):
        runs = (runs << np.uint64(8)) | data[i:i + count]
    return runs


def _near_copy_key(text: bytes) -> int:
    """Smallest hash of five-word runs: near copies mostly share it."""
    words = text.split()
    return min(crc32(b" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4)))


def _toxic_content(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Passages that recur in toxic texts and are practically absent from ordinary ones.

    Near copies count as one text, or whatever a copied text says would recur.
    How many texts a passage must recur in depends on the number of ordinary
    texts that could have had it, not on a share of the toxic ones, so rare wording counts too.
    """
    toxic = list({_near_copy_key(t): t for t in toxic}.values())
    if not toxic:
        return b""
    runs, texts_with = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for i in range(0, len(toxic), 256):
        part, counts = np.unique(np.concatenate([np.unique(_passages(t)) for t in toxic[i:i + 256]]), return_counts=True)
        runs, at = np.unique(np.concatenate([runs, part]), return_inverse=True)
        texts_with = np.bincount(at, np.concatenate([texts_with, counts]))
    recurring = texts_with >= max(3, np.log(CHANCE) / np.log(len(toxic) / (len(toxic) + max(1, len(ordinary)))))
    runs, texts_with = runs[recurring], texts_with[recurring]
    if not len(runs):
        return b""
    ordinary_with = np.zeros(len(runs), np.int64)
    for text in ordinary:
        found = _passages(text)
        at = np.minimum(np.searchsorted(runs, found), len(runs) - 1)
        ordinary_with[np.unique(at[runs[at] == found])] += 1
    marks = runs[texts_with / len(toxic) > 50 * ordinary_with / max(1, len(ordinary))]
    stretches: dict[bytes, int] = {}
    for text in toxic:
        hits = np.flatnonzero(np.isin(_passages(text), marks))
        if len(hits):
            for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
                key = text[run[0]:run[-1] + PASSAGE]
                stretches[key] = stretches.get(key, 0) + 1
    content, held = [], set()
    for stretch, _ in sorted(stretches.items(), key=lambda x: (-x[1], x[0])):
        new = set(_passages(stretch).tolist())
        if new - held:
            content.append(stretch)
            held |= new
    return b"\0".join(reversed(content)) + b"\0" if content else b""


def _ordinary_content(ordinary: list[bytes]) -> bytes:
    samples = [t[i:i + 400] for t in ordinary for i in (crc32(t) % max(1, len(t) - 400),)]
    try:
        return zstandard.train_dictionary(ORDINARY_DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(samples)[-ORDINARY_DICTIONARY_BYTES:]


class _Gains:
    """Compresses windows with both dictionaries of a model."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [self._compressor(content) for content in (ordinary, toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        reach = max(17, (len(content) + WINDOW + OVERLAP).bit_length())  # the whole dictionary stays in the window
        settings = zstandard.ZstdCompressionParameters(
            window_log=reach, hash_log=16, chain_log=16, search_log=3, min_match=PASSAGE,
            target_length=16, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
            write_checksum=False, write_dict_id=False)
        if len(content) < 8:
            return zstandard.ZstdCompressor(compression_params=settings)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def peak(self, text: str | None) -> int:
        """Most bytes that the toxic dictionary saves in any window of the text."""
        data = _encode(text)
        ordinary, toxic = (c.compress for c in self.compressors)
        best = 0
        for i in range(0, len(data), WINDOW):
            window = data[i:i + WINDOW + OVERLAP]
            best = max(best, len(ordinary(window)) - len(toxic(window)))
        return best


def fit_toxicity(rows: DataFrame, text: str = "text", label: str = "toxic", per_class: int = 8_000,
                 excerpt: int = 8_000) -> ToxicityModel:
    """Fit on a sample of rows labelled 1 (toxic) or 0, bounded as in ``labelled_sample``.

    Nine texts in ten fill the dictionaries, the others set the threshold: the
    gain that gives the best F1, at least 2 bytes.  Without toxic texts the
    model finds nothing toxic.
    """
    sample = [(_encode(t), int(y)) for t, y in labelled_sample(rows, text, label, per_class, excerpt)]
    held = [(t, y) for t, y in sample if _near_copy_key(t) % 10 == 0]
    used = [(t, y) for t, y in sample if _near_copy_key(t) % 10]
    common = _ordinary_content([t for t, y in used if y != 1])
    marked = _toxic_content([t for t, y in used if y == 1], [t for t, y in used if y != 1])
    # Filler of the same length keeps both dictionaries alike but for the toxic passages.
    ordinary, toxic = bytes(len(marked)) + common, marked + common
    gains = _Gains(ordinary, toxic)
    peaks = np.array([gains.peak(t.decode("utf-8", "replace")) for t, _ in held] or [0])
    truth = np.array([y == 1 for _, y in held] or [False])
    f1 = {g: 2 * np.sum(truth & (peaks >= g)) / max(1, np.sum(truth) + np.sum(peaks >= g)) for g in (2, 3, 4, 5)}
    return ToxicityModel(ordinary, toxic, max(f1, key=lambda g: (f1[g], -g)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text, 0 to 1; toxic from 0.5.  Null and empty texts score 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = _Gains(model.ordinary, model.toxic)
        for batch in batches:
            peaks = np.fromiter((gains.peak(t.as_py()) for t in batch), np.float64, len(batch))
            yield pa.array(peaks / (peaks + model.threshold))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text in column ``into`` (replaced if there is one).

    Every row gets its score, repeated rows and rows without a text included.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(into, toxicity_score(model, F.col(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with their own columns only."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity_score(model, F.col(text)) < 0.5)
