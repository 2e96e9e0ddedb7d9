"""Language identification with error-correcting output codes.

Each language has a binary codeword.  One classifier a bit weighs the
three-byte grams of a text; the language whose codeword loses least against
the predicted bits, each bit weighed by its reliability, is the answer.
Texts whose two best codewords are almost as good as each other are flagged.
The best language may still be wrong for a text in none of them, so a text whose
grams are much less likely in every language than those of labelled texts of its
length has no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.corpus import labelled_sample, text_slices, utf8_buffers
from payrisk.session import ship_package

UNDETERMINED = "und"
GRAM_BITS = 16
#: Share of each language's gram rates that goes evenly to all grams, those never seen included.
UNSEEN = 0.05
#: Powers of two of a text's length that have a floor, and the labelled texts that one needs.
LENGTHS, LEAST_TEXTS = 12, 20
#: A floor lies below the median of the labelled texts by this many times the distance to their
#: lowest hundredth, and by this share of the distance to a text of unseen grams at least.
SLACK, LEAST_GAP = 2.0, 0.4
#: Lower-case ASCII letters stay, upper-case ones become lower-case, other ASCII separates
#: words; bytes of other letters stay.
FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 or -1 a bit), gram weights by bit, and each bit's reliability.

    ``weights`` has one more column a language: the log rate of each gram in it.
    ``floors`` has, by language and power of two of a text's number of grams, the
    least mean log rate of a text in that language.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    sharpness: float
    floors: np.ndarray


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """One codeword a class.

    Up to six classes get the exhaustive code (every way to split the classes
    once); more get, of many random codes, that with the largest least distance.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 6:
        splits = [(1, *s) for s in product((1, -1), repeat=classes - 1) if -1 in s]
        return np.array(splits, float).T
    draw = np.random.default_rng(seed)
    length = 4 * int(np.ceil(np.log2(classes))) + 8

    def least_distance(code: np.ndarray) -> float:
        distance = (length - code @ code.T) / 2 + np.eye(classes) * length
        return distance.min()

    codes = [draw.choice([-1.0, 1.0], (classes, length)) for _ in range(200)]
    return max((c for c in codes if (abs(c.sum(0)) < classes).all()), key=least_distance, default=codes[0])


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the three-byte grams of each text, and how many each text has."""
    folded = FOLD[data]
    if len(folded) < 3:
        return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
    code = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    hashes = (code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    keep = (folded[1:-1] != 32) | ((folded[:-2] != 32) & (folded[2:] != 32))
    ends = offsets[1:-1]  # no gram crosses from one text to the next
    for back in (1, 2):
        at = ends - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    upto = np.concatenate([[0], np.cumsum(keep)])
    counts = np.diff(upto[np.minimum(offsets, len(keep))])
    return hashes[keep], counts


def _margins(weights: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean weight of the grams of each text, by column, and their number; zero for a text without grams."""
    data, offsets = utf8_buffers(texts)
    margins, sizes = np.zeros((len(texts), weights.shape[1]), np.float32), np.zeros(len(texts), np.int64)
    for first, last in text_slices(offsets, 1 << 20):
        own = offsets[first:last + 1]
        grams, counts = _grams(data[own[0]:own[-1]], own - own[0])
        sizes[first:last] = counts
        full = np.flatnonzero(counts)
        if len(full):
            starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
            margins[first + full] = np.add.reduceat(weights[grams], starts, axis=0) / counts[full, None]
    return margins, sizes


def _floors(log_rates: np.ndarray, texts: list[str], least: int = LEAST_TEXTS) -> np.ndarray:
    """Least mean log rate of a language's texts, by power of two of their number of grams.

    Measured on the first grams of the texts given, by quantiles, so that stray ones don't move it.
    Lengths that fewer than ``least`` texts reach take the floor of the next shorter one, if there is one.
    """
    grams, counts = _grams(*utf8_buffers(pa.array(texts, pa.string())))
    upto = np.concatenate([[0], np.cumsum(log_rates[grams], dtype=np.float64)])
    starts = np.cumsum(counts) - counts
    floors = np.full(LENGTHS, -np.inf)
    for power in range(LENGTHS):
        own = starts[counts >= 1 << power]
        if len(own) < least:
            floors[power:] = floors[power - 1] if power else -np.inf
            break
        low, median = np.quantile((upto[own + (1 << power)] - upto[own]) / (1 << power), [0.01, 0.5])
        floors[power] = median - max(SLACK * (median - low), LEAST_GAP * (median - log_rates.min()))
    return floors


def _familiar(model: LanguageModel, log_rates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the grams of each text are as likely as those of texts in some language; a text without grams passes."""
    power = np.clip(np.log2(np.maximum(sizes, 1)).astype(int), 0, LENGTHS - 1)
    return (sizes == 0) | (log_rates >= model.floors[:, power].T).any(1)


def _decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Share of each language: lower weighted logistic loss against its codeword, larger share."""
    agreement = margins[:, None, :] * model.codes[None] * model.sharpness
    loss = (np.logaddexp(0, -agreement) * model.reliability).sum(-1)
    odds = np.exp(loss.min(1, keepdims=True) - loss)
    return odds / odds.sum(1, keepdims=True)


def fit_language(rows: DataFrame, text: str = "text", label: str = "lang", per_class: int = 3_000,
                 excerpt: int = 4_000) -> LanguageModel:
    """Fit on a sample of labelled rows, bounded as in ``labelled_sample``.

    A bit's weights are the log ratio of gram rates between the languages on
    either side of it, every language counting alike.  A fifth of the sample
    measures how reliable each bit is, and how likely the grams of a text in each language are.  Without labelled rows the model answers
    ``und`` for every text.
    """
    sample = labelled_sample(rows, text, label, per_class, excerpt)
    languages = tuple(sorted({y for _, y in sample}))
    if not languages:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((1 << GRAM_BITS, 1), np.float32), np.ones(1), 1.0,
                             np.zeros((0, LENGTHS)))
    codes = codewords(len(languages))
    truth = np.array([languages.index(y) for _, y in sample])
    held = np.arange(len(sample)) % 5 == 0
    rates = np.zeros((len(languages), 1 << GRAM_BITS))
    for k in range(len(languages)):
        own = [t for (t, _), y, h in zip(sample, truth, held) if y == k and not h] or \
              [t for (t, _), y in zip(sample, truth) if y == k]
        grams, _ = _grams(*utf8_buffers(pa.array(own)))
        counts = np.bincount(grams, minlength=1 << GRAM_BITS) + 0.5
        rates[k] = counts / counts.sum()
    weights = np.stack([np.log(rates[bit > 0].mean(0)) - np.log(rates[bit < 0].mean(0))
                        if (bit < 0).any() else np.ones(1 << GRAM_BITS) for bit in codes.T], 1).astype(np.float32)
    margins = _margins(weights, pa.array([t for t, _ in sample]))[0][held]
    right = (margins * codes[truth[held]] > 0).mean(0)
    reliability = np.clip(np.log((right + 0.01) / (1.01 - right)), 0.1, 5)
    typical = float(np.median(np.abs(margins))) or 1.0
    log_rates = np.log((1 - UNSEEN) * rates + UNSEEN / rates.shape[1]).astype(np.float32)
    by_language = [[i for i in range(len(sample)) if truth[i] == k] for k in range(len(languages))]
    floors = np.stack([_floors(log_rates[k], [sample[i][0] for i in own if held[i]]) for k, own in enumerate(by_language)])
    rare = np.isinf(floors[:, 0])
    for k in np.flatnonzero(rare):  # measured on all its texts, which is strict, so no stricter than for other languages
        measured = _floors(log_rates[k], [sample[i][0] for i in by_language[k]], least=1)
        floors[k] = np.minimum(measured, floors[~rare].min(0)) if not rare.all() else measured
    return LanguageModel(languages, codes, np.concatenate([weights, log_rates.T], 1),
                         reliability / reliability.sum() * codes.shape[1], 3 / typical, floors)


def predict_language(model: LanguageModel, text: Column, ambiguous_below: float = 0.6) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1), ``ambiguous`` and ``familiar`` for each text.

    A text that is null or has no letter is ``und`` with score 0.  ``ambiguous``
    says that the best language holds less than ``ambiguous_below`` of the
    share of the two best; ``familiar`` that the text looks like one in some language of the model, not just
    more like one than like another.
    """

    @F.arrow_udf("struct<lang string, score double, ambiguous boolean, familiar boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.languages:
                best, score, close = np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts), bool)
                lettered = familiar = np.zeros(len(texts), bool)
            else:
                margins, sizes = _margins(model.weights, texts)
                bits = model.codes.shape[1]
                familiar = lettered & _familiar(model, margins[:, bits:], sizes)
                shares = _decode(model, margins[:, :bits])
                best = shares.argmax(1)
                top = np.sort(shares, 1)[:, -2:]
                score, close = top[:, -1], top[:, -1] < ambiguous_below * top.sum(1)
            best = np.where(lettered, best, len(model.languages))
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.where(lettered, score, 0.0), pa.float64()),
                 pa.array(close | ~lettered), pa.array(familiar)], ["lang", "score", "ambiguous", "familiar"])

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      into: str = "language") -> DataFrame:
    """``docs`` with the struct of ``predict_language`` in column ``into`` (replaced if there is one)."""
    ship_package(docs.sparkSession)
    return docs.withColumn(into, predict_language(model, F.col(text)))


def drop_undetermined(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, with their own columns only.

    Rows go whose text is null, has no letter or is in none of the model's languages.
    """
    ship_package(docs.sparkSession)
    return docs.where(predict_language(model, F.col(text))["familiar"])
