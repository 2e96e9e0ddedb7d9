"""Group spelling variants: frequent words with the rarer words one edit away from them.

Two words with one edit between them agree before and after it.  Words are
gathered by such an agreeing part, sorted, and each is compared with those after it by one
edit matrix, of which a word needs new rows only behind the prefix it
shares with the word before.  Where a prefix is already more than one edit away, all words that
start with it are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.session import materialize, ship_package

LETTERS = "A-Za-zÀ-ÿ"
#: Larger groups are divided by where exactly the edit lies, which leaves few words in each.
LARGEST_GROUP = 2000


def vocabulary(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of all texts with ``shortest`` letters or more and their number ``n``, if at least ``least``.

    A word is a maximal run of letters (Latin, with accents); only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").count()
            .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= least))


def pairs_one_edit_apart(words: list[str], length: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Pairs of a sorted list with one edit between them: the shorter has ``length`` letters, and they share a prefix of
    ``low`` to ``high - 1``.

    A row of the edit matrix holds the three cells around the diagonal; others exceed one edit.
    """
    shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:])]
    for i, word in enumerate(words):
        end, padded = len(word), f"\0{word}\0\0\0\0"
        rows = [(1, 0, 1)] * (end + 3)  # as far as the next word agrees with this one
        common, j = end, i + 1
        while j < len(words):
            other, depth = words[j], shared[j]
            common = min(common, depth)
            if common < low:
                break
            before, at, after = rows[depth]
            for letter in other[depth:end + 2]:
                # Replace a letter, or skip one of either word.
                kept, skipped = before + (letter != padded[depth]), at + 1
                before = kept if kept < skipped else skipped
                kept, skipped = at + (letter != padded[depth + 1]), (after if after < before else before) + 1
                at = kept if kept < skipped else skipped
                kept, skipped = after + (letter != padded[depth + 2]), at + 1
                after = kept if kept < skipped else skipped
                depth += 1
                rows[depth] = before, at, after
                if before > 1 and at > 1 and after > 1:
                    j = bisect_left(words, other[:depth - 1] + chr(ord(letter) + 1), j + 1)
                    break
            else:
                gap = end - len(other)
                if -1 <= gap <= 1 and rows[depth][gap + 1] < 2 and min(end, len(other)) == length and common < high:
                    yield i, j
                j += 1


def _near_pairs(groups: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.to_pylist():
                words = [m["word"] for m in group["members"]]
                for i, j in pairs_one_edit_apart(words, group["length"], group["low"], group["high"]):
                    a, b = group["members"][i], group["members"][j]
                    found += [(a["word"], b["word"], b["n"]), (b["word"], a["word"], a["n"])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found) if found else ([], [], []), (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    return groups.mapInArrow(run, "word string, near string, near_n long")


def _agreeing(length: Column, low: Column, high: Column) -> Column:
    """What words share that have one edit after ``low`` to ``high - 1`` equal letters, the shorter having ``length``."""
    ends = F.greatest(length - high, F.lit(0))
    return F.xxhash64(F.left("word", low), F.right("word", ends))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; distinct) with one letter inserted, deleted or replaced, in both directions."""
    half = F.floor(F.col("length") / 2).cast("int")
    keyed = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"))
             .select("*", F.explode(F.array(F.struct(F.lit(0).alias("low"), half.alias("high")),
                                            F.struct(half.alias("low"), (F.col("length") + 1).alias("high")))).alias("part"))
             .select("word", "n", "length", "part.low", "part.high"))
    keyed = materialize(keyed.withColumn("key", _agreeing(*map(F.col, ("length", "low", "high")))), "word-keys")
    key = ["length", "low", "high", "key"]
    placed = keyed.join(keyed.groupBy(*key).count().where("count > 1"), key)
    small = placed.where(F.col("count") <= LARGEST_GROUP).select("word", "n", *key)
    large = (placed.where(F.col("count") > LARGEST_GROUP)
             .select("word", "n", "length", F.explode(F.sequence("low", F.col("high") - 1)).alias("low"))
             .withColumn("high", F.col("low") + 1)
             .withColumn("key", _agreeing(*map(F.col, ("length", "low", "high")))).select("word", "n", *key))
    groups = (small.union(large).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("members"))
              .where(F.size("members") > 1))
    return _near_pairs(groups.select("length", "low", "high", "members"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary of ``docs`` (``text``) with the more usual form of each word.

    One row a word: ``word``; ``n``, its number; ``n_near``, how many words are one edit away; ``form``, the most
    frequent of these (ties: the first in code-point order), if at least ``ratio`` times as frequent,
    and ``form_n``, its number, both else null; ``root``, the last word reached by going from form to form, the word
    itself if it has none.  Null texts hold no words, repeated rows count each, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words = materialize(vocabulary(docs, shortest, least), "vocabulary")
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    usual = -F.col("best.order") >= ratio * F.col("n")
    forms = materialize(words.join(near, "word", "left")
                        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(usual, F.col("best.near")).alias("form"),
                                F.when(usual, -F.col("best.order")).alias("form_n")), "word-forms")

    # Forms grow by the ratio at each step, so their chains are short; each pass doubles the steps taken.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    steps, most = 1, forms.agg(F.max("n")).first()[0] or 0
    while least * ratio ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
