"""Helpers shared by the corpus operators: Arrow text buffers and labelled samples."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(offsets: np.ndarray, max_bytes: int):
    """Row ranges whose texts hold about ``max_bytes``; a longer text is a range of its own.

    Keeps temporary arrays small whatever the size of the Arrow batch.
    """
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_labels(labels: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """Rows of a label table for about ``per_class`` keys of every label, chosen by key hash.

    At most twice as many stay for a label, few enough to send to every task
    that reads the labelled texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).distinct()
    sizes = known.groupBy(label).count().collect()
    parts = [known.where((F.col(label) == F.lit(r[label]))
                         & (F.pmod(F.xxhash64(key), F.lit(1_000_000)) < 1_000_000 * per_class / r["count"]))
             .limit(2 * per_class) for r in sizes]
    return reduce(DataFrame.union, parts) if parts else known


def labelled_sample(rows: DataFrame, text: str, label: str, per_class: int,
                    excerpt: int) -> list[tuple[str, object]]:
    """A bounded sample of labelled texts for fitting a classifier on the driver.

    Takes about ``per_class`` distinct texts of every label (all, if there are
    fewer), chosen by text hash, so the sample does not depend on partitioning.
    Of a text longer than ``excerpt`` characters it takes one stretch of that
    length at a hashed position.  Rows without text or label are left out.
    The result holds at most ``2 * per_class * excerpt`` characters a label.
    """
    rows = (rows.select(F.col(text).alias("text"), F.col(label).alias("label"))
            .where("text is not null and label is not null and text != ''")
            .withColumn("key", F.xxhash64("text")))
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("key").alias("n")).collect()
    if not sizes:
        return []
    share = F.coalesce(*[F.when(F.col("label") == F.lit(r["label"]),
                                F.lit(min(1.0, per_class / max(1, r["n"])))) for r in sizes])
    surplus = F.length("text") - F.lit(excerpt)
    start = F.when(surplus <= 0, 1).otherwise(1 + F.pmod("key", F.greatest(surplus, F.lit(1))))
    sample = (rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
              .select("label", "key", F.substring(F.col("text"), start.cast("int"), F.lit(excerpt)).alias("text"))
              .dropDuplicates(["label", "key"])
              .limit(2 * per_class * len(sizes)))
    return sorted(((r["text"], r["label"]) for r in sample.collect()), key=lambda r: (str(r[1]), r[0]))
