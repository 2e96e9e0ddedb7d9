"""Token totals, quantiles and truncated totals for every context limit, from one exact histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.tokens import RANK_FILE, byte_bpe, encode, tokenizer_file
from payrisk.session import materialize, ship_package

#: Lengths a bucket: sums run within buckets, and over bucket totals between them.
BUCKET = 1024


def token_count(text: Column, rank_file: str | None = None) -> Column:
    """Number of byte-level BPE tokens of a whole text; 0 for a null or empty one."""
    path = rank_file or tokenizer_file(RANK_FILE)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_bpe(path)
        for texts in batches:
            yield pa.array([len(encode(encoding, t.as_py())) for t in texts], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, text: str = "text", rank_file: str | None = None) -> DataFrame:
    """Documents by encoded length: ``n_tokens``, ``documents``.  Every row of ``docs`` counts."""
    ship_package(docs.sparkSession)
    return materialize(docs.select(token_count(F.col(text), rank_file).alias("n_tokens"))
                       .groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-histogram")


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for every length that occurs.

    ``context_limit``; ``documents`` of exactly that length; ``longer_documents``, which the
    limit cuts; ``total_tokens`` of all documents; ``truncated_tokens``, the
    total once every document is cut to the limit; ``quantile``, the share of
    documents that fit whole.  A limit between two lengths keeps what the
    lower one keeps plus one token a longer document for each step above it.
    An empty histogram gives no rows.
    """
    rows = histogram.select(F.col("n_tokens").alias("context_limit"), "documents",
                            (F.col("n_tokens") * F.col("documents")).alias("tokens"),
                            F.floor(F.col("n_tokens") / BUCKET).alias("bucket"))
    later = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    buckets = (rows.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
               .select("bucket", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                       F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                       F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens")))
    above = Window.partitionBy("bucket").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_documents") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    cut = F.col("later_tokens") + F.coalesce(F.sum("tokens").over(above), F.lit(0))
    return (rows.join(buckets, "bucket").withColumn("longer_documents", longer).withColumn("longer_tokens", cut)
            .select("context_limit", "documents", "longer_documents", "total_tokens",
                    (F.col("total_tokens") - F.col("longer_tokens")
                     + F.col("context_limit") * F.col("longer_documents")).alias("truncated_tokens"),
                    (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile")))
