"""The corpus operators applied to the tables of a folder, with production settings.

Each query is a function of the session and a folder of ``<table>.parquet``
datasets: ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (centroids, curriculum, embeddings, jaccard, language, licenses, packing, search, segmentation,
                         token_counts, toxicity, warc)
from payrisk.llm.corpus import bounded_labels, fold_of
from payrisk.session import materialize


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def held_out(doc_id: str = "doc_id"):
    """Documents kept out of every fit: a fifth, by hash of the id."""
    return F.coalesce(fold_of(F.col(doc_id)) == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(toxicity_labels(docs, _table(spark, root, "labels")))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model, into="score")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of ``docs`` with their label, without the held-out fifth: some thousands of each label."""
    known = bounded_labels(labels.where(~held_out()), "toxic", per_class=8_000)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out fifth."""
    docs = _table(spark, root, "documents")
    model = language.fit_language(docs.where(~held_out()))
    return (language.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    "language.score", "language.ambiguous"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard.similar_documents(_table(spark, root, "documents"))


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and documents that each context limit keeps of all documents."""
    return token_counts.context_limits(token_counts.length_histogram(_table(spark, root, "documents")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the WARC archives says, after writing them."""
    archives, folder = warc.archive_pages(_table(spark, root, "pages"))
    return (warc.read_archives(archives, folder, with_data=False).where("last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more, whatever their labels."""
    return embeddings.near_duplicate_vectors(_table(spark, root, "embeddings"))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """One sampled SentencePiece segmentation of every document, and whether decoding it restores the text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (segmentation.segment(docs)
            .select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                    segmentation.decode(F.col("pieces")).eqNullSafe(F.col("text")).alias("restored")))


def search_hits(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all documents for the whole text of every twentieth."""
    docs = _table(spark, root, "documents")
    return search.search(docs, docs.where("doc_id % 20 = 0"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All vectors in 40 clusters, after five rounds of exact k-means."""
    return centroids.cluster_vectors(_table(spark, root, "embeddings"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of each document, sources weighing 1, 2 and 3 in turn."""
    docs = _table(spark, root, "documents")
    order = materialize(curriculum.mix_documents(docs, curriculum.cycling_schedule(docs)), "training-order")
    return (order.groupBy("doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("position").alias("first_position")))
