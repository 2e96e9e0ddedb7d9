"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept: toxic ones go,
then those in no known language, then all but one of each group of near
copies; what is left is packed.  ``run`` writes every stage's result below the session's
checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrisk.llm import jaccard, language, packing, toxicity
from payrisk.llm.queries import held_out, toxicity_labels
from payrisk.session import materialize


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model of the labelled ones among them."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(toxicity_labels(docs, labels)))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents' own labels name."""
    return language.drop_undetermined(docs, language.fit_language(docs.where(~held_out())))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.drop_similar(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences; similar documents share them."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_known_language),
    ("similar documents", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
