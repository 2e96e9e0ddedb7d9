"""Readers for the payment tables.

Each table is read with a fixed schema, so a file that drifts fails loudly
instead of silently changing types, and Spark prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payrisk.session import pin_utc

MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("terminal_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("tx_count_1h", T.IntegerType()),
    T.StructField("target_fraud", T.IntegerType()),
])

CARD_SCHEMA = T.StructType(
    [T.StructField("Time", T.LongType())]
    + [T.StructField(f"V{i}", T.DoubleType()) for i in range(1, 29)]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

UPLOAD_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("tx_count_1h", T.IntegerType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("notes", T.StringType()),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.ShortType()),
    T.StructField("fraud_score", T.DoubleType()),
    T.StructField("features_json", T.StringType()),
    T.StructField("confirmed_fraud", T.ShortType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("confirmed_at", T.TimestampType()),
])

TREE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("left_children", T.ArrayType(T.IntegerType())),
    T.StructField("right_children", T.ArrayType(T.IntegerType())),
    T.StructField("split_indices", T.ArrayType(T.IntegerType())),
    T.StructField("split_conditions", T.ArrayType(T.DoubleType())),
    T.StructField("default_left", T.ArrayType(T.IntegerType())),
    T.StructField("sum_hessian", T.ArrayType(T.DoubleType())),
])

MODEL_META_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("objective", T.StringType()),
    T.StructField("base_score", T.StringType()),
    T.StructField("num_feature", T.StringType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
])

NOTIFICATIONS_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("timestamp", T.StringType()),
    T.StructField("ready", T.BooleanType()),
])

CACHE_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()), T.StructField("stored_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "tx_messages": MESSAGES_SCHEMA,
    "tx_history": HISTORY_SCHEMA,
    "card_records": CARD_SCHEMA,
    "uploads": UPLOAD_SCHEMA,
    "feedback_labels": FEEDBACK_SCHEMA,
    "tx_notifications": NOTIFICATIONS_SCHEMA,
    "payload_cache": CACHE_SCHEMA,
    "tree_model": TREE_SCHEMA,
    "model_meta": MODEL_META_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one payment table with its fixed schema (session pinned to UTC)."""
    pin_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_messages")


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_history")


def card_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_records")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    """An uploaded file with the columns it has, so that cleaning can name those it lacks."""
    pin_utc(spark)
    path = table_path(root, "uploads")
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(T.StructType([f for f in UPLOAD_SCHEMA if f.name in present])).parquet(path)


def feedback(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback_labels")


def tree_model(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_model")


def model_meta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_meta")


def read_transactions(spark: SparkSession, path: str, fmt: str = "csv",
                      schema: T.StructType | None = None) -> DataFrame:
    """Read a transaction file: headered CSV, Parquet or JSON lines.

    Without a schema, CSV columns stay strings so that cleaning decides how
    each is parsed; pass a schema in production to skip inference.
    """
    pin_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)
