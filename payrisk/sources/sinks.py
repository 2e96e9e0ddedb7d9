"""Writers for stage outputs, append-only logs and published views.

Every writer is safe to retry after a lost executor or a restarted job:
datasets are replaced whole, logs are appended one batch partition at a time
(a retried batch replaces only its own partition), and views are written to
a fresh folder that readers use once it is complete.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a stage output (history, feature set, split, probabilities)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def append_batch(df: DataFrame, path: str, batch_id: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to a log as partition ``batch=<batch_id>``.

    Earlier batches are never rewritten; writing the same batch id again
    replaces that batch only, so a retried job does not duplicate rows.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn("batch", F.lit(str(batch_id)))
         .write.mode("overwrite").partitionBy("batch").format(fmt).save(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return df


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def publish_view(df: DataFrame, path: str, fmt: str = "json") -> str:
    """Publish a snapshot that readers replace whole.

    Each snapshot is a new folder, named in order of writing.  Readers take the
    newest one that was written to its end, so the one before it serves until then.
    """
    target = new_version(path)
    df.coalesce(1).write.format(fmt).save(target)
    return target


def new_version(path: str) -> str:
    """A folder name in ``path`` that sorts behind all earlier ones."""
    return os.path.join(path, f"v-{time.time_ns():020d}-{uuid.uuid4().hex}")


def current_view(spark: SparkSession, path: str, written_last: str = "_SUCCESS") -> str | None:
    """Folder of the newest complete snapshot, if there is one.

    A snapshot is complete once it holds the file ``written_last``.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    versions = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
    return next((os.path.join(path, v) for v in versions if v.startswith("v-")
                 and fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, v), written_last))), None)


def read_view(spark: SparkSession, path: str, fmt: str = "json", schema=None) -> DataFrame:
    """Read the newest complete snapshot of a view."""
    version = current_view(spark, path)
    if version is None:
        raise FileNotFoundError(f"no snapshot has been published in {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.format(fmt).load(version)
