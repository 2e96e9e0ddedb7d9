"""Ingest jobs: sealed payload round trip, card dataset normalisation, hydration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions import crypto
from payrisk.sources import messages as msg
from payrisk.sources import tables

# Stand-in token key of the round-trip job: 16 signing bytes, then 16 encryption bytes.
ROUNDTRIP_KEY = bytes(range(32))

CARD_START = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)
PAYLOAD_TTL_SECONDS = 300


def payload_seal_roundtrip(spark: SparkSession, root: str, key: bytes = ROUNDTRIP_KEY) -> DataFrame:
    """Seal every message value as a token and open it again."""
    rows = tables.messages(spark, root).where(F.col("value").isNotNull())
    sealed = rows.select("topic_partition", "topic_offset", "value",
                         crypto.seal(F.col("value"), key).alias("token"))
    return sealed.select("topic_partition", "topic_offset", "token",
                         crypto.open_token(F.col("token"), key).alias("opened"))


def normalize_card_records(df: DataFrame, start: dt.datetime = CARD_START) -> DataFrame:
    """Card records in the history shape: lower-case names, label, time and ids.

    Ids are unique per row (repeated rows included); holder and terminal are
    derived from the row's content so reruns give the same values.
    """
    lower = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    content = F.xxhash64(*[F.col(c) for c in lower.columns])
    return lower.select(
        F.concat(F.lit("card-"), F.monotonically_increasing_id().cast("string"))
        .alias("transaction_id"),
        F.pmod(content, F.lit(10_000)).cast("long").alias("user_id"),
        F.concat(F.lit("T"), F.pmod(F.xxhash64(content, F.lit(1)), F.lit(500)).cast("string"))
        .alias("terminal_id"),
        F.col("time").cast("long").alias("time"),
        (F.lit(start) + F.make_dt_interval(secs=F.col("time").cast("decimal(18,6)")))
        .alias("timestamp"),
        *[F.col(f"v{i}") for i in range(1, 29)],
        F.col("amount"), F.col("class").cast("int").alias("class"),
        F.col("class").cast("int").alias("target_fraud"),
    )


def card_history_normalize(spark: SparkSession, root: str) -> DataFrame:
    return normalize_card_records(tables.card_records(spark, root))


def hydrate(notifications: DataFrame, payloads: DataFrame,
            ttl_seconds: int = PAYLOAD_TTL_SECONDS) -> DataFrame:
    """Attach to each notification the payload cached for its id, if still live.

    The live payload is the latest one cached at or before the notification
    and no more than ``ttl_seconds`` earlier; notifications without one are
    dropped.  Rows are grouped by (id, TTL-sized time bucket), with payloads
    also copied into the next bucket, so a heavily repeated id is split by
    time instead of landing in one task, and no notification is paired with
    every copy of its payload.
    """
    ttl_us = ttl_seconds * 1_000_000
    pay_cols = [c for c in payloads.columns if c not in ("transaction_id", "cached_at")]
    notes = notifications.select(
        "transaction_id", F.col("notified_at").alias("t"), F.lit(1).alias("kind"),
        F.struct(*[F.col(c) for c in notifications.columns]).alias("note"),
        F.lit(None).cast(payloads.select(F.struct(*pay_cols)).schema[0].dataType).alias("payload"))
    cache = payloads.select(
        "transaction_id", F.col("cached_at").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast(notifications.select(F.struct(*notifications.columns)).schema[0].dataType)
        .alias("note"),
        F.struct(*[F.col(c) for c in pay_cols]).alias("payload"))
    bucket = F.floor(F.unix_micros("t") / F.lit(ttl_us))
    rows = (notes.withColumn("b", bucket)
            .unionByName(cache.withColumn("b", F.explode(F.array(bucket, bucket + 1)))))
    w = (Window.partitionBy("transaction_id", "b").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    live = (rows.withColumn("cached", F.last(F.when(F.col("kind") == 0, F.col("t")), True).over(w))
            .withColumn("hit", F.last("payload", True).over(w))
            .where((F.col("kind") == 1) & F.col("cached").isNotNull()
                   & (F.unix_micros("t") - F.unix_micros("cached") <= F.lit(ttl_us))))
    return live.select("note.*", F.col("cached").alias("cached_at"), "hit.*")


def payload_hydration(spark: SparkSession, root: str) -> DataFrame:
    """Hydrate the gateway's ready notifications from its payload cache."""
    accepted = msg.admit(tables.messages(spark, root))[0]
    notes = accepted.select("transaction_id", F.col("timestamp_text").alias("timestamp"),
                            "user_id", F.lit(True).alias("ready"),
                            F.col("arrival_ts").alias("notified_at"))
    payloads = accepted.select("transaction_id", F.col("arrival_ts").alias("cached_at"),
                               F.col("amount").alias("payload_amount"), "event_time", "lat",
                               "lon", "ip_address", "device_id", "merchant_id", "terminal_id",
                               F.col("topic_partition").alias("payload_partition"),
                               F.col("topic_offset").alias("payload_offset"))
    return hydrate(notes, payloads)
