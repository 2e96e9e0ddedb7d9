"""Hydration as a stream: ready notifications meet the payloads cached for them while both keep arriving.

A payload can be fetched for a limited time after it was written.  Both inputs are
streams; the join keeps a payload or notification only as long as a partner may still come, which the
watermarks and the time bound tell.  A notification may be read before its payload and still finds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.dedupe import keep_first
from payrisk.plans.ingest import PAYLOAD_TTL_SECONDS
from payrisk.session import job_folder
from payrisk.sources import messages as msg
from payrisk.sources import tables
from payrisk.streaming import runner

CACHE_KEY_PREFIX = "tx:"
#: How far one input may be behind the other, or out of order itself.
LAG = "2 hours"


def ready_notifications(notifications: DataFrame) -> DataFrame:
    """Notifications that a payload may be fetched, with a usable id."""
    return (notifications.where("ready and transaction_id is not null and transaction_id <> ''")
            .select("topic_partition", "topic_offset", "transaction_id", F.col("arrival_ts").alias("notified_at")))


def cached_payloads(cache: DataFrame) -> DataFrame:
    """Cache writes as typed payloads; the id is the one in the key."""
    parsed = msg.parse_messages(cache.where(F.startswith("cache_key", F.lit(CACHE_KEY_PREFIX))))
    return parsed.where("is_object").select(
        F.expr(f"substring(cache_key, {len(CACHE_KEY_PREFIX) + 1})").alias("cached_id"), F.col("stored_at").alias("cached_at"),
        *[c for c in msg.PAYLOAD_COLUMNS if c != "transaction_id"])


def pairs_in_time(notes: DataFrame, payloads: DataFrame, ttl_seconds: int = PAYLOAD_TTL_SECONDS) -> DataFrame:
    """Every notification with each payload that was live for its id when it arrived; works on tables and streams."""
    return notes.join(payloads, F.expr(
        f"transaction_id = cached_id and cached_at <= notified_at and notified_at <= cached_at + interval {ttl_seconds} seconds")
    ).drop("cached_id")


def newest_payloads(pairs: DataFrame) -> DataFrame:
    """Of the payloads live for a notification, the one written last, as a cache holds it."""
    return keep_first(pairs.withColumn("_age", F.unix_micros("notified_at") - F.unix_micros("cached_at")),
                      ["topic_partition", "topic_offset"], [F.col("_age")]).drop("_age")


def run_hydration(spark: SparkSession, root: str, folder: str, once: bool = True, lag: str = LAG,
                  ttl_seconds: int = PAYLOAD_TTL_SECONDS):
    """Stream stage: join the notification topic with the payload cache's writes."""
    notes = runner.file_stream(spark, tables.table_path(root, "tx_notifications"), tables.NOTIFICATIONS_SCHEMA)
    cache = runner.file_stream(spark, tables.table_path(root, "payload_cache"), tables.CACHE_SCHEMA)
    pairs = pairs_in_time(ready_notifications(notes).withWatermark("notified_at", lag),
                          cached_payloads(cache).withWatermark("cached_at", lag), ttl_seconds)
    out, ckpt = runner.stage_path(folder, "hydrated")
    return runner.run(pairs, ckpt, runner.batch_writer(out), once=once)


def hydrated_table(spark: SparkSession, folder: str) -> DataFrame:
    """The notifications hydrated so far, each with the newest payload that was live for it."""
    path, _ = runner.stage_path(folder, "hydrated")
    return newest_payloads(runner.read_stage(spark, path).drop("batch"))


def payload_hydration(spark: SparkSession, root: str) -> DataFrame:
    """Replay notifications and cache writes as streams; notifications without a live payload give no row."""
    folder = job_folder(spark, "hydration")
    run_hydration(spark, root, folder)
    return hydrated_table(spark, folder)
