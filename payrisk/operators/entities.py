"""Entity checks: devices and IP addresses shared by several card holders.

Distinct holders per entity are counted with a two-level grouped
aggregation (entity, holder) -> entity, both partial on the map side, so a
ring device used by a third of all payments still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions.money import exact_sum
from payrisk.operators.components import connected_components


def shared_entity(df: DataFrame, entity: str, user: str = "user_id",
                  min_users: int = 2) -> DataFrame:
    """Entities used by at least ``min_users`` distinct holders, with counts."""
    per_user = (df.where(F.col(entity).isNotNull())
                .groupBy(entity, user).agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.groupBy(entity)
            .agg(F.count(F.col(user)).alias("user_count"), F.sum("_n").alias("tx_count"))
            .where(F.col("user_count") >= min_users))


def hourly_shared_entities(df: DataFrame, ts: str = "event_time", user: str = "user_id",
                           min_users: int = 2) -> DataFrame:
    """Devices and IPs shared by several holders within the same event hour."""
    pairs = F.explode(F.array(
        F.struct(F.lit("device").alias("entity_type"), F.col("device_id").alias("entity")),
        F.struct(F.lit("ip").alias("entity_type"), F.col("ip_address").alias("entity"))))
    long = (df.select(F.date_trunc("hour", ts).alias("hour_start"), user, pairs.alias("_e"))
            .select("hour_start", user, "_e.entity_type", "_e.entity")
            .where(F.col("entity").isNotNull()))
    per_user = (long.groupBy("hour_start", "entity_type", "entity", user)
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.groupBy("hour_start", "entity_type", "entity")
            .agg(F.count(F.col(user)).alias("user_count"), F.sum("_n").alias("tx_count"))
            .where(F.col("user_count") >= min_users))


def risky_merchant(merchant: Column, prefix: str = config.RISKY_MERCHANT_PREFIX) -> Column:
    """Exact, case-sensitive prefix test; NULL is false."""
    return F.coalesce(merchant.startswith(prefix), F.lit(False))


def entity_risk(df: DataFrame, shared_devices: DataFrame, shared_ips: DataFrame) -> DataFrame:
    """Flag rows tied to a shared device, a shared IP or a risky merchant.

    Adds ``shared_device``, ``shared_ip``, ``risky_merchant``,
    ``is_ring_fraud`` and ``ring_reason`` ('; '-joined, in that order).
    The entity lists are joined by key; adaptive execution broadcasts them
    when their measured size is small and splits skewed keys otherwise.
    """
    dev = shared_devices.select("device_id", F.lit(True).alias("shared_device"))
    ips = shared_ips.select("ip_address", F.lit(True).alias("shared_ip"))
    out = (df.join(dev, "device_id", "left").join(ips, "ip_address", "left")
           .withColumn("shared_device", F.coalesce("shared_device", F.lit(False)))
           .withColumn("shared_ip", F.coalesce("shared_ip", F.lit(False)))
           .withColumn("risky_merchant", risky_merchant(F.col("merchant_id"))))
    ring = F.col("shared_device") | F.col("shared_ip") | F.col("risky_merchant")
    reason = F.concat_ws("; ",
                         F.when(F.col("shared_device"), F.lit("Shared Device")),
                         F.when(F.col("shared_ip"), F.lit("Shared IP")),
                         F.when(F.col("risky_merchant"), F.lit("High Risk Merchant")))
    return out.withColumn("is_ring_fraud", ring.cast("int")).withColumn("ring_reason", reason)


def holder_rings(df: DataFrame, entities: tuple[str, ...] = ("device_id", "ip_address"), user: str = "user_id",
                 amount: str = "amount") -> DataFrame:
    """Card holders linked, directly or through others, by anything they share.

    One row per holder in a ring of two or more: ``ring_id`` (its smallest holder), ``ring_users``, and
    the holder's own ``tx_count`` and exact ``total_amount``.  Of a shared device or address every holder is
    linked to the smallest one only, so its links are as many as its holders, and they are
    spread over tasks.
    """
    holders = (df.where(F.col(user).isNotNull())
               .select(user, amount, F.explode(F.array(*[F.struct(F.lit(e).alias("kind"), F.col(e).alias("name"))
                                                         for e in entities])).alias("e"))
               .select(F.col(user).alias("a"), "e.*").where(F.col("name").isNotNull()).distinct())
    shared = (holders.groupBy("kind", "name").agg(F.min("a").alias("b"), F.max("a").alias("_last"))
              .where(F.col("b") < F.col("_last")).drop("_last"))
    rings = connected_components(holders.join(shared, ["kind", "name"]).select("a", "b"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_users"))
    own = (df.groupBy(user).agg(F.count(F.lit(1)).alias("tx_count"), exact_sum(F.col(amount)).alias("total_amount")))
    return (rings.join(sizes, "component").join(own, F.col("node") == F.col(user))
            .select(user, F.col("component").alias("ring_id"), "ring_users", "tx_count", "total_amount"))
