"""Speed between a card holder's consecutive payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.geo import haversine_km
from payrisk.operators.velocity import DAY_SECONDS, MICROS_PER_SECOND


def with_previous(df: DataFrame, user: str = "user_id", ts: str = "event_time", tie: str = "transaction_id",
                  keep: tuple[str, ...] = (), bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``previous``: time, ``tie`` and ``keep`` of the holder's row before this one, NULL for the first.

    Rows are ordered by time, then ``tie``.  Each (holder, day) is a window of its own; its first row looks at the
    last one of the holder's latest earlier day, taken from a table with one row a day.  So the rows
    of a busy holder spread over many tasks.
    """
    fields = F.struct(F.col(ts).alias("at"), F.col(tie).alias("id"), *keep)
    rows = df.withColumn("_day", F.floor(F.unix_micros(ts) / (bucket_seconds * MICROS_PER_SECOND))).withColumn("_own", fields)
    earlier = Window.partitionBy(user).orderBy("_day")
    days = (rows.groupBy(user, "_day").agg(F.max("_own").alias("_last"))
            .select(user, "_day", F.lag("_last").over(earlier).alias("_carried")))
    within = Window.partitionBy(user, "_day").orderBy("_own")
    return (rows.withColumn("_before", F.lag("_own").over(within)).join(days, [user, "_day"])
            .withColumn("previous", F.coalesce("_before", "_carried"))
            .drop("_day", "_own", "_before", "_carried"))


def travel_speed(df: DataFrame, least_km: float = 100.0, most_kmh: float = 1000.0) -> DataFrame:
    """Distance, time and speed from each payment's predecessor, and whether nobody can travel that fast.

    Payments without holder, time or place are left out, and so is each holder's first one.
    Payments less than ``least_km`` apart are never impossible; others are, if further apart than
    ``most_kmh`` allows, also at the same instant (``speed_kmh`` is NULL then).
    """
    rows = with_previous(df.dropna(subset=["user_id", "event_time", "lat", "lon"]), keep=("lat", "lon"))
    before = F.col("previous")
    seconds = (F.unix_micros("event_time") - F.unix_micros(before["at"])) / F.lit(float(MICROS_PER_SECOND))
    hours = F.col("elapsed_seconds") / 3600
    far = F.col("distance_km")
    return (rows.where(before.isNotNull())
            .withColumn("distance_km", haversine_km(before["lat"], before["lon"], F.col("lat"), F.col("lon")))
            .withColumn("elapsed_seconds", seconds)
            .select("transaction_id", "user_id", "event_time", before["id"].alias("previous_transaction_id"), "distance_km",
                    "elapsed_seconds", F.when(F.col("elapsed_seconds") > 0, far / hours).alias("speed_kmh"),
                    ((far > least_km) & (far > most_kmh * hours)).alias("is_impossible")))
