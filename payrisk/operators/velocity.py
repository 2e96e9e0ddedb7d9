"""Velocity features: trailing-window and lifetime counts and sums per holder.

Both avoid a window partitioned by holder alone, which would send a hot
holder's whole history to one task:

* trailing windows partition by (holder, day) and carry the previous day's
  rows as read-only context, so a 24-hour frame is always complete inside one
  partition while the work splits by day;
* running totals are computed within (holder, day) and shifted by the prefix
  sums of earlier days, which come from a small per-(holder, day) table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.functions import money

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400

# Trailing spans of the training and serving features, in seconds.
DEFAULT_SPANS = {"1h": 3_600, "24h": 86_400}


def _sum_in_span(amount: Column, sign: Column, sofar: WindowSpec) -> Column:
    """What has entered a span less what has left it, to the cent.

    Amounts too large or not finite count while they are in the span and leave nothing behind.
    """
    usual = F.sum(money.exact(amount) * sign.cast("decimal(1,0)")).over(sofar)
    outsized = money.outsized(amount)
    inside = F.sum(F.when(outsized.isNotNull(), sign)).over(sofar)
    return (F.coalesce(usual.cast("double"), F.lit(0.0))
            + F.when(inside > 0, F.sum(outsized * sign).over(sofar)).otherwise(0.0))


def trailing_velocity(df: DataFrame, spans: Mapping[str, int] = DEFAULT_SPANS,
                      user: str = "user_id", ts: str = "timestamp",
                      amount: str = "amount", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Count and sum of the holder's rows with time in ``(t - span, t]``.

    Adds ``tx_count_<name>`` and ``amount_sum_<name>`` for every span.  Rows at
    exactly ``t`` are included (the row itself too); rows at exactly
    ``t - span`` are not.

    Every row enters the totals at its own time and leaves them one span
    later, so the totals run once over the rows in time order, however many
    a span holds.  A day gets only the entries and leavings that its rows can
    see, and only a row's own entry carries its other columns.
    """
    longest = max(spans.values())
    halo = -(-longest // bucket_seconds)
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    base = (df.withColumn("_us", F.unix_micros(F.col(ts)))
            .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us)))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(halo))))
            .withColumn("_part", F.col("_bucket") + F.col("_copy")))
    part_start = F.col("_part") * bucket_us

    def in_part(seconds: int) -> Column:
        """Whether the row is still in a span of so many seconds when the part begins."""
        return F.col("_us") + seconds * MICROS_PER_SECOND >= part_start

    # Delay 0 is the row itself; a row without a time never leaves.
    delays = F.array_compact(F.array(
        F.when(in_part(longest), F.lit(0).cast("long")),
        *[F.when(in_part(s) & (F.col("_us") + s * MICROS_PER_SECOND < part_start + bucket_us), F.lit(s).cast("long"))
          for s in sorted(set(spans.values()))]))
    events = (base.withColumn("_delay", F.explode(F.when(F.col("_us").isNull(), F.array(F.lit(0).cast("long")))
                                                  .otherwise(delays)))
              .withColumn("_time", F.col("_us") + F.col("_delay") * MICROS_PER_SECOND))
    is_row = (F.col("_copy") == 0) & (F.col("_delay") == 0)
    events = events.withColumns({c: F.when(is_row, F.col(c)) for c in df.columns if c not in (user, amount)})
    sofar = (Window.partitionBy(user, "_part").orderBy("_time")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cols = {}
    for name, seconds in spans.items():
        enters = (F.col("_delay") == 0) & (F.col("_us").isNull() | in_part(seconds))
        sign = F.when(enters, 1).when(F.col("_delay") == seconds, -1).otherwise(0)
        known = F.sum(F.when(F.col(amount).isNotNull(), sign)).over(sofar)
        cols[f"tx_count_{name}"] = F.sum(sign).over(sofar)
        cols[f"amount_sum_{name}"] = F.when(known > 0, _sum_in_span(F.col(amount), sign, sofar))
    return (events.withColumns(cols)
            .where((F.col("_copy") == 0) & (F.col("_delay") == 0))
            .drop("_us", "_bucket", "_copy", "_part", "_delay", "_time"))


def running_totals(df: DataFrame, order: list[str], user: str = "user_id",
                   ts: str = "timestamp", amount: str = "amount",
                   bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Lifetime position and running amount per holder in ``order``.

    ``order`` must start with the time column; rows with a NULL time sort
    last, in a bucket of their own.  Adds ``running_count`` and
    ``running_amount``.
    """
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    last_bucket = F.lit(2 ** 62)
    base = df.withColumn(
        "_bucket",
        F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us)), last_bucket))
    totals = (base.groupBy(user, "_bucket")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.sum(F.coalesce(F.col(amount), F.lit(0.0))).alias("_s")))
    before = Window.partitionBy(user).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        user, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s0"))
    sort_keys = []
    for c in order:
        sort_keys.append(F.col(c).asc_nulls_last())
    within = Window.partitionBy(user, "_bucket").orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = base.withColumns({
        "_i": F.row_number().over(Window.partitionBy(user, "_bucket").orderBy(*sort_keys)),
        "_a": F.sum(F.coalesce(F.col(amount), F.lit(0.0))).over(within),
    })
    return (ranked.join(offsets, [user, "_bucket"], "left")
            .withColumn("running_count", (F.col("_i") + F.col("_n0")).cast("long"))
            .withColumn("running_amount", F.col("_a") + F.col("_s0"))
            .drop("_bucket", "_i", "_a", "_n0", "_s0"))
