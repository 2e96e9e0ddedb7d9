"""How far the model's inputs have moved between training and live serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import materialize

LEAST_SHARE = 0.0001


def _value_counts(train: DataFrame, live: DataFrame, features: list[str], decimals: int) -> DataFrame:
    """Each distinct value of each feature with its number of rows on both sides; without nulls."""
    sides = [df.select(*[F.col(f).cast("double").alias(f) for f in features]).unpivot([], features, "feature", "value")
             .select("feature", F.round("value", decimals).alias("value"), F.lit(n).alias("train"), F.lit(1 - n).alias("live"))
             for df, n in ((train, 1), (live, 0))]
    return (sides[0].union(sides[1]).where(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("live").alias("live")))


def cut_points(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Exact quantiles of every feature's training values: rows (``feature``, sorted array ``cuts``).

    ``counts`` is range-partitioned by feature and value.  Running totals are taken within each
    partition and moved by the totals of those before it, so no feature needs one task.
    """
    sorted_ = materialize(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    earlier = Window.partitionBy("feature").orderBy("part")
    parts = (sorted_.groupBy("feature", "part").agg(F.sum("train").alias("own"))
             .select("feature", "part", (F.sum("own").over(earlier) - F.col("own")).alias("before"),
                     F.sum("own").over(Window.partitionBy("feature")).alias("n")))
    upto = F.col("before") + F.sum("train").over(Window.partitionBy("feature", "part").orderBy("value"))
    places = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda k: F.floor((k * F.col("n") + bins - 1) / bins))
    return (sorted_.join(parts, ["feature", "part"]).withColumn("upto", upto)
            .where(F.exists(places, lambda p: (p > F.col("upto") - F.col("train")) & (p <= F.col("upto"))))
            .groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("cuts")))


def feature_skew(train: DataFrame, live: DataFrame, features: list[str], bins: int = 10, decimals: int = 9) -> DataFrame:
    """Population stability index of each feature, worst first, with its means on both sides.

    Bins are bounded by the training values' exact quantiles; equal ones count once.  Nulls are in no bin and no mean.  Shares below
    ``LEAST_SHARE`` are raised to it, so an empty bin gives a finite index.
    """
    counts = materialize(_value_counts(train, live, features, decimals), "feature-values")
    binned = (counts.join(F.broadcast(cut_points(counts, bins)), "feature")  # one row a feature
              .groupBy("feature", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("bin"))
              .agg(F.sum("train").alias("train"), F.sum("live").alias("live")))
    whole = Window.partitionBy("feature")
    p, q = (F.greatest(F.coalesce(F.try_divide(F.col(c), F.sum(c).over(whole)), F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("train", "live"))
    index = (binned.withColumn("p", p).withColumn("q", q).groupBy("feature")
             .agg(F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi")))
    means = [df.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).unpivot([], features, "feature", name)
             for df, name in ((train, "train_mean"), (live, "live_mean"))]
    rank = F.row_number().over(Window.orderBy(F.desc("psi"), "feature"))
    return (index.join(means[0], "feature").join(means[1], "feature")
            .select("feature", "train_mean", "live_mean", "psi", rank.alias("skew_rank")))
