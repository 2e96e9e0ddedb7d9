"""Per-holder and per-terminal spending profiles and the deviation features.

All of these are grouped aggregations (partial on the map side, so a hot
holder does not overload one task) joined back to rows where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk import config


def user_profiles(df: DataFrame, user: str = "user_id", amount: str = "amount") -> DataFrame:
    """Count, mean and sample standard deviation (NULL for one row) per holder."""
    return (df.where(F.col(user).isNotNull() & F.col(amount).isNotNull())
            .groupBy(user)
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.avg(amount).alias("user_amount_mean"),
                 F.stddev_samp(amount).alias("user_amount_std")))


def deviation_features(df: DataFrame, profiles: DataFrame, user: str = "user_id",
                       amount: str = "amount", eps: float = config.TRAINING_EPS) -> DataFrame:
    """z-score and ratio of each amount against its holder's profile.

    ``amount_z_score = (amount - mean) / (std + eps)`` with a NULL std taken
    as 0, and ``avg_diff_ratio = amount / (mean + eps)``.
    """
    prof = profiles.select(user, "user_amount_mean",
                           F.coalesce("user_amount_std", F.lit(0.0)).alias("user_amount_std"))
    joined = df.join(prof, user, "left")
    return joined.withColumns({
        "amount_z_score": F.try_divide(F.col(amount) - F.col("user_amount_mean"),
                                       F.col("user_amount_std") + F.lit(eps)),
        "avg_diff_ratio": F.try_divide(F.col(amount), F.col("user_amount_mean") + F.lit(eps)),
    })


def terminal_fraud_rates(df: DataFrame, terminal: str = "terminal_id",
                         label: str = "target_fraud") -> DataFrame:
    """Rows, frauds and fraud rate per terminal."""
    return (df.where(F.col(terminal).isNotNull())
            .groupBy(terminal)
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_if(F.col(label) == 1).alias("fraud_count"))
            .withColumn("terminal_fraud_rate",
                        F.col("fraud_count").cast("double") / F.col("tx_count")))


def online_profile_features(df: DataFrame, profiles: DataFrame, user: str = "user_id",
                            amount: str = "amount",
                            default_mean: float = config.DEFAULT_USER_MEAN,
                            std_factor: float = config.SERVING_STD_FACTOR) -> DataFrame:
    """Serving-time deviation features from the holder's historical mean.

    Unknown holders get ``default_mean``; the standard deviation is the
    stand-in ``std_factor * mean``; a zero divisor gives 0.
    """
    means = profiles.select(user, "user_amount_mean")
    mean = F.coalesce(F.col("user_amount_mean"), F.lit(default_mean))
    std = mean * F.lit(std_factor)
    return (df.join(means, user, "left")
            .withColumn("user_amount_mean", mean)
            .withColumn("user_amount_std", std)
            .withColumn("amount_z_score",
                        F.coalesce(F.try_divide(F.col(amount) - F.col("user_amount_mean"),
                                                F.col("user_amount_std")), F.lit(0.0)))
            .withColumn("avg_diff_ratio",
                        F.coalesce(F.try_divide(F.col(amount), F.col("user_amount_mean")),
                                   F.lit(0.0))))
