"""Screening of uploaded transaction files with the six hourly rules.

The user-hour aggregates are computed with a grouped aggregation (partial on
the map side) and joined back to the rows, rather than with a window over
(user, hour): a window would put a hot user-hour into one task, while the
join lets adaptive execution split a skewed key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.temporal import is_high_risk_hour
from payrisk.functions.timeparse import parse_upload_time
from payrisk.operators.dedupe import asc_nulls_last, keep_first

REQUIRED_UPLOAD_COLUMNS = ["amount", "user_id", "timestamp"]
OPTIONAL_UPLOAD_COLUMNS = {
    "transaction_id": "string",
    "tx_count_1h": "int",
    "is_fraud": "int",
    "notes": "string",
}

CLEAN_COLUMNS = ["transaction_id", "user_id", "amount", "event_time", "tx_count_1h",
                 "is_fraud", "notes"]


class MissingColumnsError(ValueError):
    """An uploaded file lacks columns the screening needs."""


def clean_upload(df: DataFrame) -> DataFrame:
    """Validate an uploaded file and keep rows with a time, a user and an amount.

    Fails naming any of amount, user_id, timestamp that is absent.  Times are
    parsed in the accepted layouts (see ``parse_upload_time``); ``user_id`` is
    kept exactly as sent.
    """
    missing = [c for c in REQUIRED_UPLOAD_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"upload is missing required columns: {', '.join(missing)}")
    for name, dtype in OPTIONAL_UPLOAD_COLUMNS.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    out = df.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("amount").try_cast("double").alias("amount"),
        parse_upload_time(F.col("timestamp").cast("string")).alias("event_time"),
        F.col("tx_count_1h").try_cast("int").alias("tx_count_1h"),
        F.col("is_fraud").try_cast("int").alias("is_fraud"),
        F.col("notes").cast("string").alias("notes"),
    )
    return out.where(F.col("event_time").isNotNull() & F.col("amount").isNotNull()
                     & F.col("user_id").isNotNull())


def hourly_bursts(df: DataFrame, user: str = "user_id", ts: str = "event_time",
                  tx_id: str = "transaction_id", amount: str = "amount") -> DataFrame:
    """Per (user, clock hour): ids counted, rows, and the exact decimal total."""
    return (df.groupBy(F.col(user).alias(user), F.date_trunc("hour", ts).alias("hour_bucket"))
            .agg(F.count(tx_id).alias("batch_velocity"),
                 F.count(F.lit(1)).alias("batch_rows"),
                 F.sum(F.col(amount).cast("decimal(18,2)")).cast("decimal(18,2)")
                 .alias("batch_sum")))


def screening_flags(df: DataFrame, user: str = "user_id", ts: str = "event_time",
                    tx_id: str = "transaction_id", amount: str = "amount") -> DataFrame:
    """Every row with its hour, user-hour aggregates, r1..r6 and reason text."""
    rows = df.withColumn("hour", F.hour(ts)).withColumn("hour_bucket", F.date_trunc("hour", ts))
    bursts = hourly_bursts(df, user, ts, tx_id, amount).drop("batch_rows")
    joined = rows.join(bursts, [user, "hour_bucket"], "left")
    flags = rules.rule_columns(F.col(amount), F.col("hour"), F.col("batch_velocity"),
                               F.col("batch_sum"))
    return (joined.withColumns(flags)
            .withColumn("fraud_reason",
                        rules.screening_reason(F.col("batch_velocity"), F.col("batch_sum"))))


SCREENED_COLUMNS = CLEAN_COLUMNS + [
    "hour", "is_high_risk_hr", "avg_amount", "avg_diff_ratio", "hour_bucket",
    "batch_velocity", "batch_sum", "target_fraud", "fraud_reason",
]


def screen(df: DataFrame) -> DataFrame:
    """Flagged transactions of a cleaned upload, one per transaction id.

    Adds the user's mean amount over the whole file and the ratio to it, keeps
    rows where at least one rule fires, and keeps per id the copy with the
    earliest time, then smallest amount, then smallest user.
    """
    flagged = screening_flags(df)
    means = df.groupBy("user_id").agg(F.avg("amount").alias("avg_amount"))
    out = (flagged.join(means, "user_id", "left")
           .withColumn("is_high_risk_hr", is_high_risk_hour(F.col("event_time")))
           .withColumn("avg_diff_ratio", F.try_divide(F.col("amount"), F.col("avg_amount")))
           .where(rules.any_rule())
           .withColumn("target_fraud", F.lit(1))
           .where(F.col("transaction_id").isNotNull())
           .select(*SCREENED_COLUMNS))
    order = (asc_nulls_last("event_time") + asc_nulls_last("amount")
             + asc_nulls_last("user_id"))
    return keep_first(out, ["transaction_id"], order)


def to_detections(screened: DataFrame) -> DataFrame:
    """Flagged rows in the history shape: tx_count_1h := batch_velocity, terminal_id 0."""
    return (screened.withColumn("tx_count_1h", F.col("batch_velocity").cast("int"))
            .withColumn("terminal_id", F.lit(0)))
