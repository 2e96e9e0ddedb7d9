"""Jobs over the labelled payment history: features, profiles, rule backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import temporal
from payrisk.functions.rules import any_rule
from payrisk.operators import profiles, velocity
from payrisk.operators.dedupe import asc_nulls_last, keep_first
from payrisk.operators.screening import screening_flags
from payrisk.sources import tables


def distinct_history(spark: SparkSession, root: str, *required: str) -> DataFrame:
    """History with identical repeated rows once and the given columns non-NULL."""
    h = tables.history(spark, root)
    for c in required:
        h = h.where(F.col(c).isNotNull())
    return h.dropDuplicates()


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of every timed history row (repeats kept)."""
    h = tables.history(spark, root).where(F.col("timestamp").isNotNull())
    ts = F.col("timestamp")
    return h.select(
        "transaction_id", "user_id", "timestamp",
        temporal.hour_of_day(ts).alias("hour"),
        temporal.day_of_week(ts).alias("day_of_week"),
        temporal.is_weekend(ts).alias("is_weekend"),
        temporal.hour_sin(ts).alias("hour_sin"),
        temporal.hour_cos(ts).alias("hour_cos"),
        temporal.is_high_risk_hour(ts).alias("is_high_risk_hr"),
    )


def user_amount_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's count, mean and sample standard deviation of amounts."""
    return profiles.user_profiles(distinct_history(spark, root, "user_id", "amount"))


def amount_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How far each amount departs from its holder's profile."""
    rows = distinct_history(spark, root, "user_id", "amount")
    prof = profiles.user_profiles(rows)
    return (profiles.deviation_features(rows, prof)
            .select("transaction_id", "user_id", "amount", "user_amount_mean",
                    "user_amount_std", "amount_z_score", "avg_diff_ratio"))


def trailing_hour_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Trailing one-hour and one-day count and total of each holder's payments."""
    rows = distinct_history(spark, root, "user_id", "timestamp", "amount")
    out = velocity.trailing_velocity(rows)
    return out.select(
        "transaction_id", "user_id", "timestamp", "amount",
        F.col("tx_count_1h").cast("long").alias("tx_count_1h"),
        F.col("amount_sum_1h").alias("hourly_sum"),
        F.col("tx_count_24h").cast("long").alias("tx_count_24h"),
        F.col("amount_sum_24h").alias("amount_last_24h"),
    )


def cumulative_user_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime running count and amount per holder (the training velocity)."""
    rows = distinct_history(spark, root, "user_id", "timestamp", "amount")
    out = velocity.running_totals(rows, ["timestamp", "transaction_id", "amount"])
    return out.select(
        "transaction_id", "user_id", "timestamp", "amount",
        F.col("running_count").alias("tx_count_1h"),
        F.col("running_count").alias("tx_count_24h"),
        F.col("running_amount").alias("amount_last_1h"),
    )


def terminal_fraud_rates(spark: SparkSession, root: str) -> DataFrame:
    """Historical fraud rate of each terminal."""
    return profiles.terminal_fraud_rates(distinct_history(spark, root, "terminal_id"))


def transaction_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One history row per transaction id: the earliest version."""
    h = tables.history(spark, root)
    order = (asc_nulls_last("timestamp") + asc_nulls_last("amount")
             + asc_nulls_last("user_id"))
    return keep_first(h, ["transaction_id"], order)


def approx_user_amount_quantiles(spark: SparkSession, root: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per-holder amount quartiles within a rank error of ``1 / accuracy``.

    ``percentile_approx`` keeps a bounded sketch per holder and merges sketches
    map-side, so a hot holder never collects its amounts in one place.
    """
    rows = distinct_history(spark, root, "user_id", "amount")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("user_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


RULE_NAMES = ["r1", "r2", "r3", "r4", "r5", "r6"]


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How many history rows each screening rule flags, with precision and recall."""
    rows = distinct_history(spark, root, "user_id", "timestamp", "amount")
    flags = screening_flags(rows, user="user_id", ts="timestamp")
    flags = flags.withColumn("any", any_rule())
    fraud = F.col("target_fraud") == 1
    aggs = [F.count_if(fraud).alias("frauds")]
    for r in RULE_NAMES + ["any"]:
        aggs.append(F.count_if(F.col(r)).alias(f"{r}_flagged"))
        aggs.append(F.count_if(F.col(r) & fraud).alias(f"{r}_ff"))
    totals = flags.agg(*aggs)
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_flagged").alias("flagged"),
                 F.col(f"{r}_ff").alias("flagged_fraud"))
        for r in RULE_NAMES + ["any"]]))
    return (totals.select("frauds", per_rule.alias("x"))
            .select("x.rule", "x.flagged", "x.flagged_fraud", "frauds")
            .withColumn("precision", F.coalesce(
                F.try_divide(F.col("flagged_fraud").cast("double"), F.col("flagged")), F.lit(0.0)))
            .withColumn("recall", F.coalesce(
                F.try_divide(F.col("flagged_fraud").cast("double"), F.col("frauds")), F.lit(0.0)))
            .drop("frauds"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with it.

DISTINCT_HISTORY_CTE = """
WITH h AS (
  SELECT DISTINCT transaction_id, user_id, amount, terminal_id,
         timezone('UTC', "timestamp") AS ts, tx_count_1h, target_fraud
  FROM tx_history
)"""

USER_AMOUNT_PROFILES_SQL = DISTINCT_HISTORY_CTE + """
SELECT user_id, count(*) AS tx_count, avg(amount) AS user_amount_mean,
       stddev_samp(amount) AS user_amount_std
FROM h WHERE user_id IS NOT NULL AND amount IS NOT NULL
GROUP BY user_id
"""

AMOUNT_DEVIATION_SQL = DISTINCT_HISTORY_CTE + """,
r AS (SELECT * FROM h WHERE user_id IS NOT NULL AND amount IS NOT NULL),
p AS (SELECT user_id, avg(amount) AS m, coalesce(stddev_samp(amount), 0) AS s
      FROM r GROUP BY user_id)
SELECT transaction_id, user_id, amount, m AS user_amount_mean, s AS user_amount_std,
       (amount - m) / (s + 0.000001) AS amount_z_score,
       amount / (m + 0.000001) AS avg_diff_ratio
FROM r JOIN p USING (user_id)
"""

TEMPORAL_FEATURES_SQL = """
SELECT transaction_id, user_id, timezone('UTC', "timestamp") AS "timestamp",
       hour(t) AS hour, isodow(t) - 1 AS day_of_week,
       CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(t) / 24) AS hour_sin, cos(2 * pi() * hour(t) / 24) AS hour_cos,
       CASE WHEN hour(t) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_high_risk_hr
FROM (SELECT *, timezone('UTC', "timestamp") AS t FROM tx_history WHERE "timestamp" IS NOT NULL)
"""

TRAILING_HOUR_VELOCITY_SQL = DISTINCT_HISTORY_CTE + """,
r AS (SELECT *, epoch_us(ts) AS us FROM h
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL)
SELECT transaction_id, user_id, ts AS "timestamp", amount,
       count(*) OVER w1 AS tx_count_1h, sum(amount) OVER w1 AS hourly_sum,
       count(*) OVER w24 AS tx_count_24h, sum(amount) OVER w24 AS amount_last_24h
FROM r
WINDOW w1 AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       w24 AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_USER_VELOCITY_SQL = DISTINCT_HISTORY_CTE + """,
r AS (SELECT * FROM h WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL)
SELECT transaction_id, user_id, ts AS "timestamp", amount,
       row_number() OVER w AS tx_count_1h, row_number() OVER w AS tx_count_24h,
       sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount_last_1h
FROM r
WINDOW w AS (PARTITION BY user_id ORDER BY ts, transaction_id, amount)
"""

TERMINAL_FRAUD_RATES_SQL = DISTINCT_HISTORY_CTE + """
SELECT terminal_id, count(*) AS tx_count,
       count(*) FILTER (WHERE target_fraud = 1) AS fraud_count,
       (count(*) FILTER (WHERE target_fraud = 1))::DOUBLE / count(*) AS terminal_fraud_rate
FROM h WHERE terminal_id IS NOT NULL
GROUP BY terminal_id
"""

TRANSACTION_DEDUPE_SQL = """
SELECT transaction_id, user_id, amount, terminal_id, "timestamp", tx_count_1h, target_fraud
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY "timestamp" NULLS LAST, amount NULLS LAST, user_id NULLS LAST,
               terminal_id NULLS FIRST, tx_count_1h NULLS FIRST, target_fraud NULLS FIRST) AS rn
  FROM tx_history)
WHERE rn = 1
"""

RULE_BACKTEST_SQL = DISTINCT_HISTORY_CTE + """,
r AS (SELECT * FROM h WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT user_id, date_trunc('hour', ts) AS hb, count(transaction_id) AS bv,
             sum(amount::DECIMAL(18,2)) AS bs
      FROM r GROUP BY ALL),
f AS (
  SELECT r.target_fraud,
         b.bv > 5 AS r1, b.bs > 2000 AS r2, r.amount < 5 AND b.bv > 1 AS r3,
         (hour(r.ts) >= 23 OR hour(r.ts) <= 5) AND (r.amount > 1000 OR b.bv > 2) AS r4,
         r.amount >= 900 AND r.amount < 1000 AS r5, r.amount > 4500 AS r6
  FROM r JOIN b ON r.user_id = b.user_id AND date_trunc('hour', r.ts) = b.hb),
g AS (SELECT *, r1 OR r2 OR r3 OR r4 OR r5 OR r6 AS "any" FROM f),
u AS (
  UNPIVOT g ON r1, r2, r3, r4, r5, r6, "any" INTO NAME rule VALUE fired)
SELECT rule, count(*) FILTER (WHERE fired) AS flagged,
       count(*) FILTER (WHERE fired AND target_fraud = 1) AS flagged_fraud,
       coalesce((count(*) FILTER (WHERE fired AND target_fraud = 1))::DOUBLE
                / nullif(count(*) FILTER (WHERE fired), 0), 0) AS precision,
       coalesce((count(*) FILTER (WHERE fired AND target_fraud = 1))::DOUBLE
                / nullif(count(*) FILTER (WHERE target_fraud = 1), 0), 0) AS recall
FROM u GROUP BY rule
"""
