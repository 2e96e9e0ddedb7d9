"""Jobs of the daily retraining flow, stage by stage."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import training
from payrisk.operators.dedupe import asc_nulls_last, keep_first
from payrisk.plans.history import transaction_dedupe
from payrisk.session import job_folder, materialize
from payrisk.sources import feedback as fb
from payrisk.sources import sinks, tables

AS_OF = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)

FETCH_COLUMNS = (["transaction_id", "source", "user_id", "amount", "terminal_id", "timestamp",
                  "tx_count_1h", "target_fraud"]
                 + [c for c in fb.SNAPSHOT_OUTPUT if c != "tx_count_1h"])


def feedback_window_read(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return fb.read_window(tables.feedback(spark, root), as_of)


def feature_snapshot_expand(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.feedback(spark, root).select(
        "transaction_id", "amount", F.col("is_fraud").cast("int").alias("target_fraud"),
        "features_json", "scored_at")
    return fb.expand_snapshot(rows)


def training_data_fetch(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                        out: str | None = None) -> DataFrame:
    """History plus the week's feedback, one row per id, history winning.

    The result replaces the stored training history at ``out`` (a new folder
    under the checkpoint root when not given) and is read back from it.
    """
    out = out or job_folder(spark, "training-history")
    sinks.write_dataset(merged_training_rows(spark, root, as_of), out)
    return spark.read.parquet(out)


def merged_training_rows(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    hist = tables.history(spark, root).where(F.col("transaction_id").isNotNull())
    hist = hist.select("transaction_id", F.lit("history").alias("source"), "user_id", "amount",
                       "terminal_id", "timestamp", F.col("tx_count_1h").cast("double"),
                       "target_fraud",
                       *[F.lit(None).cast("double").alias(c) for c in fb.SNAPSHOT_OUTPUT
                         if c != "tx_count_1h"])
    recent = fb.expand_snapshot(fb.read_window(tables.feedback(spark, root), as_of))
    recent = recent.select("transaction_id", F.lit("feedback").alias("source"),
                           F.lit(None).cast("long").alias("user_id"), "amount",
                           F.lit(None).cast("long").alias("terminal_id"),
                           F.lit(None).cast("timestamp").alias("timestamp"), "tx_count_1h",
                           "target_fraud",
                           *[c for c in fb.SNAPSHOT_OUTPUT if c != "tx_count_1h"])
    both = hist.unionByName(recent).where(F.col("transaction_id").isNotNull())
    order = ([F.col("source") != "history"] + asc_nulls_last("timestamp")
             + asc_nulls_last("amount") + asc_nulls_last("user_id"))
    return keep_first(both, ["transaction_id"], order).select(*FETCH_COLUMNS)


def training_feature_build(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                           out: str | None = None) -> DataFrame:
    """The 14 features and the label per transaction, written as one dataset."""
    out = out or job_folder(spark, "training-features")
    sinks.write_dataset(training.training_features(stored_training_rows(spark, root, as_of)), out)
    return spark.read.parquet(out)


def stored_training_rows(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The merged rows, written once: the features read them several times."""
    return materialize(merged_training_rows(spark, root, as_of), "merged-rows")


def split_merged_rows(fetched: DataFrame) -> DataFrame:
    """Features of the merged rows with their position in time order."""
    feats = materialize(training.training_features(fetched), "merged-features")
    return training.chronological_split(feats, fetched)


def split_rows(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return split_merged_rows(stored_training_rows(spark, root, as_of))


def chronological_split(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                        out: str | None = None) -> DataFrame:
    """Positions in time order; the train and test sets are written as datasets."""
    out = out or job_folder(spark, "split")
    rows = materialize(split_rows(spark, root, as_of), "split-rows")
    sinks.write_dataset(rows.where(F.col("split") == "train"), os.path.join(out, "train"))
    sinks.write_dataset(rows.where(F.col("split") == "test"), os.path.join(out, "test"))
    return rows.select("transaction_id", "position", "split")


def robust_amount_scaler(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                         out: str | None = None) -> DataFrame:
    """Median and IQR of training amounts, stored as the bundle's scaler parameters."""
    out = out or job_folder(spark, "scaler")
    train = split_rows(spark, root, as_of).where(F.col("split") == "train")
    sinks.write_dataset(training.fit_robust_scaler(train).coalesce(1), out, fmt="json")
    return spark.read.schema("n bigint, median double, q1 double, q3 double, iqr double").json(out)


def class_weights(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    train = split_rows(spark, root, as_of).where(F.col("split") == "train")
    return training.class_weights(train)


def label_balance(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows, frauds and normals in the history, the week's feedback and the merged set."""
    parts = [
        transaction_dedupe(spark, root).select(F.lit("history").alias("dataset"), "target_fraud"),
        feedback_window_read(spark, root, as_of).select(F.lit("feedback").alias("dataset"),
                                                        "target_fraud"),
        merged_training_rows(spark, root, as_of).select(F.lit("merged").alias("dataset"),
                                                        "target_fraud"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (rows.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("target_fraud") == 1).alias("fraud"),
                 F.count_if(F.col("target_fraud") == 0).alias("normal")))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

FEEDBACK_WINDOW_READ_SQL = """
SELECT transaction_id, amount, is_fraud::INTEGER AS target_fraud, features_json,
       timezone('UTC', scored_at) AS scored_at
FROM feedback_labels
WHERE scored_at >= TIMESTAMPTZ '2025-06-09 00:00:00+00'
"""

SNAPSHOT_KEY_SQL = """
  (SELECT CASE WHEN json_type(j, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN (j ->> ('$."' || k || '"'))::DOUBLE END
   FROM (SELECT list_filter(json_keys(j), lambda x: lower(x) = '{name}')[1] AS k))"""

TRAINING_FETCH_CTE = """
WITH fb AS (
  SELECT transaction_id, amount, is_fraud::INTEGER AS target_fraud,
         CASE WHEN json_valid(features_json) AND json_type(features_json) = 'OBJECT'
              THEN features_json END AS j
  FROM feedback_labels WHERE scored_at >= TIMESTAMPTZ '2025-06-09 00:00:00+00'),
fbx AS (SELECT transaction_id, amount, target_fraud, """ + ",\n".join(
    SNAPSHOT_KEY_SQL.format(name=c) + f" AS {c}" for c in fb.SNAPSHOT_OUTPUT) + """
        FROM fb),
hist AS (
  SELECT transaction_id, 'history' AS source, user_id, amount, terminal_id,
         timezone('UTC', "timestamp") AS "timestamp", tx_count_1h::DOUBLE AS tx_count_1h,
         target_fraud, """ + ", ".join(f"NULL::DOUBLE AS {c}" for c in fb.SNAPSHOT_OUTPUT
                                     if c != "tx_count_1h") + """
  FROM tx_history),
fbr AS (
  SELECT transaction_id, 'feedback' AS source, NULL::BIGINT AS user_id, amount,
         NULL::BIGINT AS terminal_id, NULL::TIMESTAMP AS "timestamp", tx_count_1h,
         target_fraud, """ + ", ".join(c for c in fb.SNAPSHOT_OUTPUT if c != "tx_count_1h") + """
  FROM fbx),
allrows AS (SELECT * FROM hist UNION ALL SELECT * FROM fbr),
fetched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY source <> 'history', "timestamp" NULLS LAST, amount NULLS LAST,
                 user_id NULLS LAST, terminal_id NULLS FIRST, tx_count_1h NULLS FIRST,
                 target_fraud NULLS FIRST) AS rn
    FROM allrows WHERE transaction_id IS NOT NULL)
  WHERE rn = 1)"""

TRAINING_DATA_FETCH_SQL = TRAINING_FETCH_CTE + """
SELECT * FROM fetched
"""

TRAINING_FEATURES_CTE = TRAINING_FETCH_CTE + """,
prof AS (SELECT user_id, avg(amount) AS m, coalesce(stddev_samp(amount), 0) AS s FROM fetched
         WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id),
term AS (SELECT terminal_id, avg(target_fraud) AS r FROM fetched
         WHERE terminal_id IS NOT NULL GROUP BY terminal_id),
run AS (SELECT transaction_id,
               row_number() OVER w AS c,
               sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
        FROM fetched WHERE user_id IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, transaction_id)),
feats AS (
  SELECT f.transaction_id, f."timestamp",
         coalesce(f.amount, 0) AS amount,
         coalesce(sin(2 * pi() * hour(f."timestamp") / 24), 0) AS hour_sin,
         coalesce(cos(2 * pi() * hour(f."timestamp") / 24), 0) AS hour_cos,
         coalesce(isodow(f."timestamp") - 1, 0) AS day_of_week,
         coalesce(CASE WHEN isodow(f."timestamp") >= 6 THEN 1 ELSE 0 END, 0) AS is_weekend,
         CASE WHEN f.user_id IS NULL THEN 0 ELSE run.c END AS tx_count_1h,
         CASE WHEN f.user_id IS NULL THEN 0 ELSE run.c END AS tx_count_24h,
         CASE WHEN f.user_id IS NULL OR f.amount IS NULL THEN 0 ELSE run.s END AS amount_last_1h,
         CASE WHEN f.user_id IS NULL THEN 0 ELSE coalesce(prof.m, 0) END AS user_amount_mean,
         CASE WHEN f.user_id IS NULL THEN 0 ELSE coalesce(prof.s, 0) END AS user_amount_std,
         coalesce(CASE WHEN f.user_id IS NOT NULL THEN (f.amount - coalesce(prof.m, 0))
                       / (coalesce(prof.s, 0) + 0.000001) END, 0) AS amount_z_score,
         coalesce(CASE WHEN f.user_id IS NOT NULL THEN f.amount
                       / (coalesce(prof.m, 0) + 0.000001) END, 0) AS avg_diff_ratio,
         coalesce(term.r, 0) AS terminal_fraud_rate,
         coalesce(CASE WHEN f.user_id IS NOT NULL THEN f.amount * run.c END, 0)
           AS amount_x_tx_count,
         f.target_fraud AS label
  FROM fetched f LEFT JOIN prof USING (user_id) LEFT JOIN term USING (terminal_id)
       LEFT JOIN run USING (transaction_id)),
split AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" NULLS LAST, transaction_id) AS position,
         count(*) OVER () AS n
  FROM feats),
marked AS (SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
           FROM split)"""

TRAINING_FEATURE_BUILD_SQL = TRAINING_FEATURES_CTE + """
SELECT * EXCLUDE ("timestamp", position, n, split) FROM marked
"""

CHRONOLOGICAL_SPLIT_SQL = TRAINING_FEATURES_CTE + """
SELECT transaction_id, position, split FROM marked
"""

ROBUST_AMOUNT_SCALER_SQL = TRAINING_FEATURES_CTE + """,
q AS (SELECT count(amount) AS n, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
      FROM marked WHERE split = 'train')
SELECT n, median, q1, q3, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS iqr FROM q
"""

CLASS_WEIGHTS_SQL = TRAINING_FEATURES_CTE + """,
c AS (SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM marked WHERE split = 'train')
SELECT 'ratio' AS mode, 1 AS label, pos AS rows,
       CASE WHEN pos = 0 THEN 1.0 ELSE neg::DOUBLE / pos END AS weight FROM c
UNION ALL SELECT 'ratio', 0, neg, 1.0 FROM c
UNION ALL SELECT 'balanced', 1, pos, CASE WHEN pos > 0 THEN (pos + neg)::DOUBLE / (2 * pos) END
          FROM c
UNION ALL SELECT 'balanced', 0, neg, CASE WHEN neg > 0 THEN (pos + neg)::DOUBLE / (2 * neg) END
          FROM c
"""

LABEL_BALANCE_SQL = TRAINING_FETCH_CTE + """,
dedup AS (
  SELECT target_fraud FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY "timestamp" NULLS LAST, amount NULLS LAST,
                                          user_id NULLS LAST) AS rn
    FROM tx_history) WHERE rn = 1),
parts AS (SELECT 'history' AS dataset, target_fraud FROM dedup
          UNION ALL SELECT 'feedback', target_fraud FROM fb
          UNION ALL SELECT 'merged', target_fraud FROM fetched)
SELECT dataset, count(*) AS rows, count(*) FILTER (WHERE target_fraud = 1) AS fraud,
       count(*) FILTER (WHERE target_fraud = 0) AS normal
FROM parts GROUP BY dataset
"""
