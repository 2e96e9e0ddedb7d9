"""Jobs that evaluate stored scores and verdicts against confirmed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import metrics
from payrisk.sources import tables


def evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feedback rows with a stored score and a confirmed label."""
    fb = tables.feedback(spark, root)
    return (fb.where(F.col("fraud_score").isNotNull() & F.col("confirmed_fraud").isNotNull())
            .select(F.col("fraud_score").alias("score"),
                    F.col("confirmed_fraud").cast("int").alias("label")))


def f2_threshold_search(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_table(evaluation_rows(spark, root)).select(
        "threshold", "tp", "fp", "fn", "precision", "recall", "f2", "is_best")


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics_at(metrics.threshold_table(evaluation_rows(spark, root)))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(evaluation_rows(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_precision(evaluation_rows(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.binned_roc_auc(evaluation_rows(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    fb = tables.feedback(spark, root).where(F.col("confirmed_fraud").isNotNull())
    rows = fb.select(F.col("confirmed_fraud").cast("int").alias("truth"),
                     F.col("is_fraud").cast("int").alias("prediction"))
    return metrics.classification_report(rows)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

EVALUATION_ROWS_CTE = """
WITH e AS (SELECT fraud_score AS score, confirmed_fraud::INTEGER AS label FROM feedback_labels
           WHERE fraud_score IS NOT NULL AND confirmed_fraud IS NOT NULL)"""

THRESHOLD_TABLE_CTE = EVALUATION_ROWS_CTE + """,
g AS (SELECT i::DOUBLE / 100 AS threshold FROM range(10, 70) r(i)),
c AS (
  SELECT threshold,
         (SELECT count(*) FROM e WHERE label = 1 AND score >= threshold) AS tp,
         (SELECT count(*) FROM e WHERE label = 0 AND score >= threshold) AS fp,
         (SELECT count(*) FROM e WHERE label = 1 AND score < threshold) AS fn,
         (SELECT count(*) FROM e WHERE label = 0 AND score < threshold) AS tn
  FROM g),
m AS (
  SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
            coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall
  FROM c),
t AS (
  SELECT *, coalesce(5 * precision * recall / nullif(4 * precision + recall, 0), 0) AS f2
  FROM m),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY f2 DESC, threshold ASC) = 1 AS is_best FROM t)"""

F2_THRESHOLD_SEARCH_SQL = THRESHOLD_TABLE_CTE + """
SELECT threshold, tp, fp, fn, precision, recall, f2, is_best FROM ranked
"""

THRESHOLD_METRICS_SQL = THRESHOLD_TABLE_CTE + """
SELECT threshold, tp, fp, fn, tn,
       coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, f2,
       5 * fp + 100 * fn AS cost, recall > 0.9 AND precision > 0.8 AS gate
FROM ranked WHERE is_best
"""

ROC_AUC_SQL = EVALUATION_ROWS_CTE + """,
n AS (SELECT count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives FROM e),
w AS (SELECT sum((SELECT count(*) FROM e q WHERE q.label = 0 AND q.score < p.score)
                 + 0.5 * (SELECT count(*) FROM e q WHERE q.label = 0 AND q.score = p.score))
             AS wins
      FROM e p WHERE p.label = 1)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (SELECT wins FROM w) / (positives * negatives) END AS roc_auc
FROM n
"""

AVERAGE_PRECISION_SQL = EVALUATION_ROWS_CTE + """,
s AS (SELECT score AS s, count(*) FILTER (WHERE label = 1) AS pos FROM e GROUP BY score),
k AS (SELECT s, pos,
             (SELECT count(*) FROM e WHERE label = 1 AND score >= s) AS tp,
             (SELECT count(*) FROM e WHERE label = 0 AND score >= s) AS fp
      FROM s),
n AS (SELECT count(*) FILTER (WHERE label = 1) AS positives FROM e)
SELECT positives,
       CASE WHEN positives > 0
            THEN (SELECT sum(pos * tp::DOUBLE / (tp + fp)) FROM k WHERE pos > 0) / positives
       END AS pr_auc
FROM n
"""

CLASSIFICATION_REPORT_SQL = """
WITH r AS (SELECT confirmed_fraud::INTEGER AS t, is_fraud::INTEGER AS p FROM feedback_labels
           WHERE confirmed_fraud IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE t = 0 AND p = 0) AS n00,
             count(*) FILTER (WHERE t = 0 AND p = 1) AS n01,
             count(*) FILTER (WHERE t = 1 AND p = 0) AS n10,
             count(*) FILTER (WHERE t = 1 AND p = 1) AS n11, count(*) AS n FROM r),
k AS (SELECT *,
        coalesce(n00::DOUBLE / nullif(n00 + n10, 0), 0) AS p0,
        coalesce(n00::DOUBLE / nullif(n00 + n01, 0), 0) AS r0,
        coalesce(n11::DOUBLE / nullif(n11 + n01, 0), 0) AS p1,
        coalesce(n11::DOUBLE / nullif(n10 + n11, 0), 0) AS r1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
                coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
                coalesce((n00 + n01)::DOUBLE / nullif(n, 0), 0) AS w0,
                coalesce((n10 + n11)::DOUBLE / nullif(n, 0), 0) AS w1 FROM k)
SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, n00 + n01 AS support,
       n00 AS pred_0, n01 AS pred_1 FROM f
UNION ALL SELECT '1', p1, r1, f1, n10 + n11, n10, n11 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((n00 + n11)::DOUBLE / nullif(n, 0), 0), n,
                 NULL, NULL FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, NULL, NULL FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n,
                 NULL, NULL FROM f
"""
