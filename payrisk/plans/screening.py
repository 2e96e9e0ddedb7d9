"""Jobs that screen an uploaded transaction file and log its detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import screening
from payrisk.session import job_folder, materialize
from payrisk.sources import sinks, tables

FLAG_COLUMNS = ["transaction_id", "user_id", "amount", "event_time", "hour", "hour_bucket",
                "batch_velocity", "batch_sum", "r1", "r2", "r3", "r4", "r5", "r6",
                "fraud_reason"]

DETECTION_COLUMNS = screening.SCREENED_COLUMNS + ["terminal_id"]


def upload_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Validated upload rows with parsed event times."""
    return screening.clean_upload(tables.uploads(spark, root))


def hourly_user_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's upload count and exact total per clock hour."""
    return screening.hourly_bursts(upload_cleaning(spark, root))


def screening_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """The six rules and the reason text on every cleaned upload row."""
    return screening.screening_flags(upload_cleaning(spark, root)).select(*FLAG_COLUMNS)


def upload_screening(spark: SparkSession, root: str, log_path: str | None = None,
                     upload_id: str = "uploads") -> DataFrame:
    """Each suspicious uploaded transaction once, with its reasons.

    The detections are also appended to the detections log (a new log under
    the checkpoint root when none is given).
    """
    log_path = log_path or job_folder(spark, "detections-log")
    screened = materialize(screening.screen(upload_cleaning(spark, root)), "screened-upload")
    sinks.append_batch(screening.to_detections(screened).select(*DETECTION_COLUMNS), log_path,
                       upload_id)
    return screened


def screen_and_log(df: DataFrame, log_path: str, upload_id: str) -> DataFrame:
    """Screen one uploaded file and append its detections to the log.

    The detections are written as the log partition of ``upload_id``; a rerun
    for the same upload replaces that partition only.  Returns the appended
    rows as read back from the log.
    """
    detected = screening.to_detections(screening.screen(screening.clean_upload(df)))
    sinks.append_batch(detected.select(*DETECTION_COLUMNS), log_path, upload_id)
    log = sinks.read_log(df.sparkSession, log_path)
    return log.where(F.col("batch") == upload_id).select(*DETECTION_COLUMNS)


def detections_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the upload's detections to a fresh detections log and return them."""
    log_path = job_folder(spark, "detections-log")
    return screen_and_log(tables.uploads(spark, root), log_path, "uploads")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

CLEANED_UPLOADS_CTE = r"""
WITH u AS (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS t FROM uploads),
c AS (
  SELECT transaction_id, user_id, amount,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
             THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
             THEN try_strptime(t, '%Y-%m-%d %H:%M')
           WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(t, '%d/%m/%Y %H:%M')
         END AS event_time,
         tx_count_1h, is_fraud, notes
  FROM u),
clean AS (SELECT * FROM c
          WHERE event_time IS NOT NULL AND amount IS NOT NULL AND user_id IS NOT NULL)"""

UPLOAD_CLEANING_SQL = CLEANED_UPLOADS_CTE + """
SELECT * FROM clean
"""

HOURLY_USER_BURSTS_SQL = CLEANED_UPLOADS_CTE + """
SELECT user_id, date_trunc('hour', event_time) AS hour_bucket,
       count(transaction_id) AS batch_velocity, count(*) AS batch_rows,
       sum(amount::DECIMAL(18,2))::DECIMAL(18,2) AS batch_sum
FROM clean GROUP BY ALL
"""

SCREENING_FLAGS_CTE = CLEANED_UPLOADS_CTE + """,
b AS (SELECT user_id, date_trunc('hour', event_time) AS hour_bucket,
             count(transaction_id) AS batch_velocity,
             sum(amount::DECIMAL(18,2))::DECIMAL(18,2) AS batch_sum
      FROM clean GROUP BY ALL),
f0 AS (
  SELECT clean.*, hour(event_time) AS hour, b.hour_bucket, b.batch_velocity, b.batch_sum
  FROM clean JOIN b ON clean.user_id = b.user_id
                   AND date_trunc('hour', clean.event_time) = b.hour_bucket),
f1 AS (
  SELECT *, batch_velocity > 5 AS r1, batch_sum > 2000 AS r2,
         amount < 5 AND batch_velocity > 1 AS r3,
         (hour >= 23 OR hour <= 5) AND (amount > 1000 OR batch_velocity > 2) AS r4,
         amount >= 900 AND amount < 1000 AS r5, amount > 4500 AS r6
  FROM f0),
flags AS (
  SELECT *, coalesce(nullif(concat_ws(', ',
           CASE WHEN r1 THEN 'High velocity (Batch: ' || batch_velocity || ' tx/hr)' END,
           CASE WHEN r2 THEN 'High aggregate volume (Batch: $' || batch_sum::VARCHAR || '/hr)' END,
           CASE WHEN r3 THEN 'Possible card testing' END,
           CASE WHEN r4 THEN 'Suspicious activity during high-risk hours' END,
           CASE WHEN r5 THEN 'Max limit avoidance (Structuring)' END,
           CASE WHEN r6 THEN 'High-value transaction (>$4.5k)' END), ''), 'Normal')
         AS fraud_reason
  FROM f1)"""

SCREENING_RULE_FLAGS_SQL = SCREENING_FLAGS_CTE + """
SELECT transaction_id, user_id, amount, event_time, hour, hour_bucket, batch_velocity,
       batch_sum, r1, r2, r3, r4, r5, r6, fraud_reason
FROM flags
"""

UPLOAD_SCREENING_SQL = SCREENING_FLAGS_CTE + """,
m AS (SELECT user_id, avg(amount) AS avg_amount FROM clean GROUP BY user_id),
s AS (
  SELECT transaction_id, flags.user_id, amount, event_time, tx_count_1h, is_fraud, notes, hour,
         CASE WHEN hour BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_high_risk_hr, avg_amount,
         CASE WHEN avg_amount = 0 THEN NULL ELSE amount / avg_amount END AS avg_diff_ratio,
         hour_bucket, batch_velocity, batch_sum, 1 AS target_fraud, fraud_reason
  FROM flags JOIN m ON flags.user_id = m.user_id
  WHERE (r1 OR r2 OR r3 OR r4 OR r5 OR r6) AND transaction_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY event_time NULLS LAST, amount NULLS LAST, user_id NULLS LAST,
               tx_count_1h NULLS FIRST, is_fraud NULLS FIRST, notes NULLS FIRST) AS rn
  FROM s)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""
