"""Jobs that put labels confirmed by people to use: a corrected history, and terminals where cards are copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.operators.dedupe import keep_first
from payrisk.plans import live
from payrisk.plans.history import transaction_dedupe
from payrisk.session import job_folder, materialize
from payrisk.sources import sinks, tables

HISTORY_COLUMNS = ["transaction_id", "user_id", "amount", "terminal_id", "timestamp", "tx_count_1h", "target_fraud"]
# How long after a visit a fraud elsewhere still counts against the terminal.
SUSPECT_HOURS = 168


def merge_labels(history: DataFrame, feedback: DataFrame, payments: DataFrame) -> DataFrame:
    """The history with confirmed labels, and a ``change`` for each row.

    Known payments take the confirmed label (``relabelled`` if that differs, else ``unchanged``).  Others are
    ``added`` when ``payments`` has them.  Rows of ``feedback`` without ``confirmed_fraud`` say nothing; of several
    confirmations of one payment the latest counts.  ``history`` and ``payments`` hold each id once.
    """
    latest = [F.col("confirmed_at").isNull(), -F.unix_micros("confirmed_at"), -F.col("id")]
    labels = keep_first(feedback.where(F.col("confirmed_fraud").isNotNull())
                        .select("transaction_id", "id", "confirmed_at", F.col("amount").alias("paid"),
                                F.col("confirmed_fraud").cast("int").alias("confirmed")), ["transaction_id"], latest)
    known = history.select(*HISTORY_COLUMNS).join(labels.select("transaction_id", "confirmed"), "transaction_id", "left")
    changed = F.col("confirmed").isNotNull() & ~F.col("confirmed").eqNullSafe(F.col("target_fraud"))
    known = (known.withColumn("change", F.when(changed, "relabelled").otherwise("unchanged"))
             .withColumn("target_fraud", F.coalesce("confirmed", F.col("target_fraud").cast("int"))))
    added = (labels.join(history.select("transaction_id"), "transaction_id", "left_anti")
             .join(payments.select("transaction_id", "user_id", "terminal_id", "event_time"), "transaction_id")
             .select("transaction_id", "user_id", F.col("paid").alias("amount"), "terminal_id",
                     F.col("event_time").alias("timestamp"), F.lit(None).cast("int").alias("tx_count_1h"),
                     F.col("confirmed").alias("target_fraud"), F.lit("added").alias("change")))
    return known.select(*HISTORY_COLUMNS, "change").unionByName(added)


def confirmed_label_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Correct the payment history by confirmed labels and write it to ``out`` for the next retraining.

    Without ``out`` the table goes to a new folder under the checkpoint root.
    """
    out = out or job_folder(spark, "confirmed-history")
    merged = merge_labels(transaction_dedupe(spark, root), tables.feedback(spark, root),
                          live.redelivery_dedupe(spark, root))
    sinks.write_dataset(merged, out)
    return spark.read.parquet(out)


def victims_by_terminal(rows: DataFrame, hours: int = SUSPECT_HOURS) -> DataFrame:
    """Visitors of each terminal, and how many of them met fraud at another one within ``hours`` of a visit.

    Each visit needs the holder's next fraud at any other terminal.  It follows from two values carried back in time:
    the next fraud, and the next one at another terminal than that.  A window covers one holder and one
    period of ``hours`` with the frauds of the period after it, so a busy holder spreads over tasks and every row
    is passed once.  Rows without holder, terminal or time are left out.
    """
    span = hours * 3_600_000_000
    rows = (rows.where("user_id is not null and terminal_id is not null and timestamp is not null")
            .select("user_id", "terminal_id", F.unix_micros("timestamp").alias("at"), "target_fraud"))
    period = F.floor(F.col("at") / F.lit(span))
    visits = (rows.where("target_fraud = 0").select("user_id", "terminal_id", "at").distinct()
              .withColumn("period", period))
    frauds = (rows.where("target_fraud = 1").groupBy("user_id", "at")
              .agg(F.min("terminal_id").alias("low"), F.max("terminal_id").alias("high"))
              .withColumn("period", F.explode(F.array(period, period - 1))))

    back = Window.partitionBy("user_id", "period").orderBy(F.col("at").desc())
    following = F.lag(F.struct("at", "low", "high")).over(back)
    elsewhere = (F.when(F.col("low") != F.col("high"), F.col("at"))
                 .when((F.col("next.low") != F.col("low")) | (F.col("next.high") != F.col("low")), F.col("next.at")))
    frauds = (frauds.withColumn("next", following).withColumn("elsewhere", elsewhere)
              .withColumn("elsewhere", F.last("elsewhere", ignorenulls=True)
                          .over(back.rowsBetween(Window.unboundedPreceding, 0)))
              .select("user_id", "period", "at", F.struct("at", "low", "elsewhere").alias("fraud")))

    # Visits come before frauds of the same instant: only later frauds count.
    order = (Window.partitionBy("user_id", "period").orderBy(F.col("at").desc(), F.col("fraud").isNotNull())
             .rowsBetween(Window.unboundedPreceding, 0))
    met = (visits.unionByName(frauds, allowMissingColumns=True)
           .withColumn("ahead", F.last("fraud", ignorenulls=True).over(order))
           .where(F.col("terminal_id").isNotNull()))
    fraud_at = F.when(F.col("terminal_id") != F.col("ahead.low"), F.col("ahead.at")).otherwise(F.col("ahead.elsewhere"))
    return (met.withColumn("victim", F.coalesce(fraud_at - F.col("at") <= span, F.lit(False)))
            .groupBy("terminal_id", "user_id").agg(F.max("victim").alias("victim"))
            .groupBy("terminal_id").agg(F.count("*").alias("visitors"), F.count_if("victim").alias("victims")))


def compromised_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminals whose visitors suffer fraud elsewhere within a week, compared with all terminals (``lift``)."""
    counts = materialize(victims_by_terminal(transaction_dedupe(spark, root)), "terminal-victims")
    total = counts.agg(F.sum("victims").alias("victims"), F.sum("visitors").alias("visitors")).first()
    rate = F.col("victims") / F.col("visitors")
    lift = rate / F.lit(total.victims / total.visitors) if total.victims else F.lit(0.0)
    return counts.select("terminal_id", "visitors", "victims", rate.alias("victim_rate"), lift.alias("lift"))


# Reference SQL (DuckDB, tables as views under their names) for the job above.

COMPROMISED_TERMINALS_SQL = """
WITH h AS (SELECT DISTINCT ON (transaction_id) * FROM tx_history
           ORDER BY transaction_id, timestamp NULLS LAST, amount NULLS LAST, user_id NULLS LAST),
r AS (SELECT * FROM h WHERE user_id IS NOT NULL AND terminal_id IS NOT NULL AND timestamp IS NOT NULL),
v AS (SELECT terminal_id, user_id,
             bool_or(EXISTS (SELECT 1 FROM r f WHERE f.target_fraud = 1 AND f.user_id = r.user_id
                             AND f.terminal_id <> r.terminal_id AND f.timestamp > r.timestamp
                             AND f.timestamp <= r.timestamp + INTERVAL 168 HOUR)) AS victim
      FROM r WHERE target_fraud = 0 GROUP BY ALL),
t AS (SELECT terminal_id, count(*) AS visitors, count(*) FILTER (victim) AS victims FROM v GROUP BY ALL)
SELECT *, victims / visitors AS victim_rate,
       coalesce((victims / visitors) / nullif(sum(victims) OVER () / sum(visitors) OVER (), 0), 0) AS lift
FROM t"""
