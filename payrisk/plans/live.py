"""Jobs over the live payment topic, run as batch over the topic table.

The chain is: parse and admit messages, drop redeliveries (first arrival
wins), drop late rows, add trailing velocity, build the serving features,
score with the tree ensemble, add travel and entity checks, then derive the
verdict and its dashboard views.  Every stage adds columns to the same rows,
so the verdict needs no joins on ``transaction_id`` between stages.
The streaming module runs the same stages continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk import config
from payrisk.functions import temporal
from payrisk.operators import entities, explain, profiles, travel, trees, velocity, verdicts, views
from payrisk.operators.dedupe import asc_nulls_last, keep_first
from payrisk.plans.history import distinct_history
from payrisk.session import job_folder, materialize
from payrisk.sources import messages as msg
from payrisk.sources import sinks, tables

LATENESS_SECONDS = 60

VELOCITY_COLUMNS = ["transaction_id", "user_id", "event_time", "arrival_ts", "amount",
                    "tx_count_1h", "amount_last_1h", "tx_count_24h", "amount_last_24h"]

SERVING_COLUMNS = ["transaction_id"] + config.MODEL_FEATURES


def message_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message as typed payload columns."""
    return msg.parse_messages(tables.messages(spark, root)).select(*msg.PARSED_COLUMNS)


def accepted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the gateway admits (redeliveries included)."""
    return msg.admit(tables.messages(spark, root))[0]


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages the gateway refuses, with the reason."""
    return msg.admit(tables.messages(spark, root))[1]


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per transaction id: the copy that arrived first."""
    order = (asc_nulls_last("arrival_ts") + asc_nulls_last("topic_partition")
             + asc_nulls_last("topic_offset"))
    return keep_first(accepted, ["transaction_id"], order)


def redelivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return first_arrivals(accepted_messages(spark, root)).select(
        "transaction_id", "topic_partition", "topic_offset", "arrival_ts", "user_id", "amount",
        "event_time", "timestamp_text", "lat", "lon", "ip_address", "device_id", "merchant_id",
        "terminal_id")


def on_time(deduped: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Rows that can be scored: holder, time and amount present, not late."""
    limit = F.col("event_time") + F.make_dt_interval(secs=F.lit(lateness_seconds))
    return deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                         & F.col("amount").isNotNull() & (F.col("arrival_ts") <= limit))


def scoring_input(spark: SparkSession, root: str) -> DataFrame:
    return on_time(first_arrivals(accepted_messages(spark, root)))


def add_trailing_velocity(rows: DataFrame) -> DataFrame:
    out = velocity.trailing_velocity(rows, ts="event_time")
    return (out.withColumnRenamed("amount_sum_1h", "amount_last_1h")
            .withColumnRenamed("amount_sum_24h", "amount_last_24h")
            .withColumn("tx_count_1h", F.col("tx_count_1h").cast("long"))
            .withColumn("tx_count_24h", F.col("tx_count_24h").cast("long")))


def stream_trailing_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the stream's trailing one-hour and one-day velocity."""
    return add_trailing_velocity(scoring_input(spark, root)).select(*VELOCITY_COLUMNS)


def add_serving_features(rows: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """The 14 model inputs with the scorer's online stand-ins.

    Expects ``tx_count_1h`` and ``amount_last_1h`` from the trailing window.
    """
    out = profiles.online_profile_features(rows, user_profiles)
    ts = F.col("event_time")
    return out.withColumns({
        **temporal.temporal_columns(ts),
        "tx_count_24h": (F.col("tx_count_1h") * config.SERVING_DAY_FACTOR).cast("long"),
        "terminal_fraud_rate": F.lit(config.SERVING_TERMINAL_RATE),
        "amount_x_tx_count": F.col("amount") * F.col("tx_count_1h"),
    })


def history_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.user_profiles(distinct_history(spark, root, "user_id", "amount"))


def serving_rows(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Scoring input with velocity and serving features (all payload columns kept)."""
    rows = rows if rows is not None else scoring_input(spark, root)
    vel = add_trailing_velocity(rows).drop("tx_count_24h")
    return add_serving_features(vel, history_profiles(spark, root))


def serving_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return serving_rows(spark, root).select(*SERVING_COLUMNS)


def stored_ensemble(spark: SparkSession, root: str) -> trees.Ensemble:
    return trees.load_ensemble(tables.tree_model(spark, root), tables.model_meta(spark, root))


def fixed_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    ens = stored_ensemble(spark, root)
    scored = trees.score(serving_rows(spark, root), ens)
    return scored.select("transaction_id", "margin", "fraud_probability", "model_prediction")


def travel_distance_flags(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.travel_flags(scoring_input(spark, root)).select(
        "transaction_id", "lat", "lon", "distance_from_center", "is_impossible_travel")


def card_holder_rings(spark: SparkSession, root: str) -> DataFrame:
    """Card holders linked through any chain of shared devices and addresses, late payments included."""
    rows = redelivery_dedupe(spark, root).select("user_id", "amount", "device_id", "ip_address")
    return entities.holder_rings(materialize(rows.where(F.col("user_id").isNotNull()), "ring-payments"))


def consecutive_travel_speed(spark: SparkSession, root: str) -> DataFrame:
    """Speed from each payment's predecessor by the same holder, late payments included."""
    rows = redelivery_dedupe(spark, root).select("transaction_id", "user_id", "event_time", "lat", "lon")
    return travel.travel_speed(materialize(rows, "travel-payments"))


def shared_device_users(spark: SparkSession, root: str) -> DataFrame:
    return entities.shared_entity(scoring_input(spark, root), "device_id")


def shared_ip_users(spark: SparkSession, root: str) -> DataFrame:
    return entities.shared_entity(scoring_input(spark, root), "ip_address")


def add_entity_risk(rows: DataFrame) -> DataFrame:
    """Ring flags with the whole input as one scope."""
    devices = entities.shared_entity(rows, "device_id")
    ips = entities.shared_entity(rows, "ip_address")
    return entities.entity_risk(rows, devices, ips)


def entity_ring_risk(spark: SparkSession, root: str) -> DataFrame:
    return add_entity_risk(scoring_input(spark, root)).select(
        "transaction_id", "user_id", "device_id", "ip_address", "merchant_id", "shared_device",
        "shared_ip", "risky_merchant", "is_ring_fraud", "ring_reason")


def hourly_shared_entities(spark: SparkSession, root: str) -> DataFrame:
    return entities.hourly_shared_entities(scoring_input(spark, root))


VERDICT_COLUMNS = ["transaction_id", "user_id", "amount", "event_time", "arrival_ts",
                   "topic_partition", "topic_offset", "lat", "lon", "ip_address", "merchant_id",
                   "distance_from_center", "fraud_probability", "model_prediction", "is_fraud",
                   "fraud_reason"]


def checked_rows(spark: SparkSession, root: str, ens: trees.Ensemble | None = None) -> DataFrame:
    """Serving rows with model score, travel and entity checks.

    The deduplicated scoring input feeds three branches (features, shared
    devices, shared IPs); it is written once under the session's checkpoint
    folder so the topic is parsed and deduplicated once, not three times.
    """
    ens = ens or stored_ensemble(spark, root)
    base = materialize(scoring_input(spark, root), "scoring-input")
    rows = trees.score(serving_rows(spark, root, base), ens)
    devices = entities.shared_entity(base, "device_id")
    ips = entities.shared_entity(base, "ip_address")
    return entities.entity_risk(verdicts.travel_flags(rows), devices, ips)


def model_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.verdict(checked_rows(spark, root)).select(*VERDICT_COLUMNS)


def shadow_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return verdicts.shadow_verdict(checked_rows(spark, root)).select(
        "transaction_id", "is_fraud", "fraud_reason", "model_prediction", "would_flag")


def suppressed_model_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many model hits the shadow verdict let through."""
    return verdicts.suppressed_model_hits(verdicts.shadow_verdict(checked_rows(spark, root)))


def live_user_velocity_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per holder: scored payments and the highest trailing one-hour count and amount."""
    vel = add_trailing_velocity(scoring_input(spark, root))
    return (vel.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.max("tx_count_1h").alias("peak_tx_count_1h"),
                 F.max("amount_last_1h").alias("peak_amount_last_1h"),
                 F.max("tx_count_24h").alias("peak_tx_count_24h")))


RECENT_COLUMNS = ["rank", "transaction_id", "user_id", "amount", "event_time", "is_fraud",
                  "fraud_reason", "lat", "lon", "ip_address", "distance_from_center"]


def recent_verdicts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 100 newest verdicts, published as a snapshot readers replace whole."""
    out = out or job_folder(spark, "recent-view")
    view = views.recent(model_rule_verdicts(spark, root)).select(*RECENT_COLUMNS)
    sinks.publish_view(view, out, fmt="parquet")
    return sinks.read_view(spark, out, fmt="parquet")


def live_feed(spark: SparkSession, root: str) -> DataFrame:
    return views.live_feed(recent_verdicts(spark, root)).select(
        "rank", "transaction_id", "user_id", "amount", "time_text", "is_fraud", "fraud_reason",
        "recent_count")


def fraud_feed(spark: SparkSession, root: str) -> DataFrame:
    return views.fraud_feed(recent_verdicts(spark, root)).select(
        "feed_rank", "transaction_id", "user_id", "amount", "time_text", "fraud_reason")


def priority_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The last 1,000 large flagged payments, published as a whole-snapshot replacement."""
    out = out or job_folder(spark, "alerts-view")
    view = views.priority_alerts(model_rule_verdicts(spark, root)).select(
        "arrival_rank", "transaction_id", "user_id", "amount", "event_time", "arrival_ts",
        "fraud_reason")
    sinks.publish_view(view, out, fmt="parquet")
    return sinks.read_view(spark, out, fmt="parquet")


def feature_log_lookup(spark: SparkSession, root: str) -> DataFrame:
    rows = serving_rows(spark, root).withColumn("raw_amount", F.col("amount"))
    return views.feature_log(rows).select(
        "arrival_rank", "transaction_id", "raw_amount", *config.MODEL_FEATURES)


def verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    return views.verdict_counts(model_rule_verdicts(spark, root), message_rejects(spark, root))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.user_summary(model_rule_verdicts(spark, root))


def amount_drift_by_hour(spark: SparkSession, root: str,
                         baseline: float = config.DRIFT_BASELINE) -> DataFrame:
    rows = scoring_input(spark, root)
    return views.amount_drift(rows, [F.date_trunc("hour", "event_time").alias("hour_start")],
                              baseline).select("hour_start", "rows", "current_mean",
                                               "baseline_mean", "drift_score", "status")


def system_status(spark: SparkSession, root: str) -> DataFrame:
    return views.system_status(amount_drift_by_hour(spark, root), verdict_counts(spark, root))


def approx_device_user_counts(spark: SparkSession, root: str, rsd: float = 0.03) -> DataFrame:
    """Distinct holders per device from a HyperLogLog++ sketch (relative error ~rsd)."""
    rows = scoring_input(spark, root).where(F.col("device_id").isNotNull())
    return (rows.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("user_count_estimate")))


def tree_model_nodes(spark: SparkSession, root: str) -> DataFrame:
    return trees.node_table(tables.tree_model(spark, root), tables.model_meta(spark, root))


def ranked_explanations(spark: SparkSession, root: str) -> DataFrame:
    return explain.explain(serving_rows(spark, root), stored_ensemble(spark, root))


def shap_explanations(spark: SparkSession, root: str) -> DataFrame:
    return ranked_explanations(spark, root).drop("rank")


def top_contributions(spark: SparkSession, root: str) -> DataFrame:
    return explain.top_contributions(ranked_explanations(spark, root))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

PARSED_MESSAGES_CTE = r"""
WITH m0 AS (
  SELECT topic_partition, topic_offset, timezone('UTC', arrival_ts) AS arrival_ts, msg_key,
         value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok
  FROM tx_messages),
m AS (SELECT *, CASE WHEN ok THEN value END AS v FROM m0),
p AS (
  SELECT *,
    CASE WHEN json_type(v, '$.transaction_id') = 'VARCHAR'
         THEN v ->> '$.transaction_id' END AS transaction_id,
    CASE WHEN json_type(v, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN (v ->> '$.user_id')::BIGINT END AS user_id,
    CASE WHEN json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (v ->> '$.amount')::DOUBLE END AS amount,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
         THEN v ->> '$.timestamp' END AS timestamp_text,
    CASE WHEN json_type(v, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (v ->> '$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(v, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (v ->> '$.lon')::DOUBLE END AS lon,
    CASE WHEN json_type(v, '$.ip_address') = 'VARCHAR'
         THEN v ->> '$.ip_address' END AS ip_address,
    CASE WHEN json_type(v, '$.device_id') = 'VARCHAR'
         THEN v ->> '$.device_id' END AS device_id,
    CASE WHEN json_type(v, '$.merchant_id') = 'VARCHAR'
         THEN v ->> '$.merchant_id' END AS merchant_id,
    CASE WHEN json_type(v, '$.terminal_id') IN ('BIGINT', 'UBIGINT')
         THEN (v ->> '$.terminal_id')::BIGINT END AS terminal_id
  FROM m),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_text,
                                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(replace(timestamp_text, ' ', 'T') AS TIMESTAMP) END AS event_time,
    CASE WHEN NOT ok THEN 'malformed'
         WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_id' END AS reason
  FROM p),
accepted AS (SELECT * FROM parsed WHERE reason IS NULL),
first_arrivals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY arrival_ts, topic_partition, topic_offset) AS rn
    FROM accepted) WHERE rn = 1),
scoring AS (
  SELECT *, epoch_us(event_time) AS us FROM first_arrivals
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
    AND arrival_ts <= event_time + INTERVAL 1 MINUTE)"""

MESSAGE_PARSE_SQL = PARSED_MESSAGES_CTE + """
SELECT topic_partition, topic_offset, arrival_ts, transaction_id, user_id, amount, event_time,
       lat, lon, ip_address, device_id, merchant_id, terminal_id
FROM parsed
"""

MESSAGE_REJECTS_SQL = PARSED_MESSAGES_CTE + """
SELECT topic_partition, topic_offset, arrival_ts, msg_key, value, reason
FROM parsed WHERE reason IS NOT NULL
"""

GATEWAY_INGEST_SQL = PARSED_MESSAGES_CTE + """
SELECT topic_partition, topic_offset, arrival_ts, transaction_id, user_id, amount, event_time,
       timestamp_text, lat, lon, ip_address, device_id, merchant_id, terminal_id
FROM accepted
"""

REDELIVERY_DEDUPE_SQL = PARSED_MESSAGES_CTE + """
SELECT transaction_id, topic_partition, topic_offset, arrival_ts, user_id, amount, event_time,
       timestamp_text, lat, lon, ip_address, device_id, merchant_id, terminal_id
FROM first_arrivals
"""

TRAILING_VELOCITY_CTE = PARSED_MESSAGES_CTE + """,
velocity AS (
  SELECT *, count(*) OVER w1 AS tx_count_1h, sum(amount) OVER w1 AS amount_last_1h,
         count(*) OVER w24 AS tx_count_24h, sum(amount) OVER w24 AS amount_last_24h
  FROM scoring
  WINDOW w1 AS (PARTITION BY user_id ORDER BY us
                RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
         w24 AS (PARTITION BY user_id ORDER BY us
                 RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW))"""

STREAM_TRAILING_VELOCITY_SQL = TRAILING_VELOCITY_CTE + """
SELECT transaction_id, user_id, event_time, arrival_ts, amount, tx_count_1h, amount_last_1h,
       tx_count_24h, amount_last_24h
FROM velocity
"""

SERVING_FEATURE_VECTORS_SQL = TRAILING_VELOCITY_CTE + """,
h AS (SELECT DISTINCT * FROM tx_history),
prof AS (SELECT user_id, avg(amount) AS m FROM h
         WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id),
f AS (SELECT v.*, coalesce(prof.m, 100.0) AS mean FROM velocity v LEFT JOIN prof USING (user_id))
SELECT transaction_id, amount,
       sin(2 * pi() * hour(event_time) / 24) AS hour_sin,
       cos(2 * pi() * hour(event_time) / 24) AS hour_cos,
       isodow(event_time) - 1 AS day_of_week,
       CASE WHEN isodow(event_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       tx_count_1h, 24 * tx_count_1h AS tx_count_24h, amount_last_1h,
       mean AS user_amount_mean, 0.5 * mean AS user_amount_std,
       CASE WHEN 0.5 * mean = 0 THEN 0 ELSE (amount - mean) / (0.5 * mean) END AS amount_z_score,
       CASE WHEN mean = 0 THEN 0 ELSE amount / mean END AS avg_diff_ratio,
       0.05 AS terminal_fraud_rate, amount * tx_count_1h AS amount_x_tx_count
FROM f
"""

TRAVEL_DISTANCE_FLAGS_SQL = PARSED_MESSAGES_CTE + """,
g AS (SELECT transaction_id, lat, lon,
             radians(39.8) AS p1, radians(-98.6) AS l1,
             radians(coalesce(lat, 39.8)) AS p2, radians(coalesce(lon, -98.6)) AS l2
      FROM scoring),
a AS (SELECT *, least(pow(sin((p2 - p1) / 2), 2)
                      + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2), 1.0) AS a FROM g)
SELECT transaction_id, lat, lon, 2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) AS distance_from_center,
       2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) > 20000 AS is_impossible_travel
FROM a
"""

SHARED_DEVICE_USERS_SQL = PARSED_MESSAGES_CTE + """
SELECT device_id, count(DISTINCT user_id) AS user_count, count(*) AS tx_count
FROM scoring WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
"""

SHARED_IP_USERS_SQL = PARSED_MESSAGES_CTE + """
SELECT ip_address, count(DISTINCT user_id) AS user_count, count(*) AS tx_count
FROM scoring WHERE ip_address IS NOT NULL
GROUP BY ip_address HAVING count(DISTINCT user_id) >= 2
"""

ENTITY_RING_RISK_SQL = PARSED_MESSAGES_CTE + """,
d AS (SELECT device_id FROM scoring WHERE device_id IS NOT NULL
      GROUP BY device_id HAVING count(DISTINCT user_id) >= 2),
i AS (SELECT ip_address FROM scoring WHERE ip_address IS NOT NULL
      GROUP BY ip_address HAVING count(DISTINCT user_id) >= 2),
f AS (
  SELECT s.transaction_id, s.user_id, s.device_id, s.ip_address, s.merchant_id,
         s.device_id IN (SELECT device_id FROM d) AS sd,
         s.ip_address IN (SELECT ip_address FROM i) AS si,
         coalesce(starts_with(s.merchant_id, 'M_00'), false) AS rm
  FROM scoring s)
SELECT transaction_id, user_id, device_id, ip_address, merchant_id,
       coalesce(sd, false) AS shared_device, coalesce(si, false) AS shared_ip,
       rm AS risky_merchant,
       CASE WHEN coalesce(sd, false) OR coalesce(si, false) OR rm THEN 1 ELSE 0 END
         AS is_ring_fraud,
       concat_ws('; ', CASE WHEN sd THEN 'Shared Device' END, CASE WHEN si THEN 'Shared IP' END,
                 CASE WHEN rm THEN 'High Risk Merchant' END) AS ring_reason
FROM f
"""

HOURLY_SHARED_ENTITIES_SQL = PARSED_MESSAGES_CTE + """,
e AS (SELECT date_trunc('hour', event_time) AS hour_start, 'device' AS entity_type,
             device_id AS entity, user_id FROM scoring WHERE device_id IS NOT NULL
      UNION ALL
      SELECT date_trunc('hour', event_time), 'ip', ip_address, user_id
      FROM scoring WHERE ip_address IS NOT NULL)
SELECT hour_start, entity_type, entity, count(DISTINCT user_id) AS user_count,
       count(*) AS tx_count
FROM e GROUP BY ALL HAVING count(DISTINCT user_id) >= 2
"""

AMOUNT_DRIFT_BY_HOUR_SQL = PARSED_MESSAGES_CTE + """,
d AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS rows,
             avg(amount) AS current_mean, 50.0 AS baseline_mean
      FROM scoring GROUP BY 1)
SELECT *, abs(current_mean - 50.0) / 50.0 AS drift_score,
       CASE WHEN abs(current_mean - 50.0) / 50.0 > 1.0 THEN 'DRIFT_CRITICAL'
            WHEN abs(current_mean - 50.0) / 50.0 > 0.5 THEN 'DRIFT_WARNING'
            ELSE 'OK' END AS status
FROM d
"""

TREE_MODEL_NODES_SQL = """
WITH n AS (
  SELECT tree_id, unnest(range(len(left_children))) AS i, left_children, right_children,
         split_indices, split_conditions, default_left, sum_hessian
  FROM tree_model),
names AS (SELECT feature_names FROM model_meta)
SELECT tree_id, i::INTEGER AS node_id, left_children[i + 1] = -1 AS is_leaf,
       CASE WHEN left_children[i + 1] <> -1 THEN left_children[i + 1] END AS left_child,
       CASE WHEN left_children[i + 1] <> -1 THEN right_children[i + 1] END AS right_child,
       CASE WHEN left_children[i + 1] <> -1 THEN split_indices[i + 1] END AS feature_index,
       CASE WHEN left_children[i + 1] <> -1
            THEN (SELECT feature_names[split_indices[i + 1] + 1] FROM names) END AS feature_name,
       CASE WHEN left_children[i + 1] <> -1 THEN split_conditions[i + 1] END AS split_value,
       CASE WHEN left_children[i + 1] <> -1 THEN default_left[i + 1] = 1 END AS default_left,
       CASE WHEN left_children[i + 1] = -1 THEN split_conditions[i + 1] END AS leaf_value,
       sum_hessian[i + 1] AS cover
FROM n
"""
