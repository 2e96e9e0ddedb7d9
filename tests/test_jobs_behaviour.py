"""Job-level properties: coverage, idempotent writes, bounds of approximate answers."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from payrisk.plans import history, ingest, live, screening
from payrisk.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gateway_accepts_and_rejects_every_message_once(spark, scale):
    root = data_dir(scale)
    acc = live.accepted_messages(spark, root).select("topic_partition", "topic_offset")
    rej = live.message_rejects(spark, root).select("topic_partition", "topic_offset")
    everything = tables.messages(spark, root).select("topic_partition", "topic_offset")
    both = acc.unionByName(rej)
    assert both.count() == everything.count()
    assert both.exceptAll(everything).count() == 0


def test_detections_log_keeps_earlier_uploads(spark):
    root = data_dir("sf0.01")
    log = os.path.join(tempfile.mkdtemp(prefix="detections-"), "log")
    up = tables.uploads(spark, root)
    a = screening.screen_and_log(up, log, "upload-a").count()
    screening.screen_and_log(up, log, "upload-b")
    screening.screen_and_log(up, log, "upload-b")
    stored = spark.read.parquet(log)
    assert stored.where("batch = 'upload-a'").count() == a
    assert stored.where("batch = 'upload-b'").count() == a
    assert stored.where("tx_count_1h != batch_velocity OR terminal_id != 0").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    approx = {r.user_id: r for r in history.approx_user_amount_quantiles(spark, root).collect()}
    rows = history.distinct_history(spark, root, "user_id", "amount").select("user_id", "amount")
    amounts = {}
    for r in rows.collect():
        amounts.setdefault(r.user_id, []).append(r.amount)
    assert set(approx) == set(amounts)
    for u, vals in amounts.items():
        n = len(vals)
        assert approx[u].n == n
        for p, e in [(0.25, approx[u].q25), (0.5, approx[u].q50), (0.75, approx[u].q75)]:
            below = sum(v < e for v in vals)
            at_or_below = sum(v <= e for v in vals)
            assert below <= p * n + 0.01 * n + 1
            assert at_or_below >= p * n - 0.01 * n - 1
            assert min(vals) <= e <= max(vals)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_user_estimates_within_fifteen_percent(spark, scale):
    root = data_dir(scale)
    est = live.approx_device_user_counts(spark, root)
    exact = (live.scoring_input(spark, root).where(F.col("device_id").isNotNull())
             .groupBy("device_id").agg(F.countDistinct("user_id").alias("exact"),
                                       F.count("*").alias("n")))
    rows = est.join(exact, "device_id", "full").collect()
    assert all(r.tx_count == r.n for r in rows)
    assert all(abs(r.user_count_estimate - r.exact) <= 0.15 * r.exact for r in rows)


def test_card_normalisation_ids_are_distinct(spark):
    out = ingest.card_history_normalize(spark, data_dir("odd"))
    n = tables.card_records(spark, data_dir("odd")).count()
    assert out.count() == n
    assert out.select("transaction_id").distinct().count() == n
    assert out.where("user_id IS NULL OR terminal_id IS NULL OR transaction_id IS NULL").count() == 0
    first = out.where("time = 0").select("timestamp").first()
    if first is not None:
        assert first.timestamp == dt.datetime(2025, 5, 5)


def test_hydration_matches_a_direct_lookup(spark):
    root = data_dir("sf0.001")
    got = ingest.payload_hydration(spark, root)
    acc = live.accepted_messages(spark, root)
    assert got.count() == acc.count()
    assert got.where("cached_at > notified_at").count() == 0
    late = spark.createDataFrame(
        [("a", dt.datetime(2025, 6, 2, 10, 0, 0), dt.datetime(2025, 6, 2, 10, 5, 1), 1.0),
         ("b", dt.datetime(2025, 6, 2, 10, 0, 0), dt.datetime(2025, 6, 2, 10, 4, 59), 2.0),
         ("c", dt.datetime(2025, 6, 2, 10, 0, 0), dt.datetime(2025, 6, 2, 9, 59, 59), 3.0)],
        "transaction_id string, cached_at timestamp, notified_at timestamp, v double")
    notes = late.select("transaction_id", "notified_at")
    pays = late.select("transaction_id", "cached_at", "v")
    hit = {r.transaction_id: r.v for r in ingest.hydrate(notes, pays).collect()}
    assert hit == {"b": 2.0}
