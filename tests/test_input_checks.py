"""Malformed input is refused, and times don't depend on the machine's zone.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.operators import screening, velocity
from payrisk.plans import ingest, training
from payrisk.sources import feedback, messages, sinks, tables


@pytest.mark.parametrize("value, valid", [
    ('{"transaction_id":"x","amount":1.5}', True),
    ('  {"transaction_id":"x","more":{"a":1},"b":2}  ', True),
    ('{"transaction_id":"x"}}', False),
    ('{"transaction_id":"x"}{"transaction_id":"y"}', False),
    ('{"transaction_id":"x"},"other":{}', False),
    ('{"transaction_id":"x","amount":NaN}', False),
    ('{"transaction_id":"x"', False),
    ('[{"transaction_id":"x"}]', False),
    ("", False),
])
def test_only_one_json_object_is_a_message(spark, value, valid):
    row = messages.parse_messages(spark.createDataFrame([(value,)], "value string")).first()
    assert bool(row["is_object"]) is valid
    assert row["transaction_id"] == ("x" if valid else None)


def test_text_after_a_snapshot_makes_it_invalid(spark):
    rows = [(1, '{"hour_sin":0.5}'), (2, '{"hour_sin":0.5} x')]
    df = spark.createDataFrame(rows, "id int, features_json string").withColumn("scored_at", F.current_timestamp())
    got = {r["id"]: r["hour_sin"] for r in feedback.expand_snapshot(df).collect()}
    assert got == {1: 0.5, 2: None}


def test_upload_without_a_required_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("a", "u", 1.0)], "transaction_id string, user_id string, amount double") \
        .write.parquet(str(tmp_path / "uploads.parquet"))
    with pytest.raises(screening.MissingColumnsError, match="timestamp"):
        screening.clean_upload(tables.uploads(spark, str(tmp_path)))


def test_one_bad_amount_drops_one_row(spark):
    rows = [("a", "u", "n/a", "2025-06-02 10:00:00"), ("b", "u", "5", "2025-06-02 10:00:00")]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, amount string, timestamp string")
    assert [r["transaction_id"] for r in screening.clean_upload(df).collect()] == ["b"]


def test_fixed_times_are_utc():
    assert training.AS_OF.tzinfo is dt.timezone.utc and ingest.CARD_START.tzinfo is dt.timezone.utc


def test_an_unfinished_snapshot_leaves_the_last_one_readable(spark, tmp_path):
    path = str(tmp_path / "view")
    sinks.publish_view(spark.range(3), path)
    (tmp_path / "view" / f"v-{9 * 10**19:020d}-unfinished").mkdir()
    assert sinks.read_view(spark, path).count() == 3


def test_trailing_totals_at_the_edges_of_a_span(spark):
    rows = [(1, 0, 10.0), (1, 3599, None), (1, 3600, 5.0), (1, 3600, 1.0), (2, 3600, None)]
    df = spark.createDataFrame(rows, "user_id int, s long, amount double").withColumn("timestamp", F.timestamp_seconds("s"))
    got = sorted((r["user_id"], r["s"], r["tx_count_1h"], r["amount_sum_1h"]) for r in
                 velocity.trailing_velocity(df, {"1h": 3600}).fillna(-1, ["amount_sum_1h"]).collect())
    assert got == [(1, 0, 1, 10.0), (1, 3599, 2, 10.0), (1, 3600, 3, 6.0), (1, 3600, 3, 6.0), (2, 3600, 1, -1.0)]
