"""Notifications and cache writes joined as streams: live, expired, missing and rewritten payloads, in any order."""

import json
import tempfile
from datetime import datetime, timedelta

from payrisk.sources import tables
from payrisk.streaming import hydration
from tests.conftest import data_dir

START = datetime(2025, 6, 3, 10)


def write(spark, root, name, rows):
    spark.createDataFrame(rows, tables.SCHEMAS[name]).coalesce(1).write.mode("append").parquet(tables.table_path(root, name))


def test_payloads_expire_and_the_newest_one_counts(spark):
    # Made-up payments: seconds at which each payload was written, with its amount.
    written = [("a", 0, 1.0), ("a", 100, 2.0), ("b", 0, 3.0), ("late", 50, 4.0), ("edge", 0, 5.0), ("gone", 0, 6.0)]
    noted = [("a", 99, True), ("a", 100, True), ("a", 301, True), ("b", 5, False), ("late", 49, True), ("late", 60, True),
             ("edge", 300, True), ("gone", 301, True), ("none", 5, True), ("", 5, True), (None, 5, True)]
    cache = [(f"tx:{i}", START + timedelta(seconds=s), json.dumps({"transaction_id": i, "amount": a})) for i, s, a in written]
    notes = [(0, n, START + timedelta(seconds=s), i, 1, None, ready) for n, (i, s, ready) in enumerate(noted)]
    root, folder = tempfile.mkdtemp(prefix="hydration-"), tempfile.mkdtemp(prefix="hydrated-")
    write(spark, root, "payload_cache", cache[:1])
    write(spark, root, "tx_notifications", notes)
    hydration.run_hydration(spark, root, folder)
    write(spark, root, "payload_cache", cache[1:] + [("tx:none", START, "no object"), ("other:none", START, "{}")])
    for _ in range(2):
        hydration.run_hydration(spark, root, folder)
    got = hydration.hydrated_table(spark, folder).collect()
    assert {r["topic_offset"]: r["amount"] for r in got} == {0: 1.0, 1: 2.0, 2: 2.0, 5: 4.0, 6: 5.0}
    assert len(got) == 5


def test_the_stream_equals_a_plain_lookup(spark):
    root = data_dir("sf0.01")
    written = {}
    for r in tables.read_table(spark, root, "payload_cache").collect():
        written.setdefault(r["cache_key"], []).append((r["stored_at"], json.loads(r["value"]).get("amount")))
    want = {}
    for r in tables.read_table(spark, root, "tx_notifications").collect():
        live = [w for w in written.get(f"tx:{r['transaction_id']}", []) if timedelta(0) <= r["arrival_ts"] - w[0] <= timedelta(minutes=5)]
        if r["ready"] and r["transaction_id"] and live:
            want[r["topic_partition"], r["topic_offset"]] = max(live)[0]
    got = hydration.payload_hydration(spark, root).collect()
    assert {(r["topic_partition"], r["topic_offset"]): r["cached_at"] for r in got} == want and len(got) == len(want) > 0
