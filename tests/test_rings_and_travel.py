"""Fraud rings and travel speed against hand-written rows and plain versions."""

import itertools
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from payrisk.operators.components import connected_components
from payrisk.operators.entities import holder_rings
from payrisk.operators.travel import travel_speed
from payrisk.operators.velocity import trailing_velocity
from payrisk.plans import live
from tests.conftest import data_dir


def plain_rings(rows):
    ring = {u: u for u, *_ in rows if u is not None}
    users = defaultdict(set)
    for u, _, device, ip in rows:
        if u is not None:
            users["device", device].add(u)
            users["ip", ip].add(u)
    groups = [g for (_, name), g in users.items() if name is not None and len(g) > 1]
    for _ in ring:
        for g in groups:
            low = min(ring[u] for u in g)
            ring |= {u: min(low, ring[u]) for u in g}
    linked = set().union(*groups)
    return {u: r for u, r in ring.items() if u in linked}


def test_rings_follow_chains_stars_and_mixed_links(spark):
    chain = [(i, 1.1, f"d{i // 2}", f"ip{(i + 1) // 2}") for i in range(10, 40)]
    star = [(i, 0.1, "hot", None) for i in range(100, 300)] * 3
    other = [(1, 5.0, None, None), (2, 5.0, "D", None), (3, 5.0, "d", None), (4, None, "hot ", None), (None, 1.0, "hot", "ip5"),
             (50, 1e17, "x", "x"), (51, 0.25, None, "x"), (52, 1.0, "x ", " x"), (10, None, None, None)]
    rows = chain + star + other
    df = spark.createDataFrame(rows, "user_id long, amount double, device_id string, ip_address string").repartition(5)
    got = {r["user_id"]: r for r in holder_rings(df).collect()}
    want = plain_rings(rows)
    assert {u: r["ring_id"] for u, r in got.items()} == want and {want[50], want[51]} == {50} and want[39] == 10
    assert all(r["ring_users"] == list(want.values()).count(r["ring_id"]) for r in got.values())
    assert (got[100]["tx_count"], got[100]["total_amount"]) == (3, 0.3)
    assert (got[10]["tx_count"], got[10]["total_amount"]) == (2, 1.1)


def test_rings_of_the_topic_equal_plain_ones(spark):
    root = data_dir("odd")
    rows = [tuple(r) for r in live.redelivery_dedupe(spark, root).select("user_id", "amount", "device_id", "ip_address").collect()]
    got = live.card_holder_rings(spark, root).collect()
    assert {r["user_id"]: r["ring_id"] for r in got} == plain_rings(rows) and len(got) > 0
    for r in got:
        own = [a for u, a, *_ in rows if u == r["user_id"]]
        assert r["tx_count"] == len(own) and r["total_amount"] == pytest.approx(math.fsum(a or 0 for a in own))


def test_speed_between_consecutive_payments(spark):
    day = datetime(2025, 6, 3)
    london, paris, york = (51.5, -0.12), (48.86, 2.35), (40.7, -74.0)
    rows = [("a", 1, day + timedelta(hours=23, minutes=59), *london), ("b", 1, day + timedelta(hours=24, minutes=9), *paris),
            ("c", 1, day + timedelta(days=5), *york), ("d", 1, day + timedelta(days=5), *london),
            ("e", 1, day + timedelta(days=5, microseconds=1), 51.51, -0.12), ("f", 1, None, *york), ("g", 1, day, None, 1.0),
            ("h", None, day, *york), ("i", 2, day, *york), ("j", 2, day + timedelta(hours=7), *london)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, event_time timestamp, lat double, lon double")
    got = {r["transaction_id"]: r for r in travel_speed(df.repartition(4)).collect()}
    assert {k: (r["previous_transaction_id"], r["is_impossible"]) for k, r in got.items()} == {
        "b": ("a", True), "c": ("b", False), "d": ("c", True), "e": ("d", False), "j": ("i", False)}
    assert got["b"]["distance_km"] == pytest.approx(343, abs=3) and got["b"]["elapsed_seconds"] == 600
    assert got["b"]["speed_kmh"] == pytest.approx(got["b"]["distance_km"] * 6)
    assert got["d"]["speed_kmh"] is None and got["e"]["elapsed_seconds"] == 1e-6


def test_predecessors_in_the_topic(spark):
    root = data_dir("odd")
    rows = live.redelivery_dedupe(spark, root).dropna(subset=["user_id", "event_time", "lat", "lon"]).collect()
    want = {}
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["user_id"], r["event_time"], r["transaction_id"])), lambda r: r["user_id"]):
        ids = [r["transaction_id"] for r in own]
        want |= dict(zip(ids[1:], ids))
    got = live.consecutive_travel_speed(spark, root).collect()
    assert {r["transaction_id"]: r["previous_transaction_id"] for r in got} == want and len(got) == len(want)


def test_trailing_sums_keep_cents_next_to_extreme_amounts(spark):
    start = datetime(2025, 6, 3, 10)
    amounts = [1.0, 1e17, 0.1, 0.2, 0.25, float("nan"), 0.5, 1e30, 0.125]
    rows = [(7, start + timedelta(minutes=50 * i), a) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "user_id long, timestamp timestamp, amount double")
    got = [r["amount_sum_1h"] for r in trailing_velocity(df).orderBy("timestamp").collect()]
    assert got[:5] == [1.0, 1e17 + 1, 1e17, 0.3, 0.45]
    assert math.isnan(got[5]) and math.isnan(got[6])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(got) == 81
