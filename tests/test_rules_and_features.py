"""Row-level rules and features on rows built here, boundaries included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.functions import temporal
from payrisk.operators import screening, velocity
from payrisk.operators.screening import MissingColumnsError

UPLOAD = "transaction_id string, user_id string, amount double, timestamp string"


def screen_rows(spark, rows):
    df = screening.clean_upload(spark.createDataFrame(rows, UPLOAD))
    return {r.transaction_id: r for r in screening.screening_flags(df).collect()}


def test_upload_requires_columns(spark):
    df = spark.createDataFrame([("u", 1.0)], "user_id string, amount double")
    with pytest.raises(MissingColumnsError, match="timestamp"):
        screening.clean_upload(df)


def test_upload_time_formats(spark):
    rows = [("a", "U", 1.0, "2025-06-02 10:00:00"), ("b", "U", 1.0, "2025-06-02T10:00:00"),
            ("c", "U", 1.0, " 2025-06-02 10:00 "), ("d", "U", 1.0, "02/06/2025 10:00"),
            ("e", "U", 1.0, "2025-06-31 10:00:00"), ("f", "U", 1.0, "junk"),
            ("g", "U", 1.0, None), ("h", None, 1.0, "2025-06-02 10:00:00"),
            ("i", "U", None, "2025-06-02 10:00:00")]
    out = {r.transaction_id: r.event_time
           for r in screening.clean_upload(spark.createDataFrame(rows, UPLOAD)).collect()}
    assert set(out) == {"a", "b", "c", "d"}
    assert all(v == dt.datetime(2025, 6, 2, 10, 0) for v in out.values())


def test_scenarios_fire_the_expected_rules(spark):
    rows = ([(f"t{i}", "A", 1.0, f"2025-06-02 10:0{i}:00") for i in range(3)]
            + [("t3", "A", 2500.0, "2025-06-02 10:30:00")]
            + [(f"s{i}", "B", 999.99, f"2025-06-02 12:0{i}:00") for i in range(2)]
            + [(f"v{i}", "C", 10.0, f"2025-06-02 14:0{i}:00") for i in range(6)]
            + [("n1", "D", 1000.0, "2025-06-02 23:10:00"), ("n2", "D", 1000.01, "2025-06-03 05:10:00")]
            + [("x1", "E", 4500.0, "2025-06-02 09:00:00"), ("x2", "F", 2000.0, "2025-06-02 09:00:00")])
    got = screen_rows(spark, rows)
    fired = {k: [n for n in ["r1", "r2", "r3", "r4", "r5", "r6"] if getattr(v, n)]
             for k, v in got.items()}
    assert fired["t0"] == ["r2", "r3"] and fired["t3"] == ["r2"]
    assert fired["s0"] == ["r5"] and fired["v0"] == ["r1"]
    assert fired["n1"] == [] and fired["n2"] == ["r4"]
    assert fired["x1"] == ["r2"] and fired["x2"] == []
    assert got["t3"].fraud_reason == "High aggregate volume (Batch: $2503.00/hr)"
    assert got["v0"].fraud_reason == "High velocity (Batch: 6 tx/hr)"
    assert got["x2"].fraud_reason == "Normal"
    assert got["t0"].fraud_reason == ("High aggregate volume (Batch: $2503.00/hr), "
                                      "Possible card testing")


def test_temporal_features_weekdays_and_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, d, h),) for d, h in
                                [(6, 1), (7, 5), (8, 6), (9, 0), (9, 23)]], "ts timestamp")
    out = df.select(temporal.day_of_week(F.col("ts")).alias("d"),
                    temporal.is_weekend(F.col("ts")).alias("w"),
                    temporal.is_high_risk_hour(F.col("ts")).alias("r")).collect()
    assert [(r.d, r.w, r.r) for r in out] == [(4, 0, 1), (5, 1, 1), (6, 1, 0), (0, 0, 0),
                                              (0, 0, 0)]


def test_trailing_window_edges(spark):
    base = dt.datetime(2025, 6, 2, 10, 0)
    rows = [("a", 1, base, 1.0), ("b", 1, base + dt.timedelta(hours=1), 2.0),
            ("c", 1, base + dt.timedelta(hours=1), 4.0),
            ("d", 1, base + dt.timedelta(hours=1, minutes=30), 8.0),
            ("e", 1, base + dt.timedelta(days=1), 16.0),
            ("f", 2, base + dt.timedelta(days=1, microseconds=1), 32.0)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, timestamp timestamp, "
                                     "amount double")
    out = {r.transaction_id: r for r in velocity.trailing_velocity(df).collect()}
    assert [out[k].amount_sum_1h for k in "abcd"] == [1.0, 6.0, 6.0, 14.0]
    # a sits exactly 24 hours before e and is excluded
    assert out["e"].tx_count_24h == 4 and out["e"].amount_sum_24h == 30.0
    assert out["f"].tx_count_24h == 1


def test_running_totals_cross_day_buckets(spark):
    base = dt.datetime(2025, 6, 2, 23, 59)
    rows = [(f"t{i}", 1, base + dt.timedelta(minutes=i), float(i + 1)) for i in range(4)]
    rows.append(("z", 1, None, 10.0))
    df = spark.createDataFrame(rows, "transaction_id string, user_id long, timestamp timestamp, "
                                     "amount double")
    out = {r.transaction_id: r for r in
           velocity.running_totals(df, ["timestamp", "transaction_id"]).collect()}
    assert [out[f"t{i}"].running_count for i in range(4)] == [1, 2, 3, 4]
    assert out["t3"].running_amount == 10.0
    assert out["z"].running_count == 5 and out["z"].running_amount == 20.0


def test_trailing_velocity_sorts_only_what_a_day_can_see(spark):
    start = dt.datetime(2025, 3, 1)
    # Minutes around the edges of days and spans; a row without amount, one without time.
    minutes = [0, 1, 59, 60, 61, 700, 1379, 1380, 1381, 1439, 1440, 1441, 1499, 1500, 2819, 2820, 2880, 4320]
    rows = [(f"t{m}", 1, start + dt.timedelta(minutes=m), None if m == 700 else float(m + 1), "kept") for m in minutes]
    df = spark.createDataFrame([*rows, ("none", 1, None, 5.0, "kept")],
                               "transaction_id string, user_id long, timestamp timestamp, amount double, note string")
    for spans, bucket in ((velocity.DEFAULT_SPANS, 86_400), ({"1h": 3_600, "24h": 86_400, "5h": 18_000}, 36_000)):
        out = {r.transaction_id: r for r in velocity.trailing_velocity(df, spans, bucket_seconds=bucket).collect()}
        assert len(out) == len(rows) + 1 and {r.note for r in out.values()} == {"kept"}
        for tid, _, at, _, _ in rows:
            for name, seconds in spans.items():
                inside = [a for _, _, t, a, _ in rows if at - dt.timedelta(seconds=seconds) < t <= at]
                known = [a for a in inside if a is not None]
                assert out[tid][f"tx_count_{name}"] == len(inside)
                assert out[tid][f"amount_sum_{name}"] == (sum(known) if known else None)
