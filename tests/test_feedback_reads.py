"""Feedback snapshot expansion and training-set assembly against plain-Python versions."""

import datetime as dt
import json
import math

import pytest

from payrisk.plans import training
from payrisk.sources import feedback as fb
from payrisk.sources import tables
from tests.conftest import data_dir


def refuse(constant):
    raise ValueError(f"{constant} is not valid JSON")


def expand_in_python(text):
    try:
        obj = json.loads(text, parse_constant=refuse) if text is not None else None
    except ValueError:
        obj = None
    out = {c: None for c in fb.SNAPSHOT_OUTPUT}
    if not isinstance(obj, dict):
        return out
    for k, v in obj.items():
        name = k.lower()
        if name in out and isinstance(v, (int, float)) and not isinstance(v, bool):
            out[name] = float(v)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_expansion_matches_python(spark, scale):
    root = data_dir(scale)
    raw = {r.transaction_id: r.features_json
           for r in tables.feedback(spark, root).select("transaction_id", "features_json").collect()}
    got = training.feature_snapshot_expand(spark, root).collect()
    assert len(got) == len(raw)
    for r in got:
        want = expand_in_python(raw[r.transaction_id])
        for c, v in want.items():
            g = r[c]
            assert (g is None and v is None) or math.isclose(g, v, rel_tol=1e-12), (c, g, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_fetch_prefers_history(spark, scale):
    root = data_dir(scale)
    out = training.training_data_fetch(spark, root)
    assert out.count() == out.select("transaction_id").distinct().count()
    hist_ids = {r[0] for r in tables.history(spark, root).select("transaction_id").collect()}
    for r in out.select("transaction_id", "source").collect():
        assert (r.source == "history") == (r.transaction_id in hist_ids)


def test_snapshot_expansion_of_irregular_texts(spark):
    # Made-up snapshots for the test: odd key case, quoted numbers and
    # non-finite strings, nested values, a truncated text and a non-object.
    texts = [
        '{"HOUR_SIN": 0.5, "v1": 2, "V2": "3", "tx_count_1h": null}',
        '{"hour_cos": "NaN", "avg_diff_ratio": NaN, "amount_z_score": {"a": 1}}',
        '{"Hour_Sin": 1, "is_weekend": true, "V28": [1]}',
        '{"hour_sin": 0.25',
        '[1, 2]',
        None,
        '{"tx_count_24h": 48, "amount": 12.5, "V10": -1.5e2}',
    ]
    rows = [(f"t{i}", 1.0, 0, t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "transaction_id string, amount double, target_fraud int, "
                                     "features_json string, scored_at timestamp")
    got = {r.transaction_id: r for r in fb.expand_snapshot(df).collect()}
    for i, t in enumerate(texts):
        want = expand_in_python(t)
        for c, v in want.items():
            g = got[f"t{i}"][c]
            if v is not None and math.isnan(v):
                assert g is not None and math.isnan(g), (i, c, g)
            else:
                assert g == v, (i, c, g, v)


def test_snapshot_is_parsed_once_for_all_columns(spark):
    df = spark.createDataFrame([("t", 1.0, 0, '{"hour_sin": 0.5}', None)],  # made up for the test
                               "transaction_id string, amount double, target_fraud int, features_json string, scored_at timestamp")
    expanded = fb.expand_snapshot(df)
    plan = expanded._jdf.queryExecution().optimizedPlan().toString()
    # The validity check, the usual keys and, for irregular texts, the map of all keys.
    assert 1 <= plan.count("from_json(") <= 3
    assert expanded.first()["hour_sin"] == 0.5


def test_training_rows_are_merged_once_for_all_features(spark, tmp_path):
    # One made-up payment in each source.
    when = dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc)
    made_up = {"tx_history": {"transaction_id": "h", "user_id": 1, "amount": 5.0, "timestamp": when, "target_fraud": 0},
               "feedback_labels": {"id": 1, "transaction_id": "f", "amount": 7.0, "is_fraud": 1, "scored_at": when}}
    for name, row in made_up.items():
        schema = tables.SCHEMAS[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.parquet(tables.table_path(str(tmp_path), name))
    split = training.split_rows(spark, str(tmp_path))
    assert not [f for f in split.inputFiles() if "tx_history" in f or "feedback_labels" in f]
    assert {(r.transaction_id, r.amount, r.position, r.split) for r in split.collect()} == {("h", 5.0, 1, "train"), ("f", 7.0, 2, "test")}
