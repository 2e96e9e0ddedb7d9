"""The feature skew report against a hand-worked example and a plain version."""

import math

import numpy as np
import pytest

from payrisk import config
from payrisk.operators.skew import feature_skew
from payrisk.plans.training import split_rows


def plain_psi(train, live_values):
    train, live_values = (np.sort(np.round(np.array(v, float), 9)) for v in (train, live_values))
    cuts = sorted({train[math.ceil(k * len(train) / 10) - 1] for k in range(1, 10)})
    shares = [np.bincount(np.searchsorted(cuts, v, side="left"), minlength=len(cuts) + 1) / len(v) for v in (train, live_values)]
    p, q = (np.maximum(s, 0.0001) for s in shares)
    return float(((q - p) * np.log(q / p)).sum())


def test_index_of_a_hand_worked_example(spark):
    train = spark.createDataFrame([(float(i), 1.0, i) for i in range(1, 21)], "a double, same double, b int")
    moved = spark.createDataFrame([(2.0, 1.0, i) for i in range(1, 21)] + [(None, None, None)], "a double, same double, b int")
    got = {r["feature"]: r for r in feature_skew(train, moved, ["a", "b", "same"]).collect()}
    # All live values lie in the first tenth of the training values, the other nine are empty.
    assert got["a"]["psi"] == pytest.approx(0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001))
    assert [(got[f]["psi"], got[f]["skew_rank"]) for f in ("b", "same")] == [(0.0, 2), (0.0, 3)]
    assert (got["a"]["train_mean"], got["a"]["live_mean"], got["a"]["skew_rank"]) == (10.5, 2.0, 1)
