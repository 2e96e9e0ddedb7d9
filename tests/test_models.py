"""Tree scoring, explanations, bundles and oversampling against brute-force versions."""

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk import config
from payrisk.operators import explain, trees
from payrisk.plans import live
from tests.conftest import data_dir


def traverse(ens, x):
    """Plain scorer: one row, one node at a time."""
    total = ens.base_margin
    for t in ens.trees:
        n = 0
        while t.left[n] != -1:
            v = x[t.feature[n]]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                left = t.default_left[n] == 1
            else:
                left = np.float32(v) < np.float32(t.value[n])
            n = t.left[n] if left else t.right[n]
        total += t.value[n]
    return total


def small_ensemble():
    # Two hand-made trees over four inputs; feature 3 is never used.
    t1 = trees.Tree(left=[1, -1, 3, -1, -1], right=[2, -1, 4, -1, -1], feature=[0, 0, 1, 0, 0],
                    value=[0.5, -0.4, 2.0, 0.3, 0.9], default_left=[1, 0, 0, 0, 0],
                    cover=[10.0, 4.0, 6.0, 2.0, 4.0])
    t2 = trees.Tree(left=[1, 3, -1, -1, -1], right=[2, 4, -1, -1, -1], feature=[2, 0, 0, 0, 0],
                    value=[1.0, 0.25, 0.7, -0.2, 0.1], default_left=[0, 1, 0, 0, 0],
                    cover=[8.0, 5.0, 3.0, 1.0, 4.0])
    return trees.Ensemble([t1, t2], ["a", "b", "c", "d"], 0.3, 4)


def coalition_value(ens, x, subset):
    def node_value(t, n):
        if t.left[n] == -1:
            return t.value[n]
        f = t.feature[n]
        if f in subset:
            v = x[f]
            left = (t.default_left[n] == 1) if math.isnan(v) else np.float32(v) < np.float32(t.value[n])
            return node_value(t, t.left[n] if left else t.right[n])
        lc, rc = t.cover[t.left[n]], t.cover[t.right[n]]
        return (lc * node_value(t, t.left[n]) + rc * node_value(t, t.right[n])) / (lc + rc)
    return ens.base_margin + sum(node_value(t, 0) for t in ens.trees)


def brute_shapley(ens, x):
    k = ens.num_feature
    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
            for s in itertools.combinations(others, size):
                phi[i] += w * (coalition_value(ens, x, set(s) | {i}) - coalition_value(ens, x, set(s)))
    return phi


def test_shap_matches_brute_force_and_adds_up():
    ens = small_ensemble()
    rng = np.random.default_rng(7)
    x = rng.uniform(-1, 3, size=(25, 4))
    x[3, 0] = np.nan
    phi = explain.shap_values(ens, x)
    base = explain.expected_value(ens)
    assert base == pytest.approx(coalition_value(ens, x[0], set()))
    margins = trees.numpy_margin(ens, x)
    for r in range(len(x)):
        assert phi[r] == pytest.approx(brute_shapley(ens, x[r]), abs=1e-12)
        assert base + phi[r].sum() == pytest.approx(margins[r], abs=1e-12)
        assert phi[r, 3] == 0.0


def test_top_contributions_are_ranked_without_a_shuffle(spark):
    ens = small_ensemble()
    names = ens.feature_names
    x = np.random.default_rng(8).uniform(-1, 3, size=(20, 4))
    df = spark.createDataFrame([(f"t{i}", *map(float, row)) for i, row in enumerate(x)],
                               ["transaction_id", *names])
    top = explain.top_contributions(explain.explain(df, ens), k=3)
    assert "Exchange" not in top._jdf.queryExecution().executedPlan().toString()
    got = {(r.transaction_id, r["rank"]): (r.name, r.shap) for r in top.collect()}
    assert len(got) == 60
    for i, phi in enumerate(explain.shap_values(ens, x)):
        best = sorted(range(4), key=lambda f: (-abs(phi[f]), f))[:3]
        assert [got[f"t{i}", k] for k in (1, 2, 3)] == [(names[f], pytest.approx(phi[f])) for f in best]


def test_expression_numpy_and_plain_scorers_agree(spark):
    root = data_dir("sf0.01")
    ens = live.stored_ensemble(spark, root)
    rows = live.serving_feature_vectors(spark, root)
    scored = {r.transaction_id: r for r in trees.score(rows, ens).collect()}
    pdf = rows.toPandas()
    x = pdf[ens.feature_names].astype("float64").to_numpy()
    vec = trees.numpy_margin(ens, x)
    for i, tid in enumerate(pdf["transaction_id"]):
        ref = traverse(ens, list(x[i]))
        assert scored[tid].margin == pytest.approx(ref, abs=1e-9)
        assert vec[i] == pytest.approx(ref, abs=1e-9)
        p = 1 / (1 + math.exp(-ref))
        assert scored[tid].model_prediction == int(p > 0.5)


def test_expression_and_vectorised_scorers_agree(spark):
    root = data_dir("sf0.01")
    ens = live.stored_ensemble(spark, root)
    rows = live.serving_feature_vectors(spark, root)
    features = [F.col(c).cast("double") for c in ens.feature_names]
    native = {r.transaction_id: r.margin for r in
              rows.select("transaction_id", trees.margin_expression(ens, features).alias("margin")).collect()}
    batched = {r.transaction_id: r.margin for r in trees.score(rows, ens).collect()}
    assert native.keys() == batched.keys()
    assert all(native[k] == pytest.approx(batched[k], abs=1e-9) for k in native)


def test_explanations_add_up_to_margins(spark):
    root = data_dir("sf0.01")
    shap = live.shap_explanations(spark, root)
    sums = shap.groupBy("transaction_id").agg(
        (F.sum("shap") + F.first("base_value")).alias("s"), F.count("*").alias("n"))
    margins = live.fixed_model_scoring(spark, root).select("transaction_id", "margin")
    joined = sums.join(margins, "transaction_id").collect()
    assert len(joined) == margins.count()
    assert all(r.n == 14 and r.s == pytest.approx(r.margin, abs=1e-9) for r in joined)
