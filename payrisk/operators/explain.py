"""Exact per-feature Shapley contributions of tree-ensemble scores.

The value of a coalition S of features is the expected margin where, at a
split on a feature outside S, a tree averages its two children weighted by
their cover, and otherwise follows the row's path (path-dependent TreeSHAP,
Lundberg et al., 2020).  For one leaf that value is a product over the
features on its path, so each feature's Shapley value follows from the
coefficients of the polynomial ``prod(B_g + A_g x)`` -- no enumeration of
coalitions.  Rows are processed in Arrow batches with NumPy on the
executors; the ensemble is broadcast once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.trees import Ensemble, Tree
from payrisk.session import ship_package

EXPLANATION_SCHEMA = ("transaction_id string, feature string, value double, shap double, "
                      "base_value double, rank int")


def leaf_paths(tree: Tree):
    """(leaf value, [(node, went_left, child cover share)]) for every leaf."""
    out = []
    stack = [(0, [])]
    while stack:
        node, path = stack.pop()
        if tree.left[node] == -1:
            out.append((tree.value[node], path))
            continue
        lc, rc = tree.cover[tree.left[node]], tree.cover[tree.right[node]]
        total = lc + rc
        share_l = lc / total if total > 0 else 0.5
        stack.append((tree.left[node], path + [(node, True, share_l)]))
        stack.append((tree.right[node], path + [(node, False, 1.0 - share_l)]))
    return out


def _shapley_weights(p: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(p - 1 - s) / math.factorial(p)
                     for s in range(p)])


def expected_value(ens: Ensemble) -> float:
    """Margin of the empty coalition: the base value shared by all rows."""
    total = ens.base_margin
    for tree in ens.trees:
        for value, path in leaf_paths(tree):
            w = 1.0
            for _, _, share in path:
                w *= share
            total += value * w
    return total


def shap_values(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Shapley values (rows x features) of a batch; NaN marks a missing input."""
    n, nf = x.shape
    phi = np.zeros((n, nf))
    xf = x.astype(np.float32)
    for tree in ens.trees:
        split32 = np.asarray(tree.value, dtype=np.float32)
        for value, path in leaf_paths(tree):
            if not path:
                continue
            a: dict[int, np.ndarray] = {}
            b: dict[int, float] = {}
            for node, went_left, share in path:
                f = tree.feature[node]
                v = xf[:, f]
                left = np.where(np.isnan(v), tree.default_left[node] == 1, v < split32[node])
                follows = (left if went_left else ~left).astype(np.float64)
                a[f] = a.get(f, np.ones(n)) * follows
                b[f] = b.get(f, 1.0) * share
            feats = list(a)
            p = len(feats)
            weights = _shapley_weights(p)
            for f in feats:
                poly = [np.ones(n)]
                for g in feats:
                    if g == f:
                        continue
                    nxt = [poly[0] * b[g]]
                    for s in range(1, len(poly)):
                        nxt.append(poly[s] * b[g] + poly[s - 1] * a[g])
                    nxt.append(poly[-1] * a[g])
                    poly = nxt
                acc = np.zeros(n)
                for s, coef in enumerate(poly):
                    acc += weights[s] * coef
                phi[:, f] += value * (a[f] - b[f]) * acc
    return phi


def explain(df: DataFrame, ens: Ensemble, id_col: str = "transaction_id",
            features: list[str] | None = None) -> DataFrame:
    """One row per (transaction, feature): input value, Shapley value, base value, rank.

    ``rank`` 1 is the transaction's largest absolute contribution; ties go to the feature listed first.
    """
    names = features or ens.feature_names
    spark = df.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(ens)
    base = expected_value(ens)

    def run(batches):
        model = shipped.value
        for pdf in batches:
            x = pdf[names].astype("float64").to_numpy()
            phi = shap_values(model, x)
            k = len(names)
            ranks = np.argsort(np.argsort(-np.abs(phi), axis=1, kind="stable"), axis=1) + 1
            yield pd.DataFrame({
                "transaction_id": np.repeat(pdf[id_col].to_numpy(), k),
                "feature": np.tile(np.asarray(names, dtype=object), len(pdf)),
                "value": x.reshape(-1),
                "shap": phi.reshape(-1),
                "base_value": np.full(len(pdf) * k, base),
                "rank": ranks.reshape(-1).astype(np.int32),
            })

    return df.select(id_col, *names).mapInPandas(run, EXPLANATION_SCHEMA)


def top_contributions(explanations: DataFrame, k: int = 6, id_col: str = "transaction_id") -> DataFrame:
    """The ``k`` features with the largest absolute contribution per transaction, by the rank they were explained with."""
    return (explanations.where(F.col("rank") <= k)
            .select(id_col, "rank", F.col("feature").alias("name"), "value", "shap"))
