"""Boosted-tree ensembles stored as node tables: flatten, compile, score.

An ensemble is a table with one row per tree of parallel node arrays
(``left_children``, ``right_children``, ``split_indices``,
``split_conditions``, ``default_left``, ``sum_hessian``) plus a one-row
header with the base score and feature names.  ``left_children = -1`` marks a
leaf whose value sits in ``split_conditions``.  A row goes left when its
feature, rounded to float32, is below the split; a missing feature follows
``default_left``.

The model, not the data, is brought to the driver (its size is checked).
Rows are scored by a vectorised NumPy traversal in an Arrow-batched UDF that
receives only the feature columns.  ``margin_expression`` states the same margin
as one native expression, for small ensembles where no Python may run.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.session import ship_package

# Largest ensemble (total nodes) that may be brought to the driver at all.
MAX_MODEL_NODES = 5_000_000


@dataclass
class Tree:
    left: list[int]
    right: list[int]
    feature: list[int]
    value: list[float]
    default_left: list[int]
    cover: list[float]

    @property
    def size(self) -> int:
        return len(self.left)


@dataclass
class Ensemble:
    trees: list[Tree]
    feature_names: list[str]
    base_score: float
    num_feature: int
    model_id: str = "model"
    objective: str = "binary:logistic"
    extra: dict = field(default_factory=dict)

    @property
    def base_margin(self) -> float:
        p = self.base_score
        return math.log(p / (1.0 - p))


def parse_base_score(text: str) -> float:
    """The probability in a bracketed score text such as ``[1E-1]``."""
    match = re.search(r"[-+0-9.eE]+", str(text))
    if match is None:
        raise ValueError(f"unreadable base score: {text!r}")
    return float(match.group(0))


def check_size(trees: DataFrame) -> None:
    """Refuse a node table that is too large to bring to the driver."""
    nodes = trees.select(F.sum(F.size("left_children"))).first()[0] or 0
    if nodes > MAX_MODEL_NODES:
        raise ValueError(f"ensemble has {nodes} nodes, above the limit {MAX_MODEL_NODES}")


def load_ensemble(trees: DataFrame, meta: DataFrame) -> Ensemble:
    """Bring a stored ensemble to the driver after checking its size."""
    check_size(trees)
    header = meta.limit(2).collect()
    if len(header) != 1:
        raise ValueError("model header must have exactly one row")
    h = header[0]
    out = []
    for r in trees.orderBy("tree_id").collect():
        out.append(Tree(list(r.left_children), list(r.right_children), list(r.split_indices),
                        [float(v) for v in r.split_conditions], list(r.default_left),
                        [float(v) for v in r.sum_hessian]))
    ens = Ensemble(out, list(h.feature_names), parse_base_score(h.base_score),
                   int(h.num_feature), h.model_id, h.objective)
    check_features(ens)
    return ens


def check_features(ens: Ensemble, expected: int | None = None) -> None:
    """Reject an ensemble whose feature count disagrees with its header or the scorer."""
    if len(ens.feature_names) != ens.num_feature:
        raise ValueError(f"model names {len(ens.feature_names)} features but declares "
                         f"{ens.num_feature}")
    if expected is not None and ens.num_feature != expected:
        raise ValueError(f"model expects {ens.num_feature} features, scorer supplies {expected}")
    for t in ens.trees:
        for n in range(t.size):
            if t.left[n] != -1 and not 0 <= t.feature[n] < ens.num_feature:
                raise ValueError(f"split on feature {t.feature[n]} outside the model's inputs")


def node_table(trees: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per (tree, node) with feature names, split and leaf values."""
    names = meta.select("feature_names").first()[0]
    name_array = F.array(*[F.lit(n) for n in names])
    z = F.arrays_zip("left_children", "right_children", "split_indices", "split_conditions",
                     "default_left", "sum_hessian")
    flat = trees.select("tree_id", F.posexplode(z).alias("node_id", "n"))
    is_leaf = F.col("n.left_children") == -1

    def inner(c: Column) -> Column:
        return F.when(~is_leaf, c)

    return flat.select(
        "tree_id",
        F.col("node_id").cast("int").alias("node_id"),
        is_leaf.alias("is_leaf"),
        inner(F.col("n.left_children")).alias("left_child"),
        inner(F.col("n.right_children")).alias("right_child"),
        inner(F.col("n.split_indices")).alias("feature_index"),
        inner(F.try_element_at(name_array, F.col("n.split_indices") + 1)).alias("feature_name"),
        inner(F.col("n.split_conditions")).alias("split_value"),
        inner(F.col("n.default_left") == 1).alias("default_left"),
        F.when(is_leaf, F.col("n.split_conditions")).alias("leaf_value"),
        F.col("n.sum_hessian").alias("cover"),
    )


def _goes_left(x: Column, split: float, default_left: int) -> Column:
    xf = x.cast("float")
    missing = x.isNull() | F.isnan(x)
    return F.when(missing, F.lit(bool(default_left))).otherwise(xf < F.lit(split).cast("float"))


def tree_expression(tree: Tree, columns: list[Column]) -> Column:
    """A nested CASE expression evaluating one tree to its leaf value."""
    def build(n: int) -> Column:
        if tree.left[n] == -1:
            return F.lit(tree.value[n])
        cond = _goes_left(columns[tree.feature[n]], tree.value[n], tree.default_left[n])
        return F.when(cond, build(tree.left[n])).otherwise(build(tree.right[n]))
    return build(0)


def margin_expression(ens: Ensemble, columns: list[Column]) -> Column:
    total = F.lit(ens.base_margin)
    for t in ens.trees:
        total = total + tree_expression(t, columns)
    return total


def tree_arrays(ens: Ensemble):
    """Pad the trees into dense NumPy arrays for vectorised traversal."""
    width = max(t.size for t in ens.trees)
    k = len(ens.trees)
    left = np.full((k, width), -1, dtype=np.int64)
    right = np.full((k, width), -1, dtype=np.int64)
    feat = np.zeros((k, width), dtype=np.int64)
    val = np.zeros((k, width), dtype=np.float64)
    dleft = np.zeros((k, width), dtype=bool)
    cover = np.zeros((k, width), dtype=np.float64)
    for i, t in enumerate(ens.trees):
        n = t.size
        left[i, :n] = t.left
        right[i, :n] = t.right
        feat[i, :n] = t.feature
        val[i, :n] = t.value
        dleft[i, :n] = np.asarray(t.default_left) == 1
        cover[i, :n] = t.cover
    return left, right, feat, val, dleft, cover


def numpy_margin(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Margins of a batch of rows (n x features, NaN for missing)."""
    return _traverse(tree_arrays(ens), ens.base_margin, x)


def _traverse(arrays, base_margin: float, x: np.ndarray) -> np.ndarray:
    left, right, feat, val, dleft, _ = arrays
    n = x.shape[0]
    xf = x.astype(np.float32)
    split32 = val.astype(np.float32)
    total = np.full(n, base_margin)
    rows = np.arange(n)
    for i in range(left.shape[0]):
        node = np.zeros(n, dtype=np.int64)
        while True:
            inner = left[i, node] != -1
            if not inner.any():
                break
            f = feat[i, node]
            v = xf[rows, f]
            go_left = np.where(np.isnan(v), dleft[i, node], v < split32[i, node])
            nxt = np.where(go_left, left[i, node], right[i, node])
            node = np.where(inner, nxt, node)
        total += val[i, node]
    return total


def score(df: DataFrame, ens: Ensemble, threshold: float = 0.5,
          features: list[str] | None = None) -> DataFrame:
    """Add ``margin``, ``fraud_probability`` and ``model_prediction``.

    Feature ``j`` is the column named ``features[j]`` (default: the model's
    own feature names).  The prediction is 1 when the probability exceeds
    ``threshold``.
    """
    names = features or ens.feature_names
    check_features(ens, len(names))
    features_in = [F.col(c).cast("double") for c in names]
    out = df.withColumn("margin", margin_udf(df.sparkSession, ens)(*features_in))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (out.withColumn("fraud_probability", prob)
            .withColumn("model_prediction",
                        (F.col("fraud_probability") > threshold).cast("int")))


def margin_udf(spark, ens: Ensemble):
    """A vectorised (Arrow-batched) UDF computing margins from the feature columns.

    Only the feature columns cross to Python; the ensemble travels once as a
    broadcast of dense NumPy arrays.
    """
    ship_package(spark)
    shipped = spark.sparkContext.broadcast((tree_arrays(ens), ens.base_margin))

    @F.pandas_udf("double")
    def margin(*features: pd.Series) -> pd.Series:
        x = np.column_stack([f.to_numpy(dtype="float64", na_value=np.nan) for f in features])
        return pd.Series(_traverse(*shipped.value, x))

    return margin


def read_tree_model_json(spark, path: str):
    """Read a boosted-tree model saved as JSON into (tree table, header table).

    The file holds ``learner.gradient_booster.model.trees`` (per-tree node
    arrays) and ``learner.learner_model_param`` (``base_score``,
    ``num_feature``) plus optional ``learner.feature_names``.  The result has
    the shapes of the stored ensemble tables, so ``load_ensemble``,
    ``node_table`` and the scorers apply unchanged.
    """
    doc = spark.read.option("multiLine", True).json(path)
    learner = F.col("learner")
    trees = doc.select(F.posexplode(learner["gradient_booster"]["model"]["trees"]).alias("i", "t"))
    tree_df = trees.select(
        F.coalesce(F.col("t.id"), F.col("i")).cast("int").alias("tree_id"),
        F.col("t.left_children").cast("array<int>").alias("left_children"),
        F.col("t.right_children").cast("array<int>").alias("right_children"),
        F.col("t.split_indices").cast("array<int>").alias("split_indices"),
        F.col("t.split_conditions").cast("array<double>").alias("split_conditions"),
        F.col("t.default_left").cast("array<int>").alias("default_left"),
        F.col("t.sum_hessian").cast("array<double>").alias("sum_hessian"))
    names = (learner["feature_names"] if "feature_names" in doc.select("learner.*").columns
             else F.lit(None).cast("array<string>"))
    fields = doc.select("learner.*").columns
    objective = (learner["objective"]["name"].cast("string") if "objective" in fields
                 else F.lit("binary:logistic"))
    meta_df = doc.select(
        F.lit("json-model").alias("model_id"),
        objective.alias("objective"),
        learner["learner_model_param"]["base_score"].cast("string").alias("base_score"),
        learner["learner_model_param"]["num_feature"].cast("string").alias("num_feature"),
        F.size(learner["gradient_booster"]["model"]["trees"]).alias("num_trees"),
        names.alias("feature_names"))
    return tree_df, meta_df
