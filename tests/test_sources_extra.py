"""Reading a JSON tree model, selecting model inputs, report projection."""

import json
import math
import os
import tempfile

import numpy as np
import pytest

from payrisk.operators import trees


def test_json_tree_model_reads_into_ensemble_tables(spark):
    # A made-up two-tree model in the boosted-tree JSON layout.
    model = {"learner": {
        "feature_names": ["f0", "f1"],
        "objective": {"name": "binary:logistic"},
        "learner_model_param": {"base_score": "[2.5E-1]", "num_feature": "2"},
        "gradient_booster": {"model": {"trees": [
            {"id": 0, "left_children": [1, -1, -1], "right_children": [2, -1, -1],
             "split_indices": [0, 0, 0], "split_conditions": [0.5, -0.2, 0.3],
             "default_left": [1, 0, 0], "sum_hessian": [10.0, 4.0, 6.0]},
            {"id": 1, "left_children": [1, -1, -1], "right_children": [2, -1, -1],
             "split_indices": [1, 0, 0], "split_conditions": [2.0, 0.1, -0.1],
             "default_left": [0, 0, 0], "sum_hessian": [10.0, 5.0, 5.0]}]}}}}
    path = os.path.join(tempfile.mkdtemp(prefix="json-model-"), "model.json")
    with open(path, "w") as fh:
        json.dump(model, fh)
    tree_df, meta_df = trees.read_tree_model_json(spark, path)
    ens = trees.load_ensemble(tree_df, meta_df)
    assert ens.base_score == 0.25 and ens.feature_names == ["f0", "f1"]
    m = trees.numpy_margin(ens, np.array([[0.0, 3.0], [1.0, 1.0]]))
    base = math.log(0.25 / 0.75)
    assert m[0] == pytest.approx(base - 0.2 - 0.1)
    assert m[1] == pytest.approx(base + 0.3 + 0.1)
    nodes = trees.node_table(tree_df, meta_df).collect()
    assert len(nodes) == 6 and {n.feature_name for n in nodes if not n.is_leaf} == {"f0", "f1"}
