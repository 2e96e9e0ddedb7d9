"""Training-set jobs against their reference SQL."""

import pytest

from payrisk.plans import training
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    ("training_data_fetch", training.TRAINING_DATA_FETCH_SQL),
    ("training_feature_build", training.TRAINING_FEATURE_BUILD_SQL),
    ("chronological_split", training.CHRONOLOGICAL_SPLIT_SQL),
    ("robust_amount_scaler", training.ROBUST_AMOUNT_SCALER_SQL),
    ("class_weights", training.CLASS_WEIGHTS_SQL),
    ("label_balance", training.LABEL_BALANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_training_job_matches_sql(spark, scale, name, sql):
    df = getattr(training, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), sql)
