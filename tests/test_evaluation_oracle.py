"""Evaluation and feedback jobs against their reference SQL."""

import pytest

from payrisk.plans import evaluation, training
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (evaluation, "f2_threshold_search", evaluation.F2_THRESHOLD_SEARCH_SQL),
    (evaluation, "threshold_metrics", evaluation.THRESHOLD_METRICS_SQL),
    (evaluation, "roc_auc", evaluation.ROC_AUC_SQL),
    (evaluation, "average_precision", evaluation.AVERAGE_PRECISION_SQL),
    (evaluation, "classification_report", evaluation.CLASSIFICATION_REPORT_SQL),
    (training, "feedback_window_read", training.FEEDBACK_WINDOW_READ_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, scale, module, name, sql):
    df = getattr(module, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binned_auc_within_a_hundredth(spark, scale):
    exact = evaluation.roc_auc(spark, data_dir(scale)).first()
    approx = evaluation.approx_roc_auc(spark, data_dir(scale)).first()
    assert (exact.positives, exact.negatives) == (approx.positives, approx.negatives)
    if exact.roc_auc is None:
        assert approx.roc_auc_estimate is None
    else:
        assert abs(exact.roc_auc - approx.roc_auc_estimate) <= 0.01
