"""History jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from payrisk.plans import history
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    ("user_amount_profiles", history.USER_AMOUNT_PROFILES_SQL),
    ("amount_deviation", history.AMOUNT_DEVIATION_SQL),
    ("temporal_features", history.TEMPORAL_FEATURES_SQL),
    ("trailing_hour_velocity", history.TRAILING_HOUR_VELOCITY_SQL),
    ("cumulative_user_velocity", history.CUMULATIVE_USER_VELOCITY_SQL),
    ("terminal_fraud_rates", history.TERMINAL_FRAUD_RATES_SQL),
    ("transaction_dedupe", history.TRANSACTION_DEDUPE_SQL),
    ("rule_backtest", history.RULE_BACKTEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_job_matches_sql(spark, scale, name, sql):
    df = getattr(history, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), sql)
