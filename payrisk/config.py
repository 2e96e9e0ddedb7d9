"""Constants shared by the operators: model inputs, rule limits, texts.

Every threshold below is also a keyword parameter of the operator that uses
it; these are only the defaults.
"""

# The 14 model inputs, in the position order the tree ensembles use.
MODEL_FEATURES = [
    "amount",
    "hour_sin",
    "hour_cos",
    "day_of_week",
    "is_weekend",
    "tx_count_1h",
    "tx_count_24h",
    "amount_last_1h",
    "user_amount_mean",
    "user_amount_std",
    "amount_z_score",
    "avg_diff_ratio",
    "terminal_fraud_rate",
    "amount_x_tx_count",
]

# Keys of the JSON feature snapshot stored with each scored payment.
SNAPSHOT_FEATURES = [
    "amount",
    "hour_sin",
    "hour_cos",
    "is_weekend",
    "tx_count_1h",
    "amount_last_1h",
    "tx_count_24h",
    "amount_z_score",
    "avg_diff_ratio",
]

# Anonymised card components carried in snapshots and card records.
V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# Fixed centre for the travel check (roughly the centre of the contiguous US).
CENTRE_LAT = 39.8
CENTRE_LON = -98.6
EARTH_RADIUS_KM = 6371.0
IMPOSSIBLE_TRAVEL_KM = 20000.0

# Merchant ids with this exact prefix count as high-risk.
RISKY_MERCHANT_PREFIX = "M_00"

# Serving stand-ins used when only a short window is known.
DEFAULT_USER_MEAN = 100.0
SERVING_STD_FACTOR = 0.5
SERVING_DAY_FACTOR = 24
SERVING_TERMINAL_RATE = 0.05

# Early-morning hours treated as high risk by the model features (inclusive).
HIGH_RISK_FIRST_HOUR = 1
HIGH_RISK_LAST_HOUR = 5

# Ratio/z-score epsilon used by the training features.
TRAINING_EPS = 0.000001

# Drift grading against the expected mean amount.
DRIFT_BASELINE = 50.0
DRIFT_WARNING = 0.5
DRIFT_CRITICAL = 1.0

# Threshold search grid (i / 100 for i in this range) and evaluation costs.
THRESHOLD_GRID = range(10, 70)
COST_FALSE_POSITIVE = 5
COST_FALSE_NEGATIVE = 100
GATE_MIN_RECALL = 0.9
GATE_MIN_PRECISION = 0.8

# Ensemble member weights: ratio-weighted, balanced, plain.
BLEND_WEIGHTS = {"ratio": 0.4, "balanced": 0.35, "plain": 0.25}

# Lateness limit of the live stream and the length of its velocity windows, which slide by a minute.
LATENESS = "1 minute"
VELOCITY_WINDOW_MINUTES = 60
