"""Column names, types and business constants of the credit-risk tables.

Everything here is plain data: the feature lists in their two orders (as the
application tables store them, and as the models take them), the allowed input
ranges, the scoring form's default values and the label texts of the bands and
tiers. Operators import these instead of repeating literals.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 bureau features in the order the application tables store them.
FEATURES_TABLE_ORDER = [
    "fico_score",
    "vantage_score",
    "vendor_bankruptcy_score",
    "num_open_trades",
    "num_trades_ever",
    "revolving_utilization_pct",
    "total_revolving_balance",
    "total_installment_balance",
    "num_delinq_30_12m",
    "num_delinq_60_12m",
    "num_delinq_90_ever",
    "months_since_oldest_trade",
    "months_since_newest_trade",
    "num_inquiries_6m",
    "bankruptcy_flag",
    "payment_velocity_trend",
    "balance_trend_12m",
]

# The same 17 features in the order of the model signature (and of the
# monitoring tables).
FEATURES_MODEL_ORDER = [
    "fico_score",
    "vantage_score",
    "num_open_trades",
    "num_trades_ever",
    "revolving_utilization_pct",
    "total_revolving_balance",
    "num_delinq_30_12m",
    "num_delinq_60_12m",
    "num_delinq_90_ever",
    "months_since_oldest_trade",
    "months_since_newest_trade",
    "num_inquiries_6m",
    "bankruptcy_flag",
    "total_installment_balance",
    "payment_velocity_trend",
    "balance_trend_12m",
    "vendor_bankruptcy_score",
]

# Features stored as double; all others are int.
DOUBLE_FEATURES = {
    "revolving_utilization_pct",
    "total_revolving_balance",
    "total_installment_balance",
    "payment_velocity_trend",
    "balance_trend_12m",
}


def feature_type(name: str) -> T.DataType:
    return T.DoubleType() if name in DOUBLE_FEATURES else T.IntegerType()


# Allowed input ranges of the scoring form, inclusive: (low, high).
FEATURE_RANGES = {
    "fico_score": (300, 850),
    "vantage_score": (300, 850),
    "vendor_bankruptcy_score": (1, 999),
    "num_open_trades": (1, 30),
    "num_trades_ever": (2, 60),
    "revolving_utilization_pct": (0.0, 100.0),
    "total_revolving_balance": (0.0, 200000.0),
    "total_installment_balance": (0.0, 300000.0),
    "num_delinq_30_12m": (0, 8),
    "num_delinq_60_12m": (0, 5),
    "num_delinq_90_ever": (0, 10),
    "months_since_oldest_trade": (6, 480),
    "months_since_newest_trade": (0, 60),
    "num_inquiries_6m": (0, 12),
    "bankruptcy_flag": (0, 1),
    "payment_velocity_trend": (-1.0, 1.0),
    "balance_trend_12m": (-1.0, 1.0),
}

# Initial values of the scoring form, used to fill missing inputs.
FORM_DEFAULTS = {
    "fico_score": 680,
    "vantage_score": 670,
    "vendor_bankruptcy_score": 500,
    "num_open_trades": 8,
    "num_trades_ever": 15,
    "revolving_utilization_pct": 45.0,
    "total_revolving_balance": 12000.0,
    "total_installment_balance": 25000.0,
    "num_delinq_30_12m": 0,
    "num_delinq_60_12m": 0,
    "num_delinq_90_ever": 0,
    "months_since_oldest_trade": 180,
    "months_since_newest_trade": 12,
    "num_inquiries_6m": 1,
    "bankruptcy_flag": 0,
    "payment_velocity_trend": 0.1,
    "balance_trend_12m": 0.0,
}

# Credit-score bands, lowest first: the six-band report and the four-band check.
SIX_BAND_EDGES = [580, 620, 670, 740, 800]
SIX_BAND_LABELS = [
    "1: <580 (Deep Subprime)",
    "2: 580-619 (Subprime)",
    "3: 620-669 (Near Prime)",
    "4: 670-739 (Prime)",
    "5: 740-799 (Super Prime)",
    "6: 800+ (Exceptional)",
]
FOUR_BAND_EDGES = [580, 670, 740]
FOUR_BAND_LABELS = ["1: <580", "2: 580-669", "3: 670-739", "4: 740+"]

# Risk tiers of a default probability, lowest first. The report's labels put an
# edge value in the higher tier; the decision screen's put it in the lower one.
TIER_EDGES = [0.15, 0.35, 0.50, 0.70]
REPORT_TIER_LABELS = [
    "1: Very Low Risk",
    "2: Low Risk",
    "3: Medium Risk",
    "4: High Risk",
    "5: Very High Risk",
]
SCREEN_TIER_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]

# Decision rule: decline when the probability is strictly above this.
DECISION_THRESHOLD = 0.35
# The models' own cutoff for a hard class.
MODEL_CUTOFF = 0.5

# Application tables.
APPLICATION_KEY_COLUMNS = ["applicant_id"]
LABEL = "default_18m"


def application_schema(with_label: bool = True, arrivals: bool = False) -> T.StructType:
    """Declared schema of loan_applications (or new_applications with arrivals=True)."""
    fields = [T.StructField("applicant_id", T.StringType())]
    fields += [T.StructField(f, feature_type(f)) for f in FEATURES_TABLE_ORDER]
    if with_label:
        fields.append(T.StructField(LABEL, T.IntegerType()))
    fields += [
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
    if arrivals:
        fields += [
            T.StructField("arrived_at", T.TimestampNTZType()),
            T.StructField("batch_id", T.LongType()),
        ]
    return T.StructType(fields)


MONITOR_COLUMNS = (
    ["applicant_id"]
    + FEATURES_MODEL_ORDER
    + ["prob_default", "actual_default", "scored_at", "predicted_default", "product_type", "channel"]
)

# Columns of the monitor source with a fixed role; the rest are features.
MONITOR_ROLES = {
    "applicant_id": "id",
    "scored_at": "timestamp",
    "prob_default": "score",
    "predicted_default": "class",
    "actual_default": "actual",
    "product_type": "segment",
    "channel": "segment",
}

# Columns that drift and statistics reports cover: features, score and actual.
MONITORED_COLUMNS = FEATURES_MODEL_ORDER + ["prob_default", "actual_default"]

DECISION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.StringType()),
        T.StructField("prob_default", T.DoubleType()),
        T.StructField("decision", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

BUREAU_COLUMNS = ["applicant_id"] + FEATURES_TABLE_ORDER + ["bureau_note"]
