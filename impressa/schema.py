"""Column names, declared schemas and fixed constants of the impression data."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a logged impression, in table order.
IMPRESSION_FIELDS = (
    ("impression_id", T.LongType()),
    ("user_id", T.LongType()),
    ("device_type", T.StringType()),
    ("os_version", T.StringType()),
    ("region", T.StringType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("ad_category", T.StringType()),
    ("content_type", T.StringType()),
    ("historical_ctr", T.DoubleType()),
    ("session_length_sec", T.DoubleType()),
    ("clicked", T.IntegerType()),
    ("shown_at", T.TimestampNTZType()),
    ("logged_at", T.TimestampNTZType()),
)
IMPRESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in IMPRESSION_FIELDS])
IMPRESSION_COLUMNS = tuple(n for n, _ in IMPRESSION_FIELDS)

# The twelve columns an impression CSV export may carry (no timestamps).
EXPORT_FIELDS = IMPRESSION_FIELDS[:12]

MODEL_SCORE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("impression_id", T.LongType()),
    T.StructField("y_true", T.IntegerType()),
    T.StructField("y_proba", T.DoubleType()),
])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_rows_per_leaf", T.IntegerType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("hidden_layers", T.ArrayType(T.IntegerType())),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("random_state", T.IntegerType()),
    T.StructField("is_tree_candidate", T.BooleanType()),
])

# Columns the ETL requires to be present (non-NULL, and not NaN for doubles).
REQUIRED_COLUMNS = (
    "user_id",
    "device_type",
    "hour_of_day",
    "day_of_week",
    "ad_category",
    "historical_ctr",
    "clicked",
)

# Hours counted as peak traffic, and the weekend days (Monday is 0).
PEAK_HOURS = (8, 9, 18, 19, 20, 21)
WEEKEND_DAYS = (5, 6)
# Longest session length kept by cleaning; missing lengths become this value.
SESSION_CAP_SEC = 5000.0

# Device types by tier: tier 3 and tier 2; every other value is tier 1.
TIER_3_DEVICES = ("flagship_android", "ios")
TIER_2_DEVICES = ("mid_android",)

# Classifier inputs: categorical blocks first, then the numeric features.
CATEGORICAL_COLUMNS = ("device_type", "os_version", "region", "ad_category", "content_type")
NUMERIC_COLUMNS = (
    "hour_of_day",
    "day_of_week",
    "historical_ctr",
    "session_length_log",
    "is_peak_hour",
    "is_weekend",
    "device_tier",
)
TARGET_COLUMN = "clicked"

ROW_FEATURE_COLUMNS = ("is_peak_hour", "is_weekend", "device_tier", "session_length_log")

# Per-user profile measures, in clustering order.
PROFILE_MEASURES = (
    "avg_historical_ctr",
    "observed_ctr",
    "avg_session_length",
    "impression_count",
    "distinct_categories_seen",
    "peak_hour_ratio",
)

# Fields a scoring request must carry, in the order errors are reported.
REQUEST_STRING_FIELDS = ("device_type", "os_version", "region", "ad_category", "content_type")
REQUEST_FIELDS = REQUEST_STRING_FIELDS + (
    "hour_of_day",
    "day_of_week",
    "historical_ctr",
    "session_length_sec",
)

# Metric columns shared by every model evaluation, in report order.
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1", "roc_auc", "log_loss")

# Machine epsilon of float64: log loss clips probabilities to [EPS, 1 - EPS].
FLOAT64_EPS = 2.220446049250313e-16
