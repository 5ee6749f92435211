"""Declared schemas and column lists.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw authentication event: nine positional text columns, as a headerless log delivers them.
AUTH_COLUMNS = [
    "time",
    "source_user",
    "destination_user",
    "source_computer",
    "destination_computer",
    "authentication_type",
    "logon_type",
    "orientation",
    "success",
]
AUTH_RAW = StructType([StructField(c, StringType(), True) for c in AUTH_COLUMNS])

# Known-bad event keys: time, source user, source computer, destination computer.
REDTEAM_COLUMNS = ["time", "user", "source_computer", "destination_computer"]
REDTEAM_RAW = StructType([StructField(c, StringType(), True) for c in REDTEAM_COLUMNS])

# The auth_log columns a key is matched against, in key order.
AUTH_KEY_COLUMNS = ["time", "source_user", "source_computer", "destination_computer"]

# Model features of an authentication event.
AUTH_CATEGORICAL = ["authentication_type", "logon_type", "orientation", "success"]
AUTH_NUMERIC = ["hour_of_day", "machine_account", "same_computer"]
AUTH_FEATURES = AUTH_CATEGORICAL + AUTH_NUMERIC
AUTH_LABEL = "redteam"
AUTH_CLASSES = ("normal", "redteam")  # negative, positive

AUTH_SAMPLE = StructType(
    [StructField("time", StringType(), True)]
    + [StructField(c, StringType(), True) for c in AUTH_CATEGORICAL]
    + [
        StructField("hour_of_day", LongType(), True),
        StructField("machine_account", BooleanType(), True),
        StructField("same_computer", BooleanType(), True),
        StructField("redteam", StringType(), True),
    ]
)
AUTH_SAMPLE_COLUMNS = [f.name for f in AUTH_SAMPLE.fields]

# Security alerts.
ALERT_CATEGORICAL = [
    "alert_type",
    "severity",
    "asset_criticality",
    "source_reputation",
    "mitre_tactic",
]
ALERT_NUMERIC = ["failed_logins", "unusual_hour", "geo_anomaly", "known_ioc"]
ALERT_FEATURES = [
    "alert_type",
    "severity",
    "asset_criticality",
    "source_reputation",
    "failed_logins",
    "unusual_hour",
    "geo_anomaly",
    "known_ioc",
    "mitre_tactic",
]
ALERT_LABEL = "disposition"
ALERT_CLASSES = ("benign", "actionable")  # negative, positive

ALERT = StructType(
    [
        StructField("alert_id", LongType(), True),
        StructField("created_at", TimestampNTZType(), True),
        StructField("alert_type", StringType(), True),
        StructField("severity", StringType(), True),
        StructField("asset_criticality", StringType(), True),
        StructField("source_reputation", StringType(), True),
        StructField("failed_logins", IntegerType(), True),
        StructField("unusual_hour", BooleanType(), True),
        StructField("geo_anomaly", BooleanType(), True),
        StructField("known_ioc", BooleanType(), True),
        StructField("mitre_tactic", StringType(), True),
        StructField("disposition", StringType(), True),
    ]
)

# What analysts did with alerts.
TRIAGE = StructType(
    [
        StructField("entry_id", LongType(), True),
        StructField("alert_id", LongType(), True),
        StructField("acted_at", TimestampNTZType(), True),
        StructField("action", StringType(), True),
        StructField("analyst", StringType(), True),
    ]
)

FEATURE_WEIGHTS = StructType(
    [
        StructField("weight_id", LongType(), True),
        StructField("model", StringType(), True),
        StructField("feature", StringType(), True),
        StructField("level", StringType(), True),
        StructField("weight", DoubleType(), True),
    ]
)

# Thirteen-field evaluation record at one threshold.
METRIC_FIELDS = [
    "threshold",
    "roc_auc",
    "average_precision",
    "redteam_precision",
    "redteam_recall",
    "redteam_f1",
    "normal_precision",
    "normal_recall",
    "false_positive_rate",
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
]
