"""The fixed 30-feature schema and model order shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Feature names and types in model order.
FEATURES: list[tuple[str, str]] = [
    ("url_length", "int"),
    ("digit_ratio", "double"),
    ("special_char_ratio", "double"),
    ("url_entropy", "double"),
    ("has_ip_address", "int"),
    ("has_at_symbol", "int"),
    ("has_non_standard_port", "int"),
    ("uses_http", "int"),
    ("domain_age_days", "int"),
    ("registration_length_days", "int"),
    ("domain_expiry_proximity_days", "int"),
    ("whois_data_available", "int"),
    ("has_a_or_aaaa_record", "int"),
    ("has_ns_record", "int"),
    ("has_mx_record", "int"),
    ("num_name_servers", "int"),
    ("num_forms", "int"),
    ("has_password_field", "int"),
    ("has_identity_field", "int"),
    ("has_sensitive_input", "int"),
    ("has_external_form_action", "int"),
    ("has_insecure_form_action", "int"),
    ("credential_language_present", "int"),
    ("brand_domain_mismatch", "int"),
    ("num_iframes", "int"),
    ("hidden_or_suspicious_iframe", "int"),
    ("page_fetch_success", "int"),
    ("http_status_category", "int"),
    ("redirect_count", "int"),
    ("final_domain_changed", "int"),
]
FEATURE_NAMES: list[str] = [name for name, _ in FEATURES]
LEXICAL = FEATURE_NAMES[0:8]
WHOIS_DAYS = FEATURE_NAMES[8:11]
WHOIS = FEATURE_NAMES[8:12]
DNS = FEATURE_NAMES[12:16]
CONTENT = FEATURE_NAMES[16:26]
RETRIEVAL = FEATURE_NAMES[26:30]
FLOAT_FEATURES = ["digit_ratio", "special_char_ratio", "url_entropy"]

# Classifier names in the fixed comparison order (ties go to the earlier one).
MODEL_ORDER: list[str] = [
    "random_forest", "decision_tree", "svm", "logistic_regression",
    "knn", "naive_bayes", "mlp", "boosted_trees",
]


def spark_type(name: str) -> T.DataType:
    return {"int": T.IntegerType(), "double": T.DoubleType()}[name]


def feature_struct() -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t)) for n, t in FEATURES])
