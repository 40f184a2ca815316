"""Schemas of the jobs' input tables, as mappings from column name to Spark SQL type.

All timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

PAIR_KEYS = ("user_id", "product_id")
LABEL = "will_repurchase"

# The model's 14 input features, in their default order.
FEATURES: Schema = {
    "events_count": "bigint",
    "amount_max": "double",
    "amount_mean": "double",
    "amount_min": "double",
    "amount_sum": "double",
    "total_spend": "double",
    "avg_transaction_amount": "double",
    "days_since_last_purchase": "bigint",
    "repeat_purchase_count": "bigint",
    "purchase_count": "bigint",
    "view_count": "bigint",
    "product_view_count": "bigint",
    "product_purchase_count": "bigint",
    "view_to_purchase_ratio": "double",
}

# Aliases used for five of the features in cache payloads and CSV training files.
LONG_FEATURE_NAMES = {
    "events_count": "COUNT(events)",
    "amount_max": "MAX(events.amount)",
    "amount_mean": "MEAN(events.amount)",
    "amount_min": "MIN(events.amount)",
    "amount_sum": "SUM(events.amount)",
}

# Product variety, purchase interval and weekend ratio: in the user view, but not model inputs.
HABIT_FEATURES: Schema = {
    "distinct_products_viewed": "bigint",
    "distinct_products_purchased": "bigint",
    "avg_days_between_purchases": "double",
    "weekend_purchase_ratio": "double",
}

EVENTS: Schema = {
    "user_id": "string",
    "product_id": "string",
    "event_type": "string",
    "amount": "decimal(18,2)",
    "event_time": "timestamp_ntz",
}

CSV_LINES: Schema = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

MESSAGES: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "message_key": "string",
    "message_value": "string",
}

TRAINING_SET: Schema = {
    "user_id": "string",
    "product_id": "string",
    "cutoff_time": "timestamp_ntz",
    **FEATURES,
    LABEL: "int",
}

TRAINING_FILE: Schema = {"row_id": "bigint", **TRAINING_SET}

CACHE_WRITES: Schema = {
    "write_id": "bigint",
    "written_at": "timestamp_ntz",
    "cache_key": "string",
    "payload": "string",
}

REQUESTS: Schema = {
    "request_id": "bigint",
    "batch_id": "bigint",
    "requested_at": "timestamp_ntz",
    "user_id": "string",
    "product_id": "string",
    "current_amount": "double",
    "event_type": "string",
}

PREDICTIONS: Schema = {
    "prediction_id": "bigint",
    "prediction_timestamp": "timestamp_ntz",
    "user_id": "string",
    "product_id": "string",
    "model_version": "string",
    "probability": "double",
}

HOLDOUT_SCORES: Schema = {
    "model_version": "string",
    "fold_no": "int",
    LABEL: "int",
    "probability": "double",
}

MODEL_VERSIONS: Schema = {
    "model_version": "string",
    "model_type": "string",
    "feature_names": "array<string>",
    "model_params": "string",
}

MODEL_TREES: Schema = {
    "tree_id": "bigint",
    "model_version": "string",
    "nodes": "array<struct<feature_name:string,threshold:double,"
    "left_child:int,right_child:int,positive_share:double>>",
}

ORDERS: Schema = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderdate": "timestamp_ntz",
}

ORDER_LINES: Schema = {
    "l_orderkey": "bigint",
    "l_partkey": "bigint",
    "l_extendedprice": "double",
    "l_discount": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
