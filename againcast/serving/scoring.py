"""Batch scoring of requests and user-product pairs with the latest saved model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.json_objects import (
    get_json_field,
    json_number,
    with_json_object,
)
from againcast.functions.scores import confidence
from againcast.functions.times import at
from againcast.jobs import Report, job, overwrite_table
from againcast.model.forest import Forest
from againcast.model.inputs import impute_features
from againcast.model.registry import load_model
from againcast.operators.asof import Reach
from againcast.operators.keyed import lookup_join
from againcast.plans.history_features import purchased_pair_features, with_features
from againcast.schemas import FEATURES, HABIT_FEATURES, PAIR_KEYS, REQUESTS
from againcast.serving.defaults import (
    CACHE_DEFAULTS,
    VIEW_DEFAULTS,
    apply_feature_defaults,
)
from againcast.sources.cache_entries import is_feature_key, payload_key, with_payload
from againcast.sources.events import read_events
from againcast.sources.layout import conform_to_schema
from againcast.sources.outputs import Output
from againcast.sources.requests import (
    HAS_BOTH_IDS,
    accepted_requests,
    rejected_requests,
)
from againcast.sources.tables import read_table
from againcast.store.cache import read_cache_writes, with_cached_payload
from againcast.store.online import latest_rows_between
from againcast.store.point_in_time import ViewLookup, join_views_as_of
from againcast.store.views import USER_BEHAVIOR

SCORING_REQUEST_SCHEMA = {
    name: REQUESTS[name] for name in ("request_id", *PAIR_KEYS, "requested_at")
}


def predictions(
    features_df: DataFrame, model: Forest, num_bands: int, *extra_columns: Column
) -> DataFrame:
    """Score requests that already have their feature columns and ``feature_source``."""
    return model.score(features_df).select(
        "request_id",
        *PAIR_KEYS,
        "feature_source",
        "probability",
        confidence(F.col("probability"), num_bands).alias("confidence"),
        F.col("requested_at").alias("prediction_timestamp"),
        "model_version",
        *extra_columns,
    )


def predict_from_cache(
    requests: DataFrame, cache_writes: DataFrame, model: Forest
) -> DataFrame:
    """Score requests using cached pair features as of request time, with two confidence bands."""
    feature_names = _with_base_features(
        [name for name in model.feature_names if name not in requests.columns]
    )
    enriched = with_payload(with_cached_payload(requests, cache_writes), feature_names)
    features_df = apply_feature_defaults(
        enriched, F.col("is_object"), "cache", CACHE_DEFAULTS
    )
    return predictions(features_df, model, 2)


def predict_from_view(
    requests: DataFrame, view_log: DataFrame, model: Forest
) -> DataFrame:
    """Score requests using the user view as of request time, with three confidence bands and ``features_used``."""
    enriched = join_views_as_of(
        requests, "requested_at", ViewLookup(USER_BEHAVIOR, view_log)
    )
    feature_names = _with_base_features(
        [name for name in model.feature_names if name not in requests.columns]
    )
    features_df = impute_features(
        _apply_view_defaults(enriched), [c for c in feature_names if c not in FEATURES]
    )
    return predictions(
        features_df, model, 3, _feature_map(feature_names).alias("features_used")
    )


def predict_from_history(
    requests: DataFrame, events: DataFrame, model: Forest
) -> DataFrame:
    """Score requests using event log features as of request time, with three confidence bands.

    The feature definitions match those used in training. Only unknown users fall back to defaults.
    """
    feature_names = _with_base_features(
        [name for name in model.feature_names if name in HABIT_FEATURES]
    )
    relevant_events = Reach.of(requests, ["user_id"], "requested_at").narrow(
        events, "event_time"
    )
    enriched = with_features(requests, "requested_at", relevant_events, feature_names)
    return predictions(
        apply_feature_defaults(
            enriched, F.col("events_count") > 0, "history", VIEW_DEFAULTS
        ),
        model,
        3,
    )


@job
def score_from_cache(
    spark: SparkSession,
    requests: str,
    cache: str,
    registry: str,
    output: str,
    rejects: str,
) -> Report:
    """Score requests with cached pair features, using defaults for missing or expired entries."""
    model, requests_df = _load_model_and_requests(spark, registry, requests)
    scored = predict_from_cache(
        accepted_requests(requests_df), read_cache_writes(spark, cache), model
    )
    missing_inputs = model.absent_inputs([*FEATURES, *requests_df.columns], "The cache")
    return Report(
        **_write_predictions(requests_df, scored, model, output, rejects),
        absent_inputs=missing_inputs,
    )


@job
def score_from_view(
    spark: SparkSession,
    requests: str,
    view_log: str,
    registry: str,
    output: str,
    rejects: str,
) -> Report:
    """Score requests with the user feature view, using defaults for missing or expired rows."""
    model, requests_df = _load_model_and_requests(spark, registry, requests)
    view_log_df = USER_BEHAVIOR.read_log(spark, view_log)
    scored = predict_from_view(accepted_requests(requests_df), view_log_df, model)
    missing_inputs = model.absent_inputs(
        [*USER_BEHAVIOR.fields, *requests_df.columns], "The user view"
    )
    return Report(
        **_write_predictions(requests_df, scored, model, output, rejects),
        absent_inputs=missing_inputs,
    )


@job
def score_from_history(
    spark: SparkSession,
    requests: str,
    events: str,
    registry: str,
    output: str,
    rejects: str,
) -> Report:
    """Score requests with features computed from the event log, without any feature store."""
    model, requests_df = _load_model_and_requests(spark, registry, requests)
    scored = predict_from_history(
        accepted_requests(requests_df), read_events(spark, events), model
    )
    missing_inputs = model.absent_inputs(
        [*FEATURES, *HABIT_FEATURES, *requests_df.columns], "The event log"
    )
    return Report(
        **_write_predictions(requests_df, scored, model, output, rejects),
        absent_inputs=missing_inputs,
    )


@job
def score_purchased_pairs(
    spark: SparkSession, events: str, registry: str, output: str, as_of: datetime
) -> Report:
    """Score every purchased pair using the full event log, overwriting the partition for ``as_of``."""
    model = load_model(spark, registry)
    feature_names = _with_base_features(
        [name for name in model.feature_names if name in HABIT_FEATURES]
    )
    scored = model.score(
        purchased_pair_features(read_events(spark, events), as_of, feature_names)
    )
    output_df = scored.select(
        *PAIR_KEYS, "probability", "model_version", at(as_of).alias("scored_at")
    )
    Output(spark, output).replace(output_df, partition_by="scored_at")
    missing_inputs = model.absent_inputs(feature_names, "The event log")
    return Report(
        scored_at=as_of, model_version=model.version, absent_inputs=missing_inputs
    )


def current_features(
    users: DataFrame, view_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each distinct user's 14 features as a map, from the user view or the defaults."""
    unexpired_rows = latest_rows_between(
        USER_BEHAVIOR, view_log, as_of - USER_BEHAVIOR.lifetime, as_of
    )
    user_ids = users.select("user_id").where("user_id IS NOT NULL").distinct()
    features_df = _apply_view_defaults(
        lookup_join(user_ids, unexpired_rows, ["user_id"])
    )
    return features_df.select(
        "user_id", "feature_source", _feature_map(FEATURES).alias("features")
    )


def input_vectors(cache_writes: DataFrame, versions: DataFrame) -> DataFrame:
    """Convert parseable feature entries to vectors in each model's input order, zero-filling missing values.

    Each payload is parsed once and then exploded into one row per model.
    """
    model_features = versions.agg(
        F.collect_list(F.struct("model_version", "feature_names"))
    ).scalar()
    payload_fields = F.col("members")
    return (
        with_json_object(cache_writes.where(is_feature_key()), "payload", "members")
        .where(payload_fields.isNotNull())
        .select("write_id", payload_fields, F.inline(model_features))
        .withColumn("keys", F.transform("feature_names", payload_key))
        .withColumn(
            "arranged",
            F.transform(
                "keys", lambda key: json_number(get_json_field(payload_fields, key))
            ),
        )
        .selectExpr(
            "write_id",
            "model_version",
            "transform(arranged, value -> coalesce(value, 0D)) AS feature_values",
            "size(arranged) - size(array_compact(arranged)) AS missing_count",
        )
    )


def batch_totals(requests: DataFrame) -> DataFrame:
    """Count accepted and rejected requests per batch."""
    pair_counts = (
        requests.where("batch_id IS NOT NULL")
        .groupBy("batch_id", *PAIR_KEYS)
        .agg(F.count("*").alias("asked"), F.min("request_id").alias("first_id"))
    )
    return pair_counts.groupBy("batch_id").agg(
        F.expr("sum(asked) AS requested"),
        F.expr(f"sum(IF({HAS_BOTH_IDS}, asked, 0)) AS accepted"),
        F.expr(f"sum(IF({HAS_BOTH_IDS}, 0, asked)) AS rejected"),
        F.expr(f"count_if({HAS_BOTH_IDS}) AS distinct_pairs"),
        F.expr(f"min(IF({HAS_BOTH_IDS}, NULL, first_id)) AS first_rejected_id"),
    )


@job
def validate_requests(
    spark: SparkSession, requests: str, output: str, rejects: str
) -> Report:
    """Write per-batch totals, and the rejected requests with their missing fields."""
    requests_df = read_table(spark, requests, REQUESTS)
    return Report(
        batches=overwrite_table(batch_totals(requests_df), output)["rows"],
        rejected=overwrite_table(rejected_requests(requests_df), rejects)["rows"],
    )


def _load_model_and_requests(
    spark: SparkSession, registry: str, requests: str
) -> tuple[Forest, DataFrame]:
    """Load the latest model and the requests, retaining any request-only features the model uses."""
    model = load_model(spark, registry)
    requests_df = read_table(spark, requests)
    request_features = set(model.feature_names) - {*FEATURES, *HABIT_FEATURES}
    request_feature_schema = {
        name: dtype for name, dtype in requests_df.dtypes if name in request_features
    }
    return model, conform_to_schema(
        requests_df, SCORING_REQUEST_SCHEMA | request_feature_schema, requests
    )


def _write_predictions(
    requests_df: DataFrame, scored: DataFrame, model: Forest, output: str, rejects: str
) -> Report:
    write_metrics = overwrite_table(
        scored, output, defaults=F.expr("count_if(feature_source = 'default')")
    )
    return {
        "scored": write_metrics["rows"],
        "scored_with_defaults": write_metrics["defaults"],
        "rejected": overwrite_table(rejected_requests(requests_df), rejects)["rows"],
        "model_version": model.version,
    }


def _apply_view_defaults(df: DataFrame) -> DataFrame:
    return apply_feature_defaults(
        df, F.col(USER_BEHAVIOR.time_column).isNotNull(), "view", VIEW_DEFAULTS
    )


def _with_base_features(feature_names: Sequence[str]) -> list[str]:
    """Return the 14 base feature names followed by any additional ones, without duplicates."""
    return list(dict.fromkeys([*FEATURES, *feature_names]))


def _feature_map(feature_names: Sequence[str]) -> Column:
    return F.map_from_arrays(F.lit(list(feature_names)), F.array(*feature_names))
