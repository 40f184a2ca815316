"""Named queries that score the requests in a data directory and analyse its served predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from againcast.model.registry import load_latest_models, read_model_versions
from againcast.serving import monitoring, scoring, targeting
from againcast.sources.dataset import LOG_END, NOW, Dataset
from againcast.sources.scratch import scratch_path
from againcast.sources.tables import read_table
from againcast.store.views import USER_BEHAVIOR

_LAST_MONTH = datetime(2025, 6, 1)


def batch_scoring_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the latest model, using cached pair features or defaults."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "scoring")
    input_paths = [
        dataset.path(name) for name in ("score_requests", "cache_writes", "model_trees")
    ]
    scoring.score_from_cache(
        spark, *input_paths, f"{output_dir}/predictions", f"{output_dir}/rejects"
    )
    return read_table(spark, f"{output_dir}/predictions")


def batch_scoring_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the latest model, using the user feature view or defaults."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "scoring")
    input_paths = [
        dataset.path(name)
        for name in ("score_requests", "user_feature_log", "model_trees")
    ]
    scoring.score_from_view(
        spark, *input_paths, f"{output_dir}/predictions", f"{output_dir}/rejects"
    )
    return read_table(spark, f"{output_dir}/predictions").drop("features_used")


def batch_scoring_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the latest model, using features computed from the event log."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "scoring")
    input_paths = [
        dataset.path(name) for name in ("score_requests", "shop_events", "model_trees")
    ]
    scoring.score_from_history(
        spark, *input_paths, f"{output_dir}/predictions", f"{output_dir}/rejects"
    )
    return read_table(spark, f"{output_dir}/predictions")


def score_all_purchased_pairs(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Score every purchased user-product pair using the full event log."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "scores")
    events_path = dataset.path("shop_events")
    registry_path = dataset.path("model_trees")
    scoring.score_purchased_pairs(spark, events_path, registry_path, output_dir, as_of)
    return read_table(spark, output_dir).drop("scored_at")


def request_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests per batch."""
    requests_path = Dataset(spark, data_dir).path("score_requests")
    output_dir = scratch_path(spark, "batches")
    scoring.validate_requests(
        spark, requests_path, f"{output_dir}/totals", f"{output_dir}/rejects"
    )
    return read_table(spark, f"{output_dir}/totals")


def current_features_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return each requested user's current features as a map, with defaults for unknown users."""
    dataset = Dataset(spark, data_dir)
    view_log = dataset.read("user_feature_log", USER_BEHAVIOR.schema)
    return scoring.current_features(dataset.requests(), view_log, as_of)


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every cached feature entry to a vector in each saved model's input order."""
    dataset = Dataset(spark, data_dir)
    versions = read_model_versions(spark, dataset.path("model_versions"))
    return scoring.input_vectors(dataset.cache_writes(), versions)


def prediction_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-band and two-band confidence levels of every logged prediction."""
    return monitoring.confidence_bands(Dataset(spark, data_dir).predictions())


def model_usage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata and usage statistics for every model version."""
    dataset = Dataset(spark, data_dir)
    versions = read_model_versions(spark, dataset.path("model_versions"))
    return monitoring.usage_catalog(versions, dataset.predictions())


def model_metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's type, features, training date, hyperparameters and serving status."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "models")
    monitoring.describe_models(
        spark, dataset.path("model_trees"), output_dir, dataset.path("model_versions")
    )
    return read_table(spark, output_dir)


def absent_model_inputs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that scoring would zero-fill, per saved model, feature store and feature."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "inputs")
    table_names = (
        "score_requests",
        "cache_writes",
        "user_feature_log",
        "model_versions",
    )
    monitoring.check_model_inputs(spark, *map(dataset.path, table_names), output_dir)
    return read_table(spark, output_dir)


def served_prediction_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compare served predictions with subsequent purchases, per model version and confidence band."""
    dataset = Dataset(spark, data_dir)
    return monitoring.prediction_outcomes(
        dataset.predictions(), dataset.event_log(), as_of
    )


def model_rollout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest models' confidence bands and predicted labels; empty if fewer than two exist."""
    dataset = Dataset(spark, data_dir)
    models = load_latest_models(spark, dataset.path("model_trees"), 2)
    if len(models) < 2:
        return spark.createDataFrame([], monitoring.ROLLOUT_SCHEMA)
    return monitoring.rollout_comparison(
        dataset.training_rows(), old=models[1], new=models[0]
    )


def offer_targets_per_user(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _LAST_MONTH,
    end: datetime = LOG_END,
) -> DataFrame:
    """Return the three products that each user is most likely to repurchase."""
    predictions = Dataset(spark, data_dir).predictions()
    return targeting.offer_targets(targeting.latest_scores(predictions, start, end))


def expected_repeat_demand(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _LAST_MONTH,
    end: datetime = LOG_END,
) -> DataFrame:
    """Estimate each product's demand from returning customers."""
    dataset = Dataset(spark, data_dir)
    scores = targeting.latest_scores(dataset.predictions(), start, end)
    return targeting.repeat_demand(scores, dataset.event_log(), start, end)


def retention_risk_users(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _LAST_MONTH,
    end: datetime = LOG_END,
) -> DataFrame:
    """Return users who are unlikely to repurchase any of their scored products."""
    dataset = Dataset(spark, data_dir)
    scores = targeting.latest_scores(dataset.predictions(), start, end)
    return targeting.retention_risks(scores, dataset.event_log(), end)
