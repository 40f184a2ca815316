"""Named queries that prepare, train and evaluate models on a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.jobs import log
from againcast.model import inputs, metrics, training
from againcast.model.registry import load_model
from againcast.model.splits import grouped_split
from againcast.schemas import LABEL
from againcast.sources.dataset import Dataset
from againcast.sources.scratch import scratch_path
from againcast.sources.tables import read_table

_VERSION_KEYS = ("model_version",)
_Q3_MONTHS = (date(2024, 7, 1), date(2024, 8, 1), date(2024, 9, 1))


def string_column_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense, sorted ordinal encoding of each value in the event log's string columns."""
    events_path = Dataset(spark, data_dir).path("shop_events")
    output_dir = scratch_path(spark, "encoding")
    inputs.encode_text_columns(
        spark, events_path, f"{output_dir}/events", f"{output_dir}/codes"
    )
    return read_table(spark, f"{output_dir}/codes")


def training_matrix_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix of cleaned, ordered features with labels."""
    examples = _load_examples(spark, data_dir)
    log.info("The inputs, in order: %s", inputs.get_feature_names(examples))
    return inputs.build_training_matrix(examples)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training data's label distribution and balanced class weights."""
    return inputs.compute_class_weights(_load_examples(spark, data_dir))


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by label: invalid values, min, max and approximate quantiles."""
    return inputs.summarize_features(_load_examples(spark, data_dir))


def user_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training data 80/20 so that no user appears in both train and test."""
    df = Dataset(spark, data_dir).training_rows().select("row_id", "user_id")
    return grouped_split(df, "user_id")


def model_train_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on all training data, save and reload it, then score the same data."""
    training_path = Dataset(spark, data_dir).path("training_rows")
    registry_path = scratch_path(spark, "models")
    training.train_model(spark, training_path, registry_path)
    scored = load_model(spark, registry_path).score(_load_examples(spark, data_dir))
    return scored.select("row_id", LABEL, "probability")


def model_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 split of the training data, with the forest's scores on the holdout set."""
    scores_path = scratch_path(spark, "scores")
    training.evaluate_holdout(
        spark, Dataset(spark, data_dir).path("training_rows"), scores_path
    )
    return read_table(spark, scores_path)


def model_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return each example's out-of-fold score, with the AUC of its fold."""
    training_path = Dataset(spark, data_dir).path("training_rows")
    scores_path = scratch_path(spark, "scores")
    auc_by_fold = training.cross_validate(spark, training_path, scores_path, folds)[
        "fold_auc"
    ]
    auc_array = F.lit([auc_by_fold.get(fold) for fold in range(1, folds + 1)]).cast(
        "array<double>"
    )
    return read_table(spark, scores_path).withColumn(
        "fold_auc", F.element_at(auc_array, F.col("fold_no"))
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the forest."""
    return training.feature_importance(_load_examples(spark, data_dir))


def retrain_from_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain end to end, from the event log to a saved model, and return the holdout scores."""
    events_path = Dataset(spark, data_dir).path("shop_events")
    output_dir = scratch_path(spark, "retrain")
    training.retrain(
        spark,
        events_path,
        f"{output_dir}/training",
        f"{output_dir}/scores",
        f"{output_dir}/models",
    )
    return read_table(spark, f"{output_dir}/scores").drop("predicted")


def walk_forward_retraining(
    spark: SparkSession, data_dir: str, months: Sequence[date] = _Q3_MONTHS
) -> DataFrame:
    """Score each month's examples with a forest trained only on labels finalized before that month."""
    training_path = Dataset(spark, data_dir).path("training_rows")
    output_dir = scratch_path(spark, "back-test")
    training.walk_forward(
        spark, training_path, f"{output_dir}/scores", f"{output_dir}/models", months
    )
    return read_table(spark, f"{output_dir}/scores")


def retrain_with_added_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores of forests trained with and without the four habit features, on the same split."""
    events_path = Dataset(spark, data_dir).path("shop_events")
    output_dir = scratch_path(spark, "trial")
    training.try_habit_features(
        spark, events_path, f"{output_dir}/scores", f"{output_dir}/models"
    )
    return read_table(spark, f"{output_dir}/scores").drop("cutoff_time")


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix on its holdout set."""
    return metrics.confusion_matrix(
        Dataset(spark, data_dir).holdout_scores(), _VERSION_KEYS
    )


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision, recall, F1, support and accuracy."""
    return metrics.classification_report(
        Dataset(spark, data_dir).holdout_scores(), _VERSION_KEYS
    )


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's exact ROC AUC."""
    return metrics.roc_auc(Dataset(spark, data_dir).holdout_scores(), _VERSION_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's ROC AUC from a fixed-size quantile sketch."""
    return metrics.approximate_roc_auc(
        Dataset(spark, data_dir).holdout_scores(), _VERSION_KEYS
    )


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC per fold, with each model version's mean and spread."""
    return metrics.summarize_folds(
        Dataset(spark, data_dir).holdout_scores(), _VERSION_KEYS
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.filter_labelled(Dataset(spark, data_dir).training_rows())
