"""The model registry: a table of trees, versioned by training time.

Every tree row also stores its model's metadata, so one atomic write saves a whole model and the
same location serves as both the tree table and the version table. The encodings of string features
are stored in a hidden subdirectory, and are written first.
"""

import json
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.times import at, to_naive_utc
from againcast.model.fitting import FittedForest, ForestSettings
from againcast.model.forest import Forest
from againcast.schemas import MODEL_TREES, MODEL_VERSIONS
from againcast.sources.outputs import Output
from againcast.sources.tables import read_table

MODEL_TYPE = "random_forest"


def save_model(model: FittedForest, registry_path: str, trained_at: datetime) -> str:
    """Save the model to the registry and return its version.

    Versions are immutable: saving is idempotent, and saving a different model under an existing version fails.
    """
    version = to_naive_utc(trained_at).isoformat(timespec="microseconds")
    trees = model.trees.withColumns(
        {
            "model_version": F.lit(version),
            "model_type": F.lit(MODEL_TYPE),
            "trained_at": at(trained_at),
            "n_features": F.lit(len(model.feature_names)),
            "feature_names": F.lit(list(model.feature_names)),
            "model_params": F.lit(_settings_to_json(model.settings)),
        }
    )
    writes = [(Output(model.spark, registry_path), trees)]
    if model.codes is not None:
        encodings = model.codes.withColumn("model_version", F.lit(version))
        writes.insert(0, (_encodings_output(model.spark, registry_path), encodings))
    for table, new_df in writes:
        if table.holds(version):
            existing_df = table.read().where(F.col("model_version") == version)
            if (
                not existing_df.exceptAll(new_df)
                .union(new_df.exceptAll(existing_df))
                .isEmpty()
            ):
                raise FileExistsError(
                    f"{registry_path} holds another model under the version {version}"
                )
    for table, new_df in writes:
        table.append(new_df, tag=version)
    return version


def read_model_versions(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, MODEL_VERSIONS).distinct()


def load_latest_models(
    spark: SparkSession, registry_path: str, limit: int
) -> list[Forest]:
    """Load up to ``limit`` models, latest first."""
    return _collect_latest_models(
        read_table(spark, registry_path, MODEL_TREES),
        _encodings_output(spark, registry_path),
        limit,
    )


def load_model(
    spark: SparkSession, registry_path: str, version: str | None = None
) -> Forest:
    """Load the given model version, or the latest if none is specified."""
    trees = read_table(spark, registry_path, MODEL_TREES)
    selected_trees = (
        trees.where(F.col("model_version") == version) if version else trees
    )
    models = _collect_latest_models(
        selected_trees, _encodings_output(spark, registry_path), 1
    )
    if not models:
        raise FileNotFoundError(
            f"No saved model{f' {version}' if version else ''} at {registry_path}"
        )
    return models[0]


def _settings_to_json(settings: ForestSettings) -> str:
    """Serialize all settings that affect the fitted forest to JSON, adding scikit-learn aliases for two."""
    params = {
        name: value
        for name, value in asdict(settings).items()
        if name != "concurrent_fits"
    }
    aliases = {
        "n_estimators": settings.trees,
        "min_samples_leaf": settings.min_rows_per_leaf,
    }
    return json.dumps({**params, **aliases, "class_weight": "balanced"})


def _encodings_output(spark: SparkSession, registry_path: str) -> Output:
    return Output(spark, f"{registry_path}/_texts/codes")


def _collect_latest_models(
    trees: DataFrame, encodings_table: Output, limit: int
) -> list[Forest]:
    def collect_model(version: str, node_count: int) -> Forest:
        matches_version = F.col("model_version") == version
        encodings = (
            encodings_table.read().where(matches_version)
            if encodings_table.holds(version)
            else None
        )
        return Forest.collect(
            trees.where(matches_version), version, node_count, encodings
        )

    node_counts = trees.groupBy("model_version").agg(F.sum(F.size("nodes.threshold")))
    return [
        collect_model(*row)
        for row in node_counts.orderBy(F.desc("model_version")).take(limit)
    ]
