"""Model monitoring: usage, prediction outcomes and rollout comparisons."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.json_objects import (
    variant_to_int,
    get_json_field,
    json_number,
    json_string,
    with_json_object,
)
from againcast.functions.measures import Measure
from againcast.functions.scores import confidence, predict_label, is_probability
from againcast.functions.times import at, parse_iso
from againcast.jobs import Report, job, log, overwrite_table
from againcast.model.forest import Forest
from againcast.model.registry import read_model_versions
from againcast.operators.asof import History, aggregate_as_of
from againcast.operators.keyed import lookup_join
from againcast.plans.labels import HORIZON, repurchase_label, purchase_times
from againcast.schemas import FEATURES, LABEL, MODEL_TREES, PAIR_KEYS
from againcast.serving.scoring import SCORING_REQUEST_SCHEMA
from againcast.sources.cache_entries import payload_key
from againcast.sources.requests import accepted_requests
from againcast.sources.scratch import stage
from againcast.sources.tables import read_table
from againcast.store.cache import read_cache_writes, with_cached_payload
from againcast.store.point_in_time import ViewLookup, join_views_as_of
from againcast.store.views import USER_BEHAVIOR

MAX_LISTED_FEATURES = 10
REPORTED_SETTINGS = (
    "n_estimators",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
)

ROLLOUT_SCHEMA = (
    "old_band string, new_band string, row_count bigint, flipped_count bigint, "
    "old_mean double, new_mean double, mean_abs_difference double"
)


def confidence_bands(predictions: DataFrame) -> DataFrame:
    """Deduplicate logged predictions by ID and add their three-band and two-band confidence levels."""
    probability = F.col("probability")
    return (
        predictions.select("prediction_id", "probability")
        .dropDuplicates(["prediction_id"])
        .withColumns(
            {
                "three_band": confidence(probability, 3),
                "two_band": confidence(probability, 2),
            }
        )
    )


def usage_catalog(versions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return metadata and usage statistics for every saved or served model version."""
    usage = predictions.groupBy("model_version").agg(
        F.count_distinct("prediction_id").alias("predictions"),
        F.min("prediction_timestamp").alias("first_served_at"),
        F.max("prediction_timestamp").alias("last_served_at"),
    )
    return versions.join(usage, "model_version", "full").selectExpr(
        "model_version",
        "coalesce(model_type, 'Unknown') AS model_type",
        "size(coalesce(feature_names, array())) AS n_features",
        f"slice(coalesce(feature_names, array()), 1, {MAX_LISTED_FEATURES}) AS first_features",
        "coalesce(predictions, 0) AS predictions",
        "first_served_at",
        "last_served_at",
    )


def model_metadata(versions: DataFrame, trees: DataFrame) -> DataFrame:
    """Return features, training date, hyperparameters and serving status for models with metadata or trees."""
    tree_counts = trees.groupBy("model_version").agg(F.count("*").alias("tree_count"))
    joined = versions.withColumn("is_described", F.lit(True)).join(
        tree_counts, "model_version", "full"
    )
    feature_names = F.coalesce("feature_names", F.array())
    hyperparams = F.col("settings")
    status_sql = """CASE WHEN is_described IS NULL THEN 'metadata_not_found'
        WHEN tree_count IS NULL THEN 'model_not_found' ELSE 'ok' END AS status"""
    return with_json_object(joined, "model_params", "settings").select(
        "model_version",
        F.expr(status_sql),
        F.col("model_version")
        .eqNullSafe(trees.agg(F.max("model_version")).scalar())
        .alias("is_current"),
        F.expr("coalesce(tree_count, 0) AS tree_count"),
        F.expr("coalesce(model_type, 'Unknown') AS model_type"),
        F.size(feature_names).alias("n_features"),
        feature_names.alias("feature_names"),
        parse_iso(F.col("model_version")).alias("training_date"),
        "model_params",
        *[
            variant_to_int(get_json_field(hyperparams, name)).alias(name)
            for name in REPORTED_SETTINGS
        ],
        json_string(get_json_field(hyperparams, "class_weight")).alias("class_weight"),
    )


@job
def describe_models(
    spark: SparkSession, registry: str, output: str, versions: str | None = None
) -> Report:
    """Write the metadata of all saved models. ``versions`` is required if the registry contains only trees."""
    trees = read_table(spark, registry, MODEL_TREES)
    return overwrite_table(
        model_metadata(read_model_versions(spark, versions or registry), trees),
        output,
        current_version=F.expr("max(IF(is_current, model_version, NULL))"),
        incomplete=F.expr("count_if(status <> 'ok')"),
    )


def zero_filled_inputs(
    requests: DataFrame,
    cache_writes: DataFrame,
    view_log: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Count requests with a missing or invalid value, per model, feature store and feature.

    Provided values are pre-aggregated by key to avoid replicating the requests for every model.
    """
    feature_name = F.col("feature_name")
    is_in_payload = F.expr("store_name = 'cache' AND NOT is_default")
    required = (
        versions.withColumn(
            "feature_name",
            F.explode(F.array_distinct(F.array_compact("feature_names"))),
        )
        .withColumn("store_name", F.explode(F.lit(["cache", "view"])))
        .withColumn("is_default", F.explode(F.lit([False, True])))
        .withColumn(
            "key",
            F.when(is_in_payload, payload_key(feature_name)).otherwise(feature_name),
        )
    )
    request_count = F.lit(requests.count()).cast("long")
    return (
        lookup_join(
            required,
            _count_provided_values(requests, cache_writes, view_log),
            ["store_name", "is_default", "key"],
        )
        .groupBy(
            "model_version",
            "store_name",
            "feature_name",
            request_count.alias("requests"),
        )
        .agg(
            (request_count - F.expr("coalesce(sum(given), 0)")).alias("absent_count"),
            F.expr("coalesce(sum(unusable), 0) AS unusable_count"),
        )
        .withColumn(
            "zero_filled_share",
            F.expr("try_divide(absent_count + unusable_count, requests)"),
        )
    )


def _count_provided_values(
    requests: DataFrame, cache_writes: DataFrame, view_log: DataFrame
) -> DataFrame:
    """Per store and key, count the requests that receive a value and how many of those values are invalid."""

    def build_entry(key: Column, value: Column, is_default: bool = False) -> Column:
        is_usable = F.coalesce(F.abs(value) < float("inf"), F.lit(False))
        return F.struct(
            F.lit(is_default).alias("is_default"),
            key.alias("key"),
            is_usable.alias("is_usable"),
        )

    def count_entries(store_name: str, df: DataFrame, entries: Column) -> DataFrame:
        default_entries = F.array(
            *[
                build_entry(F.lit(name), F.lit(0.0), is_default=True)
                for name in FEATURES
            ]
        )
        return (
            df.select(F.inline(F.coalesce(entries, default_entries)))
            .groupBy(F.lit(store_name).alias("store_name"), "is_default", "key")
            .agg(
                F.expr("count(1) AS given"),
                F.expr("count_if(NOT is_usable) AS unusable"),
            )
        )

    def build_payload_entry(key: Column) -> Column:
        return build_entry(key, json_number(get_json_field(F.col("members"), key)))

    cache_lookups = with_json_object(
        with_cached_payload(requests, cache_writes), "payload", "members"
    )
    payload_entries = F.transform(F.array_distinct("members.key"), build_payload_entry)
    view_lookups = join_views_as_of(
        requests, "requested_at", ViewLookup(USER_BEHAVIOR, view_log)
    )
    field_entries = [
        build_entry(F.lit(name), F.col(name).cast("double"))
        for name in USER_BEHAVIOR.fields
    ]
    view_entries = F.when(
        F.isnotnull(USER_BEHAVIOR.time_column), F.array(*field_entries)
    )
    return count_entries("cache", cache_lookups, payload_entries).union(
        count_entries("view", view_lookups, view_entries)
    )


@job
def check_model_inputs(
    spark: SparkSession,
    requests: str,
    cache: str,
    view_log: str,
    registry: str,
    output: str,
) -> Report:
    """Write how often scoring would zero-fill each model input, and log warnings for missing inputs."""
    valid_requests = accepted_requests(
        read_table(spark, requests, SCORING_REQUEST_SCHEMA)
    )
    stores = read_cache_writes(spark, cache), USER_BEHAVIOR.read_log(spark, view_log)
    input_stats = zero_filled_inputs(
        valid_requests, *stores, read_model_versions(spark, registry)
    )
    report = overwrite_table(
        input_stats, output, absent_inputs=F.expr("count_if(absent_count > 0)")
    )
    columns = ("model_version", "store_name", "feature_name", "absent_count")
    for row in (
        read_table(spark, output)
        .where("absent_count > 0")
        .select(*columns)
        .toLocalIterator()
    ):
        log.warning("For model %s, the %s lacks the input %s in %d requests", *row)
    return report


def prediction_outcomes(
    predictions: DataFrame, events: DataFrame, observed_until: datetime
) -> DataFrame:
    """Compare predictions with actual repurchases per version and band, for closed label windows only."""
    probability = F.col("probability")
    matured = (
        predictions.withColumnRenamed("prediction_timestamp", "cutoff_time")
        .where(
            is_probability(probability)
            & (F.col("cutoff_time") <= at(observed_until - HORIZON))
        )
        .distinct()
    )
    next_purchase = [Measure("next_purchase_time", "min", "event_time")]
    purchase_history = History(
        purchase_times(events), F.col("event_time"), ahead=next_purchase
    )
    outcomes = aggregate_as_of(
        stage(matured), PAIR_KEYS, "cutoff_time", purchase_history
    ).select("*", repurchase_label())
    return outcomes.groupBy(
        "model_version", confidence(probability).alias("confidence")
    ).agg(
        F.count("*").alias("predictions"),
        F.sum(LABEL).alias("repurchases"),
        F.avg(probability).alias("mean_probability"),
        F.avg(LABEL).alias("observed_rate"),
        F.avg((predict_label(probability) == F.col(LABEL)).cast("int")).alias(
            "accuracy"
        ),
    )


def rollout_comparison(examples: DataFrame, old: Forest, new: Forest) -> DataFrame:
    """Summarise confidence band transitions and predicted label changes between two models."""
    scored = new.with_probability(old.with_probability(examples, "old"), "new")
    old_score, new_score = F.col("old"), F.col("new")
    bands = confidence(old_score).alias("old_band"), confidence(new_score).alias(
        "new_band"
    )
    return scored.groupBy(*bands).agg(
        F.count("*").alias("row_count"),
        F.count_if(predict_label(old_score) != predict_label(new_score)).alias(
            "flipped_count"
        ),
        F.avg(old_score).alias("old_mean"),
        F.avg(new_score).alias("new_mean"),
        F.avg(F.abs(new_score - old_score)).alias("mean_abs_difference"),
    )
