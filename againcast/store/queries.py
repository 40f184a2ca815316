"""Named queries over the feature views and cache in a data directory."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from againcast.sources.dataset import LOG_END, NOW, Dataset
from againcast.sources.requests import accepted_requests
from againcast.sources.scratch import scratch_path
from againcast.sources.tables import read_table
from againcast.store import offline, online
from againcast.store.on_demand import PROJECTED_SPEND, REQUEST_CONTEXT, OnDemandView
from againcast.store.point_in_time import (
    ViewLookup,
    build_training_set_from_view,
    group_features_by_view,
    join_views_as_of,
)
from againcast.store.views import (
    USER_BEHAVIOR,
    USER_PUSHED,
    VIEWS,
    FeatureView,
    get_view,
)

_LOG_TABLES = {
    USER_BEHAVIOR.name: "user_feature_log",
    USER_PUSHED.name: "feature_pushes",
}

_REQUEST_FEATURES = (
    "user_behavior:events_count",
    "user_behavior:amount_mean",
    "user_behavior:total_spend",
    "user_pushed:purchase_count",
    "user_pushed:view_count",
)


def feature_view_prepare(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Convert the stored training file into the user view's timestamped source table."""
    output = scratch_path(spark, "view-source")
    offline.prepare_view_source(
        spark, Dataset(spark, data_dir).path("training_rows"), output, as_of
    )
    return read_table(spark, output)


def user_behavior_view_build(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compute all 15 fields of the user view from the event log."""
    output = scratch_path(spark, "view-log")
    offline.build_user_view(
        spark, Dataset(spark, data_dir).path("shop_events"), output, as_of
    )
    return read_table(spark, output).drop(
        USER_BEHAVIOR.id_column, USER_BEHAVIOR.written_column
    )


def weekly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_week: datetime = datetime(2025, 1, 6),
    weeks: int = 26,
) -> DataFrame:
    """Return weekly feature snapshots for every known user."""
    events = Dataset(spark, data_dir).path("shop_events")
    output = scratch_path(spark, "snapshots")
    offline.backfill_snapshots(spark, events, output, first_week, weeks)
    return read_table(spark, output)


def feature_view_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each row in the user view's compacted log."""
    output = scratch_path(spark, "validity")
    offline.compact_view_log(
        spark, Dataset(spark, data_dir).path("user_feature_log"), output
    )
    return read_table(spark, output).drop(*USER_BEHAVIOR.fields)


def feature_view_materialize(
    spark: SparkSession,
    data_dir: str,
    view: str = USER_BEHAVIOR.name,
    as_of: datetime = NOW,
) -> DataFrame:
    """Materialize a view's online table with each user's latest feature row within the TTL."""
    start = as_of - get_view(view).lifetime
    output = scratch_path(spark, "online")
    online.materialize_view(
        spark,
        Dataset(spark, data_dir).path(_LOG_TABLES[view]),
        output,
        start,
        as_of,
        view,
    )
    return read_table(spark, output)


def online_feature_retrieval(
    spark: SparkSession,
    data_dir: str,
    view: str = USER_BEHAVIOR.name,
    features: Sequence[str] = ("view_count", "purchase_count", "total_spend"),
    as_of: datetime = NOW,
) -> DataFrame:
    """Look up the given features in the online table for each request's user."""
    entity_df = Dataset(spark, data_dir).requests().select("request_id", "user_id")
    online_df = feature_view_materialize(spark, data_dir, view, as_of)
    return online.with_online_features(entity_df, online_df, view, features)


def online_store_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Merge batch-loaded and pushed rows into one online table, keeping the latest row per user."""
    dataset = Dataset(spark, data_dir)
    output = scratch_path(spark, "online")
    log = dataset.path("user_feature_log")
    pushes = dataset.path("feature_pushes")
    online.merge_online_sources(spark, log, pushes, output, as_of)
    return read_table(spark, output).drop("written_at")


def point_in_time_view_join(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = _REQUEST_FEATURES,
    behavior_lifetime: timedelta = USER_BEHAVIOR.lifetime,
    pushed_lifetime: timedelta = USER_PUSHED.lifetime,
) -> DataFrame:
    """Join features, referenced as ``<view>:<feature>``, to each request as of its timestamp."""
    dataset = Dataset(spark, data_dir)
    ttl_by_view = {
        USER_BEHAVIOR.name: behavior_lifetime,
        USER_PUSHED.name: pushed_lifetime,
    }
    lookups = [
        ViewLookup(
            VIEWS[view],
            _read_view_log(dataset, VIEWS[view]),
            feature_names,
            ttl_by_view[view],
        )
        for view, feature_names in group_features_by_view(features).items()
    ]
    requests = dataset.requests().select("request_id", "user_id", "requested_at")
    return join_views_as_of(requests, "requested_at", *lookups).drop(
        "user_id", "requested_at"
    )


def training_set_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels from the event log to the user view's features as known at each cutoff."""
    dataset = Dataset(spark, data_dir)
    output = scratch_path(spark, "training")
    build_training_set_from_view(
        spark, dataset.path("shop_events"), dataset.path("user_feature_log"), output
    )
    return read_table(spark, output).drop(USER_BEHAVIOR.time_column)


def on_demand_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each request's amount to the user's stored average, and flag purchases."""
    return _apply_on_demand_view(Dataset(spark, data_dir), REQUEST_CONTEXT)


def custom_request_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a pandas function to request columns and stored features, validating its output schema."""
    return _apply_on_demand_view(Dataset(spark, data_dir), PROJECTED_SPEND)


def _read_view_log(dataset: Dataset, view: FeatureView) -> DataFrame:
    return dataset.read(_LOG_TABLES[view.name], view.schema)


def _apply_on_demand_view(dataset: Dataset, on_demand_view: OnDemandView) -> DataFrame:
    requests = dataset.requests().drop("batch_id", "product_id")
    enriched_df = on_demand_view.apply(
        requests, _read_view_log(dataset, on_demand_view.view)
    )
    return enriched_df.select(
        "request_id", "user_id", *on_demand_view.stored_features, *on_demand_view.schema
    )
