"""Online tables that store the latest feature row per key, regardless of load order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.times import at
from againcast.jobs import Report, job, overwrite_table
from againcast.operators.keyed import latest_per_key, lookup_join
from againcast.sources.layout import conform_to_schema
from againcast.sources.tables import Table, read_table
from againcast.store.views import USER_BEHAVIOR, USER_PUSHED, FeatureView, get_view

# Fields common to both user views.
SHARED_FIELDS = {
    "total_spend": "double",
    "avg_transaction_amount": "double",
    "purchase_count": "bigint",
    "view_count": "bigint",
    "view_to_purchase_ratio": "double",
    "days_since_last_purchase": "double",
}

# Ties on feature_time prefer 'push' over 'batch', which relies on 'push' sorting last.
_MERGED_PRECEDENCE = ("feature_time", "origin", "written_at", "source_id")


def latest_rows(view: FeatureView, log: DataFrame) -> DataFrame:
    return latest_per_key(log.where(view.is_placed), [view.key], view.precedence)


def latest_rows_between(
    view: FeatureView, log: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return latest_rows(
        view, log.where(F.col(view.time_column).between(at(start), at(end)))
    )


@job
def materialize_view(
    spark: SparkSession,
    log: str,
    online: str,
    start: datetime,
    end: datetime,
    view: str = USER_BEHAVIOR.name,
    allow_missing_fields: bool = False,
) -> Report:
    """Upsert the latest row per key between ``start`` and ``end`` (inclusive) into the online table.

    An older row never replaces a newer one, so loads are idempotent and can run in any order. The
    log must have all declared fields unless ``allow_missing_fields`` is set to load missing ones as nulls.
    """
    if start > end:
        raise ValueError(f"The range starts at {start}, after its end {end}")
    feature_view, df = get_view(view), read_table(spark, log)
    missing_fields = [name for name in feature_view.fields if name not in df.columns]
    if allow_missing_fields and missing_fields:
        df = df.withColumns({name: F.lit(None) for name in missing_fields})
    latest_df = latest_rows_between(
        feature_view, conform_to_schema(df, feature_view.schema, log), start, end
    )
    Table(spark, online).upsert(
        latest_df, [feature_view.key], newest_by=feature_view.precedence
    )
    return Report(view=view, start=start, end=end, missing_fields=missing_fields)


def with_online_features(
    entities: DataFrame, online: DataFrame, view: str, features: Sequence[str]
) -> DataFrame:
    """Join the requested features by entity key and add ``is_found``. Unmatched keys get null features."""
    feature_view = get_view(view)
    feature_names = feature_view.checked_features(features)
    lookup_df = online.selectExpr(feature_view.key, "true AS is_found", *feature_names)
    return lookup_join(entities, lookup_df, [feature_view.key]).selectExpr(
        *entities.columns, "is_found IS NOT NULL AS is_found", *feature_names
    )


@job
def retrieve_features(
    spark: SparkSession,
    entities: str,
    online: str,
    output: str,
    view: str,
    features: Sequence[str],
) -> Report:
    """Enrich an entity table with the requested features from a view's online table and write the result."""
    df = with_online_features(
        read_table(spark, entities), read_table(spark, online), view, features
    )
    return overwrite_table(df, output, found=F.count_if("is_found"))


@job
def merge_online_sources(
    spark: SparkSession, log: str, pushes: str, online: str, as_of: datetime
) -> Report:
    """Upsert batch-loaded and pushed rows into one online table, keeping the latest row per user."""

    def read_source(view: FeatureView, location: str, origin: str) -> DataFrame:
        return view.read_log(spark, location).selectExpr(
            view.key,
            f"'{origin}' AS origin",
            f"{view.id_column} AS source_id",
            f"{view.time_column} AS feature_time",
            f"{view.written_column} AS written_at",
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in SHARED_FIELDS.items()
            ],
        )

    combined_df = read_source(USER_BEHAVIOR, log, "batch").union(
        read_source(USER_PUSHED, pushes, "push")
    )
    eligible_df = combined_df.where(
        F.col("user_id").isNotNull() & (F.col("feature_time") <= at(as_of))
    )
    latest_df = latest_per_key(eligible_df, ["user_id"], _MERGED_PRECEDENCE)
    Table(spark, online).upsert(latest_df, ["user_id"], newest_by=_MERGED_PRECEDENCE)
    return Report(as_of=as_of, fields=list(SHARED_FIELDS))
