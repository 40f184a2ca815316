"""Jobs that populate and compact the offline log of the user feature view."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from againcast.functions.features import (
    PURCHASE_TIMING_MEASURES,
    TRAINING_MEASURES,
    build_feature_columns,
)
from againcast.functions.measures import Measure
from againcast.functions.times import at, utc_now, whole_intervals_between
from againcast.jobs import Report, job, overwrite_table
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_running_aggregates
from againcast.plans.history_features import user_level_measures
from againcast.schemas import PAIR_KEYS
from againcast.sources.events import read_events
from againcast.sources.layout import conform_to_schema
from againcast.sources.outputs import Output
from againcast.sources.tables import read_table
from againcast.store.views import USER_BEHAVIOR, FeatureView, get_view

WEEK = timedelta(weeks=1)

SNAPSHOT_FEATURES = (
    "events_count",
    "purchase_count",
    "view_count",
    "total_spend",
    "avg_transaction_amount",
    "view_to_purchase_ratio",
    "days_since_last_purchase",
)


@job
def prepare_view_source(
    spark: SparkSession, training: str, output: str, run_time: datetime
) -> Report:
    """Convert a training table into the user view's source table, timestamped with ``run_time``.

    Declared fields missing from the training table are omitted and listed in the report.
    """
    view = USER_BEHAVIOR
    training_df = read_table(spark, training)
    metadata_columns = {
        view.time_column: at(run_time),
        view.written_column: at(run_time),
    }
    if view.id_column not in training_df.columns:
        metadata_columns[view.id_column] = F.monotonically_increasing_id()
    missing_fields = [name for name in view.fields if name not in training_df.columns]
    schema = {view.id_column: "bigint"} | {
        n: t for n, t in view.schema.items() if n not in missing_fields
    }
    source_df = conform_to_schema(
        training_df.withColumns(metadata_columns), schema, training
    )
    return Report(**overwrite_table(source_df, output), missing_fields=missing_fields)


def user_behavior(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute all user view features for each user with an event at or before ``as_of``."""
    measures = user_level_measures(TRAINING_MEASURES + PURCHASE_TIMING_MEASURES)
    per_pair = (
        events.where(F.col("event_time") <= at(as_of))
        .groupBy(*PAIR_KEYS)
        .agg(*[measure.of_group() for measure in measures])
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.expr("count_if(n_views > 0) AS n_products_viewed"),
        F.expr("count_if(n_purchases > 0) AS n_products_purchased"),
        *[measure.of_partials() for measure in measures],
    )
    view = USER_BEHAVIOR
    feature_columns = build_feature_columns(at(as_of), view.fields)
    features_df = per_user.select(
        "user_id", at(as_of).alias(view.time_column), *feature_columns
    )
    return conform_to_schema(
        features_df,
        {name: view.schema[name] for name in features_df.columns},
        view.name,
    )


@job
def build_user_view(
    spark: SparkSession, events: str, log: str, as_of: datetime
) -> Report:
    """Write each user's features at ``as_of`` to the view's log, overwriting that timestamp's partition."""
    view = USER_BEHAVIOR
    features_df = user_behavior(read_events(spark, events), as_of).withColumns(
        {
            view.id_column: F.xxhash64(view.key, view.time_column),
            view.written_column: at(utc_now()),
        }
    )
    Output(spark, log).replace(
        features_df.select(*view.schema), partition_by=view.time_column
    )
    return Report(feature_timestamp=as_of, fields=list(view.fields))


def user_snapshots(
    events: DataFrame, start: datetime, periods: int, step: timedelta = WEEK
) -> DataFrame:
    """Compute ``periods`` evenly spaced feature snapshots of all known users, including inactive ones.

    Events are pre-aggregated by user and period, so each window partition has at most ``periods`` rows.
    """
    measures = user_level_measures(TRAINING_MEASURES)
    period_index = F.greatest(
        -whole_intervals_between(F.col("event_time"), at(start), step), F.lit(0)
    )
    per_period = (
        events.where(F.col("event_time") <= at(start + (periods - 1) * step))
        .groupBy("user_id", period_index.alias("period"))
        .agg(*[measure.of_group() for measure in measures])
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    running_totals = per_period.select(
        "user_id",
        F.sequence("period", F.lead("period", 1, periods).over(user_window) - 1).alias(
            "unchanged_for"
        ),
        *[
            F.expr(f"{m.fold}({m.name})").over(user_window).alias(m.name)
            for m in measures
        ],
    )
    snapshots = running_totals.withColumn(
        "period", F.explode("unchanged_for")
    ).withColumn("feature_timestamp", at(start) + F.col("period") * F.lit(step))
    feature_columns = build_feature_columns(
        F.col("feature_timestamp"), SNAPSHOT_FEATURES
    )
    return snapshots.select("user_id", "feature_timestamp", *feature_columns)


@job
def backfill_snapshots(
    spark: SparkSession, events: str, output: str, first_week: datetime, weeks: int
) -> Report:
    """Write weekly snapshots of every known user. A rerun overwrites only the requested weeks."""
    if weeks < 1:
        raise ValueError("A backfill needs at least one week")
    snapshots = user_snapshots(read_events(spark, events), first_week, weeks)
    Output(spark, output).replace(snapshots, partition_by="feature_timestamp")
    last_week = first_week + (weeks - 1) * WEEK
    return Report(first_week=first_week, last_week=last_week)


def validity_intervals(view: FeatureView, log: DataFrame) -> DataFrame:
    """Deduplicate the log by key and timestamp, and compute each row's validity interval.

    The row with the highest precedence is kept. It is valid until it is replaced or its TTL expires.
    """
    valid_df = log.where(view.is_placed).withColumn(
        "valid_from", F.col(view.time_column)
    )
    deduplicated_df = valid_df.groupBy(view.key, "valid_from").agg(
        F.max_by(
            F.struct(view.id_column, *view.fields), F.struct(*view.precedence)
        ).alias("row"),
        F.expr("count(1) - 1 AS superseded_count"),
    )
    intervals_df = with_running_aggregates(
        deduplicated_df,
        Ranges.of(valid_df, [view.key], ["valid_from"]),
        ahead=[Measure("next_from", "min", "valid_from")],
        inclusive=False,
    )
    expires_at = F.col("valid_from") + F.lit(view.lifetime)
    return intervals_df.select(
        view.key,
        "valid_from",
        F.least("next_from", expires_at).alias("valid_to"),
        F.when(F.col("next_from") <= expires_at, "replaced")
        .otherwise("expired")
        .alias("end_reason"),
        f"row.{view.id_column}",
        "superseded_count",
        *[f"row.{name}" for name in view.fields],
    )


@job
def compact_view_log(
    spark: SparkSession, log: str, output: str, view: str = USER_BEHAVIOR.name
) -> Report:
    """Write a view's log as validity intervals, dropping rows superseded by corrections."""
    feature_view = get_view(view)
    intervals_df = validity_intervals(feature_view, feature_view.read_log(spark, log))
    return overwrite_table(intervals_df, output, superseded=F.sum("superseded_count"))
