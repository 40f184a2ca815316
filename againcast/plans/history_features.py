"""Point-in-time user and user-product features, at per-row timestamps or as a single snapshot."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.functions.features import (
    IS_PURCHASE,
    IS_VIEW,
    LIVE_MEASURES,
    LIVE_WINDOW,
    PURCHASE_TIMING_MEASURES,
    TRAINING_MEASURES,
    PRODUCT_DIVERSITY_MEASURES,
    build_feature_columns,
)
from againcast.functions.measures import Measure
from againcast.functions.times import at
from againcast.operators.asof import History, aggregate_as_of, aggregate_trailing
from againcast.operators.keyed import lookup_join
from againcast.schemas import FEATURES, HABIT_FEATURES, PAIR_KEYS
from againcast.sources.scratch import stage


def with_features(
    spine: DataFrame,
    time_col: str,
    events: DataFrame,
    feature_names: Sequence[str] = tuple(FEATURES),
    ties: bool = True,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add training features over the user's full event history as of each spine row's timestamp.

    Events at exactly that timestamp are included if ``ties`` is true; later events are always
    excluded. Passing a staged ``sample`` of the events avoids one scan.
    """
    measures = (
        TRAINING_MEASURES
        if "product_id" in spine.columns
        else user_level_measures(TRAINING_MEASURES)
    )
    history = History(
        events, F.col("event_time"), measures, ties_behind=ties, sample=sample
    )
    histories = [history]
    if set(feature_names) & set(HABIT_FEATURES):
        interactions = replace(
            history,
            rows=stage(first_interactions(events)),
            behind=PRODUCT_DIVERSITY_MEASURES,
            sample=None,
        )
        histories = [
            replace(history, behind=[*measures, *PURCHASE_TIMING_MEASURES]),
            interactions,
        ]
    aggregated = aggregate_as_of(spine, ["user_id"], time_col, *histories)
    return aggregated.select(
        *spine.columns, *build_feature_columns(F.col(time_col), feature_names)
    )


def with_live_features(
    spine: DataFrame,
    time_col: str,
    events: DataFrame,
    feature_names: Sequence[str] = tuple(FEATURES),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add serving features over the user's events in the 30 days up to each spine row's timestamp."""
    measures = (
        LIVE_MEASURES
        if "product_id" in spine.columns
        else user_level_measures(LIVE_MEASURES)
    )
    history = History(events, F.col("event_time"), measures, sample=sample)
    aggregated = aggregate_trailing(spine, ["user_id"], time_col, history, LIVE_WINDOW)
    return aggregated.select(
        *spine.columns, *build_feature_columns(F.col(time_col), feature_names)
    )


def first_interactions(events: DataFrame) -> DataFrame:
    """Return the first view time and first purchase time of each user-product pair."""
    interactions = events.where(f"{IS_VIEW} OR {IS_PURCHASE}")
    return interactions.groupBy(*PAIR_KEYS, "event_type").agg(
        F.min("event_time").alias("event_time")
    )


def user_level_measures(measures: Sequence[Measure]) -> list[Measure]:
    return [measure for measure in measures if not measure.per]


def aggregate_by_user(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    return df.groupBy("user_id").agg(
        *[measure.of_group() for measure in user_level_measures(measures)]
    )


def aggregate_by_pair(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Return one row per user-product pair with pair-level and user-level aggregates."""
    pairs = df.groupBy(*PAIR_KEYS).agg(
        *[measure.of_group() for measure in measures if measure.per]
    )
    return lookup_join(pairs, aggregate_by_user(df, measures), ["user_id"], "inner")


def purchased_pair_features(
    events: DataFrame, as_of: datetime, feature_names: Sequence[str] = tuple(FEATURES)
) -> DataFrame:
    """Compute training features at ``as_of`` for every pair with a purchase up to that time."""
    observed = events.where(F.col("event_time") <= at(as_of))
    aggregated = aggregate_by_pair(
        observed, [*TRAINING_MEASURES, *PURCHASE_TIMING_MEASURES]
    ).where("n_product_purchases > 0")
    if set(feature_names) & set(HABIT_FEATURES):
        aggregated = lookup_join(
            aggregated,
            aggregate_by_user(first_interactions(observed), PRODUCT_DIVERSITY_MEASURES),
            ["user_id"],
        )
    return aggregated.select(
        *PAIR_KEYS, *build_feature_columns(at(as_of), feature_names)
    )


def live_pair_features(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute serving features at ``as_of`` for every pair seen by then, including inactive pairs."""
    observed = events.where(F.col("event_time") <= at(as_of))
    flagged = observed.withColumn(
        "is_recent", F.col("event_time") >= at(as_of - LIVE_WINDOW)
    )
    aggregated = aggregate_by_pair(
        flagged, [measure.only_if("is_recent") for measure in LIVE_MEASURES]
    )
    return aggregated.select(
        *PAIR_KEYS, at(as_of).alias("last_updated"), *build_feature_columns(at(as_of))
    )
