"""Automatic feature synthesis across users, events and products.

Features are built by stacking primitives along the two relationships, as in Kanter and
Veeramachaneni, "Deep Feature Synthesis" (2015). A feature's depth is its number of primitives:

1. ``user_amount_mean``, ``product_events_count``, ``cutoff_weekday``
2. ``user_event_weekday_mean``, ``user_product_amount_mean_max`` (the maximum, over the user's
   events, of the mean amount for the event's product)
3. ``user_product_user_events_count_mean_max``, and so on.

Inner aggregates are computed as of the timestamp of the event they are joined to. This prevents
leakage from after the cutoff, and each level needs one pass over the events, not one per cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.primitives import AGGREGATES, TRANSFORMS
from againcast.jobs import Report, job, overwrite_table
from againcast.plans.entities import ENTITY_KEYS, aggregates_at_cutoffs, with_calendar
from againcast.schemas import PAIR_KEYS
from againcast.sources.events import read_events
from againcast.sources.scratch import stage
from againcast.sources.tables import read_table
from againcast.validation import require_columns, require_known

_OTHER_PARENT = {"user": "product", "product": "user"}
_EVENT_KEYS = (*PAIR_KEYS, "event_time")


def synthesize(
    cutoffs: DataFrame,
    events: DataFrame,
    aggregates: Sequence[str] = AGGREGATES,
    transforms: Sequence[str] = tuple(TRANSFORMS),
    depth: int = 2,
) -> DataFrame:
    """Add all features up to ``depth`` to rows with ``cutoff_time`` and a user ID, product ID or both."""
    require_known(aggregates, AGGREGATES, "aggregate")
    require_known(transforms, TRANSFORMS, "transform")
    require_columns(cutoffs, ["cutoff_time"], "The cutoff table")
    target_entities = [
        entity for entity, key in ENTITY_KEYS.items() if key in cutoffs.columns
    ]
    if depth < 1 or not target_entities or not aggregates:
        raise ValueError(
            "Synthesis needs a positive depth, an aggregate and a user or product id"
        )

    def with_entity_features(
        df: DataFrame, entity: str, remaining_depth: int
    ) -> DataFrame:
        event_features = build_event_features(entity, remaining_depth - 1)
        value_columns = [
            name for name in event_features.columns if name not in _EVENT_KEYS
        ]
        key = ENTITY_KEYS[entity]
        return aggregates_at_cutoffs(
            df, event_features, key, aggregates, value_columns, f"{entity}_"
        )

    def build_event_features(parent_entity: str, remaining_depth: int) -> DataFrame:
        """Build event-level features for the parent to aggregate, skipping the redundant path back to it."""
        base_events = events.select(*_EVENT_KEYS, "amount")
        if remaining_depth == 0:
            return base_events
        # A unique ID lets large groups of duplicate events be split across tasks to avoid skew.
        events_with_id = stage(
            base_events.withColumn("event_id", F.monotonically_increasing_id())
        )
        event_cutoffs = events_with_id.withColumn("cutoff_time", F.col("event_time"))
        parent_features = with_entity_features(
            event_cutoffs, _OTHER_PARENT[parent_entity], remaining_depth
        )
        enriched = stage(parent_features.drop("event_id", "cutoff_time"))
        return with_calendar(enriched, "event_time", "event", transforms)

    feature_matrix = with_calendar(cutoffs, "cutoff_time", "cutoff", transforms)
    for entity in target_entities:
        feature_matrix = with_entity_features(stage(feature_matrix), entity, depth)
    return feature_matrix


@job
def synthesize_features(
    spark: SparkSession,
    events: str,
    cutoffs: str,
    output: str,
    aggregates: Sequence[str] = AGGREGATES,
    transforms: Sequence[str] = tuple(TRANSFORMS),
    depth: int = 2,
) -> Report:
    """Apply the primitives to a table of cutoffs and write the resulting feature matrix."""
    cutoffs_df = read_table(spark, cutoffs)
    feature_matrix = synthesize(
        cutoffs_df, read_events(spark, events), aggregates, transforms, depth
    )
    feature_names = [
        name for name in feature_matrix.columns if name not in cutoffs_df.columns
    ]
    return Report(
        **overwrite_table(feature_matrix, output), feature_names=feature_names
    )
