"""User and product entity tables, with aggregates of their events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.functions.primitives import (
    AGGREGATES,
    TRANSFORMS,
    Aggregation,
    transform,
)
from againcast.jobs import Report, job, overwrite_table
from againcast.operators.asof import History, aggregate_as_of
from againcast.operators.keyed import lookup_join
from againcast.plans.labels import first_purchases
from againcast.schemas import PAIR_KEYS
from againcast.sources.events import read_events
from againcast.sources.scratch import stage

ENTITY_KEYS = {"user": "user_id", "product": "product_id"}


def build_entity_table(
    events: DataFrame, key: str, aggregates: Sequence[str] = AGGREGATES
) -> DataFrame:
    """Return one row per key with amount aggregates and the first and last event times."""
    aggregation = Aggregation.of(events, aggregates, ["amount"])
    aggregated = events.groupBy(key).agg(
        *[measure.of_group() for measure in aggregation.measures],
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return aggregated.select(
        key, *aggregation.columns(), "first_event_time", "last_event_time"
    )


@job
def build_entity_set(spark: SparkSession, events: str, output: str) -> Report:
    """Normalise the event log into events, users and products tables under ``output``."""
    event_log = read_events(spark, events)
    tables = {
        "events": event_log.selectExpr(
            "monotonically_increasing_id() AS event_id", "*"
        ),
        "users": build_entity_table(event_log, "user_id"),
        "products": build_entity_table(event_log, "product_id"),
    }
    return {
        name: overwrite_table(df, f"{output}/{name}")["rows"]
        for name, df in tables.items()
    }


def aggregates_at_cutoffs(
    cutoffs: DataFrame,
    events: DataFrame,
    key: str,
    aggregates: Sequence[str] = AGGREGATES,
    columns: Sequence[str] = ("amount",),
    prefix: str = "",
) -> DataFrame:
    """Add the requested aggregates of ``columns`` over each key's events as of ``cutoff_time``."""
    aggregation = Aggregation.of(events, aggregates, columns, prefix)
    history = History(events, F.col("event_time"), aggregation.measures)
    aggregated = aggregate_as_of(cutoffs, [key], "cutoff_time", history)
    return aggregated.select(*cutoffs.columns, *aggregation.columns())


def product_history_at_first_purchases(events: DataFrame) -> DataFrame:
    """Return first purchases with point-in-time product aggregates and buyer counts across all users."""
    pairs = stage(first_purchases(events))
    aggregation = Aggregation.of(events, AGGREGATES, ["amount"])
    aggregated = aggregate_as_of(
        pairs,
        ["product_id"],
        "cutoff_time",
        History(events, F.col("event_time"), aggregation.measures),
        History(pairs, F.col("cutoff_time"), [Measure("buyer_count", "sum", "1L")]),
    )
    return aggregated.select(*pairs.columns, *aggregation.columns(), "buyer_count")


def stacked_user_aggregates(events: DataFrame) -> DataFrame:
    """Aggregate product-level event counts and mean amounts over each user's events."""
    products = build_entity_table(events, "product_id", ["count", "mean"]).selectExpr(
        "product_id", "events_count AS size", "amount_mean AS level"
    )
    pairs = lookup_join(
        events.groupBy(*PAIR_KEYS).count(), products, ["product_id"], "inner"
    )
    agg_exprs = [
        F.expr(sql)
        for name in ("size", "level")
        for sql in (
            f"sum(double({name}) * count) / sum(count) AS product_{name}_mean",
            f"min({name}) AS product_{name}_min",
            f"max({name}) AS product_{name}_max",
        )
    ]
    return pairs.groupBy("user_id").agg(
        F.sum("count").alias("events_count"), *agg_exprs
    )


def with_calendar(
    df: DataFrame,
    time_col: str,
    prefix: str,
    transforms: Sequence[str] = tuple(TRANSFORMS),
) -> DataFrame:
    """Add a ``<prefix>_<transform>`` column for each requested calendar transform of ``time_col``."""
    return df.select(
        "*", *[transform(t, time_col).alias(f"{prefix}_{t}") for t in transforms]
    )
