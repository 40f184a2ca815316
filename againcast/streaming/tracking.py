"""Streaming jobs that track time-dependent state: cache lifetimes and training labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.jobs import Report, job
from againcast.operators.bursts import sessionize
from againcast.plans.labels import HORIZON, labelled_first_purchases, purchase_times
from againcast.schemas import LABEL, PAIR_KEYS
from againcast.sources.cache_entries import CACHE_LIFETIME
from againcast.sources.scratch import stage
from againcast.sources.tables import Table
from againcast.sources.topic import to_live_events
from againcast.streaming.runner import (
    AVAILABLE_NOW,
    StreamClock,
    TriggerConfig,
    TimerStore,
    read_decoded_stream,
    run,
)


@job
def track_cache_lifetimes(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Maintain the periods in which each user has cached features; every event refreshes the TTL."""
    table = Table(spark, output)
    ttl = F.lit(CACHE_LIFETIME)

    def upsert_periods(batch_df: DataFrame, batch_tag: str) -> None:
        refreshes_df = batch_df.select(
            "user_id",
            F.col("received_at").alias("live_from"),
            (F.col("received_at") + ttl).alias("expires_at"),
            F.expr("1L AS refreshes"),
        )
        existing_df = table.read_before(
            batch_tag, like=refreshes_df, within=batch_df.select("user_id")
        )
        intervals_df = refreshes_df.union(existing_df).withColumns(
            {"first_time": F.col("live_from"), "last_time": F.col("expires_at") - ttl}
        )
        sessions_df = sessionize(
            intervals_df,
            ["user_id"],
            CACHE_LIFETIME,
            [Measure("refreshes", "sum", "refreshes")],
        )
        periods_df = sessions_df.select(
            "user_id", "first_time", F.col("last_time") + ttl, "refreshes"
        )
        table.upsert(periods_df.toDF(*refreshes_df.columns), ["user_id"], batch_tag)

    arrivals_df = to_live_events(
        read_decoded_stream(spark, topic, checkpoint, pace)
    ).select("user_id", "received_at")
    return run(arrivals_df, upsert_periods, checkpoint, pace)


def with_liveness(periods_df: DataFrame) -> DataFrame:
    """Add ``is_live``: whether the period expires after the stream's latest message."""
    current_time = periods_df.agg(F.max("expires_at")).scalar() - F.lit(CACHE_LIFETIME)
    return periods_df.withColumn("is_live", F.col("expires_at") > current_time)


@job
def track_labels(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Maintain each purchased user-product pair's label: pending until a repurchase or its window closes.

    The stored cutoff and repeat time are enough to recompute a label when a purchase arrives late.
    Each batch upserts the pairs with a new purchase and those whose label window it closes.
    """
    table = Table(spark, output)
    timers = TimerStore(spark, checkpoint)
    clock = StreamClock(spark, checkpoint, "received_at")
    window_end = F.col("cutoff_time") + F.lit(HORIZON)

    def upsert_labels(batch_df: DataFrame, batch_tag: str) -> None:
        previous_time, current_time = clock.advance(batch_df, batch_tag)

        def compute_labels(events_df: DataFrame) -> DataFrame:
            has_repeat = F.col(LABEL) == 1
            label_state = (
                F.when(has_repeat, "positive")
                .when(window_end <= current_time, "negative")
                .otherwise("pending")
            )
            return labelled_first_purchases(events_df).select(
                *PAIR_KEYS,
                "cutoff_time",
                F.when(has_repeat, F.col("next_purchase_time")).alias("repeat_time"),
                label_state.alias("label_state"),
            )

        purchase_keys_df = purchase_times(batch_df).select(*PAIR_KEYS)
        affected_keys_df = purchase_keys_df.union(
            timers.due(batch_tag, purchase_keys_df, previous_time, current_time)
        )
        stored_purchases_df = table.read_before(
            batch_tag, compute_labels(batch_df), within=affected_keys_df
        ).selectExpr(
            *PAIR_KEYS,
            "'purchase' AS event_type",
            "explode(array_compact(array(cutoff_time, repeat_time))) AS event_time",
        )
        labels_df = stage(
            compute_labels(
                stored_purchases_df.unionByName(batch_df.drop("received_at"))
            )
        )
        table.upsert(labels_df, PAIR_KEYS, batch_tag)
        timers.add(
            labels_df.where("label_state = 'pending'"),
            window_end,
            batch_tag,
            previous_time,
        )

    events_df = to_live_events(
        read_decoded_stream(spark, topic, checkpoint, pace)
    ).drop("message_id", "amount")
    return run(events_df, upsert_labels, checkpoint, pace)
