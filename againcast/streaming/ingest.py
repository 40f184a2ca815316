"""Event topic ingestion: decoding, retry deduplication, late-event routing and running totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.features import IS_PURCHASE, IS_VIEW
from againcast.functions.measures import Measure
from againcast.functions.times import at, to_micros, micros_between
from againcast.jobs import Report, job
from againcast.operators.bursts import sessionize
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_running_aggregates
from againcast.schemas import EVENTS
from againcast.sources.outputs import Output
from againcast.sources.scratch import stage
from againcast.sources.tables import Table
from againcast.sources.topic import ARRIVAL_ORDER, IS_VALID, dead_letters
from againcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_decoded_stream,
    run,
    state_table,
    read_topic_stream,
)

HOUR = timedelta(hours=1)


@job
def ingest_topic(
    spark: SparkSession,
    topic: str,
    events: str,
    rejects: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Append the topic's events to a typed table, and invalid messages to a dead-letter table.

    Amounts that overflow the column type are stored as null. These events retain their ``sent_amount``
    and raw payload, and the report includes their count for this run.
    """
    event_sink, dead_letter_sink, overflow_count = (
        Output(spark, events),
        Output(spark, rejects),
        0,
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        nonlocal overflow_count
        overflow_amount = F.expr("IF(amount IS NULL, sent_amount, NULL)")
        valid_df = batch_df.where(IS_VALID).withColumn("sent_amount", overflow_amount)
        event_sink.append(
            valid_df.select(
                *ARRIVAL_ORDER, *EVENTS, "session_id", "sent_amount", "message_value"
            ),
            batch_tag,
        )
        dead_letter_sink.append(dead_letters(batch_df), batch_tag)
        overflow_count += valid_df.where("amount IS NULL").count()

    progress = run(
        read_decoded_stream(spark, topic, checkpoint, pace),
        process_batch,
        checkpoint,
        pace,
    )
    return Report(**progress, oversized_amounts=overflow_count)


@job
def keep_daily_totals(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Upsert view, purchase and revenue totals per event date. Late events update their original date."""
    table = Table(spark, output)
    daily_totals = (
        read_decoded_stream(spark, topic, checkpoint, pace)
        .where(IS_VALID)
        .groupBy(F.expr("date(event_time) AS event_date"))
        .agg(
            F.expr("count(1) AS total_events"),
            F.expr(f"count_if({IS_VIEW}) AS view_events"),
            F.expr(f"count_if({IS_PURCHASE}) AS purchase_events"),
            F.expr(f"sum(IF({IS_PURCHASE}, coalesce(amount, 0), 0)) AS revenue"),
            F.expr("max(received_at) AS last_received_at"),
        )
    )

    def upsert_totals(updated_totals: DataFrame, batch_tag: str) -> None:
        table.upsert(updated_totals, ["event_date"], batch_tag)

    return run(daily_totals, upsert_totals, checkpoint, pace, mode="update")


@job
def drop_retries(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    retry_window: timedelta = HOUR,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Deduplicate messages by payload, appending those not seen in the preceding ``retry_window``.

    Unlike ``dropDuplicatesWithinWatermark``, every occurrence extends the window, even a dropped
    duplicate. State holds only the payloads from the most recent window.
    """
    sink = Output(spark, output)
    dedup_state = state_table(spark, checkpoint, "sightings")
    first_message = Measure(
        "first", "min", "struct(first_time AS received_at, message_id)"
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        min_received_at, max_received_at = batch_df.selectExpr(
            "min(received_at)", "max(received_at)"
        ).first()
        if max_received_at is None:
            sink.append(batch_df, batch_tag)
            return
        incoming_df = batch_df.selectExpr(
            "message_value", "received_at AS last_time", "message_id"
        )
        in_window = F.col("last_time") >= at(min_received_at - retry_window)
        seen_df = dedup_state.read_before(
            batch_tag, like=incoming_df.drop("message_id")
        ).where(in_window)
        # Put the hash first in the key because payloads share a prefix that would slow the sort.
        intervals_df = incoming_df.unionByName(
            seen_df, allowMissingColumns=True
        ).selectExpr(
            "*", "last_time AS first_time", "xxhash64(message_value) AS text_hash"
        )
        session_gap = retry_window + timedelta.resolution
        sessions = stage(
            sessionize(
                intervals_df,
                ["text_hash", "message_value"],
                session_gap,
                [first_message],
            )
        )
        new_sessions = sessions.where("first.message_id IS NOT NULL")
        sink.append(
            new_sessions.select(
                "first.message_id", "first.received_at", "message_value"
            ),
            batch_tag,
        )
        open_sessions = sessions.where(
            F.col("last_time") >= at(max_received_at - retry_window)
        )
        dedup_state.append(
            open_sessions.select("message_value", "last_time"),
            batch_tag,
            retain=in_window,
        )

    messages = read_topic_stream(spark, topic, checkpoint, pace).where(
        "message_value IS NOT NULL"
    )
    return run(messages.drop("message_key"), process_batch, checkpoint, pace)


@job
def route_late_events(
    spark: SparkSession,
    topic: str,
    events: str,
    late_events: str,
    rejects: str,
    checkpoint: str,
    allowed_lateness: timedelta = HOUR,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Flag late, early and out-of-order events, and route late events to a side output."""
    event_sink, late_sink, dead_letter_sink = (
        Output(spark, location) for location in (events, late_events, rejects)
    )
    max_time_state = state_table(spark, checkpoint, "latest_event_times")
    route_expr = f"""CASE WHEN delay_micros > {to_micros(allowed_lateness)} THEN 'late'
        WHEN delay_micros < 0 THEN 'ahead' ELSE 'on_time' END AS route"""

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        valid_df = batch_df.where(IS_VALID).select(*ARRIVAL_ORDER, *EVENTS)
        event_times = valid_df.select("user_id", "event_time")
        # Each user's max event time from previous batches has null arrival columns, so it sorts first.
        state_df = max_time_state.read_before(
            batch_tag, like=event_times, within=event_times.select("user_id")
        )
        timeline = valid_df.unionByName(state_df, allowMissingColumns=True)
        ranges = Ranges.of(valid_df, ["user_id"], ARRIVAL_ORDER)
        routed_df = stage(
            with_running_aggregates(
                timeline, ranges, [Measure("latest_time", "max", "event_time")]
            )
            .where("message_id IS NOT NULL")
            .withColumn(
                "delay_micros",
                micros_between(F.col("event_time"), F.col("received_at")),
            )
            .selectExpr(
                *valid_df.columns,
                "delay_micros",
                route_expr,
                "latest_time > event_time AS is_out_of_order",
            )
        )
        event_sink.append(routed_df.where("route <> 'late'"), batch_tag)
        late_sink.append(routed_df.where("route = 'late'"), batch_tag)
        dead_letter_sink.append(dead_letters(batch_df), batch_tag)
        max_event_times = timeline.groupBy("user_id").agg(
            F.max("event_time").alias("event_time")
        )
        max_time_state.upsert(max_event_times, ["user_id"], batch_tag)

    return run(
        read_decoded_stream(spark, topic, checkpoint, pace),
        process_batch,
        checkpoint,
        pace,
    )
