"""Named queries that run streaming jobs to completion on a data directory and return their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from againcast.schemas import EVENTS
from againcast.sources.dataset import LOG_END, Dataset
from againcast.sources.scratch import scratch_path
from againcast.sources.tables import read_table
from againcast.store.views import USER_PUSHED
from againcast.streaming import changelog, ingest, pushes, requests, tracking
from againcast.streaming.runner import AVAILABLE_NOW, TriggerConfig


class _RunContext:
    """Inputs and fresh scratch paths for the outputs and checkpoint of one streaming run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = Dataset(spark, data_dir)
        run_dir = scratch_path(spark, "stream")
        self.topic = self.data.path("topic_messages")
        self.output = f"{run_dir}/output"
        self.side_output = f"{run_dir}/side-output"
        self.rejects = f"{run_dir}/rejects"
        self.checkpoint = f"{run_dir}/checkpoint"

    def result(self) -> DataFrame:
        return read_table(self.data.spark, self.output)


def topic_ingest_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return each message as a typed event, or with its reject reason if it was dead-lettered."""
    ctx = _RunContext(spark, data_dir)
    ingest.ingest_topic(spark, ctx.topic, ctx.output, ctx.rejects, ctx.checkpoint, pace)
    rejected_df = read_table(spark, ctx.rejects).select("message_id", "reject_reason")
    accepted_df = ctx.result().select("message_id", *EVENTS, "session_id")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def topic_daily_profile_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Aggregate views, purchases and revenue by event date."""
    ctx = _RunContext(spark, data_dir)
    ingest.keep_daily_totals(spark, ctx.topic, ctx.output, ctx.checkpoint, pace)
    return ctx.result()


def topic_retry_dedup_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the topic's messages with duplicates from producer retries removed."""
    ctx = _RunContext(spark, data_dir)
    ingest.drop_retries(spark, ctx.topic, ctx.output, ctx.checkpoint, pace=pace)
    return ctx.result()


def late_event_routing_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return events from the main and late-event tables with their delay, route and out-of-order flag."""
    ctx = _RunContext(spark, data_dir)
    ingest.route_late_events(
        spark,
        ctx.topic,
        ctx.output,
        ctx.side_output,
        ctx.rejects,
        ctx.checkpoint,
        pace=pace,
    )
    combined_df = ctx.result().union(read_table(spark, ctx.side_output))
    return combined_df.select(
        "message_id",
        "user_id",
        "event_time",
        "delay_micros",
        "route",
        "is_out_of_order",
    )


def feature_changelog_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the live feature values immediately after each message."""
    ctx = _RunContext(spark, data_dir)
    changelog.log_feature_changes(
        spark, ctx.topic, ctx.output, ctx.rejects, ctx.checkpoint, pace=pace
    )
    return ctx.result().drop("received_at")


def cache_lifetimes_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the intervals during which each user has unexpired cached features."""
    ctx = _RunContext(spark, data_dir)
    tracking.track_cache_lifetimes(spark, ctx.topic, ctx.output, ctx.checkpoint, pace)
    return tracking.with_liveness(ctx.result())


def repeat_labels_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Label each user-product pair that has a purchase as positive, negative or pending."""
    ctx = _RunContext(spark, data_dir)
    tracking.track_labels(spark, ctx.topic, ctx.output, ctx.checkpoint, pace)
    return ctx.result()


def feature_push_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Return the pushed view's online table, which holds the latest push per user."""
    ctx = _RunContext(spark, data_dir)
    source = ctx.data.path("feature_pushes")
    pushes.apply_pushes(
        spark,
        source,
        ctx.side_output,
        ctx.output,
        ctx.rejects,
        ctx.checkpoint,
        pace=pace,
    )
    return ctx.result().select(
        "user_id", "push_id", "event_timestamp", "expires_at", *USER_PUSHED.fields
    )


def request_enrichment_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Enrich each request with the pushed features available at request time."""
    ctx = _RunContext(spark, data_dir)
    sources = ctx.data.path("score_requests"), ctx.data.path("feature_pushes")
    requests.enrich_requests(
        spark,
        *sources,
        ctx.output,
        ctx.rejects,
        ctx.checkpoint,
        inputs_complete=True,
        pace=pace,
    )
    return ctx.result().select(
        "request_id", "push_id", "age_micros", *USER_PUSHED.fields
    )


def live_request_scoring_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Score each request with features cached from the topic by request time, falling back to defaults."""
    ctx = _RunContext(spark, data_dir)
    sources = ctx.data.path("score_requests"), ctx.topic, ctx.data.path("model_trees")
    outputs = ctx.output, ctx.rejects, ctx.side_output
    requests.score_live_requests(
        spark, *sources, *outputs, ctx.checkpoint, inputs_complete=True, pace=pace
    )
    return ctx.result()
