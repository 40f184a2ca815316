"""Enrich and score streaming requests using the updates received as of each request's timestamp.

A stream-stream join would match each request with every update for its user in the time range.
Instead, the two streams are merged in time order and each request does a point-in-time state lookup.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.times import EPOCH, at, micros_between
from againcast.jobs import Report, job
from againcast.model.registry import load_model
from againcast.schemas import FEATURES
from againcast.serving.defaults import CACHE_DEFAULTS, apply_feature_defaults
from againcast.serving.scoring import SCORING_REQUEST_SCHEMA, predictions
from againcast.sources.cache_entries import CACHE_LIFETIME
from againcast.sources.outputs import Output
from againcast.sources.requests import accepted_requests, rejected_requests
from againcast.sources.topic import dead_letters, to_live_events
from againcast.store.point_in_time import ViewLookup, join_views_as_of
from againcast.store.views import USER_PUSHED
from againcast.streaming.buffers import EVENTS_KEPT
from againcast.streaming.changelog import BufferReplay
from againcast.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    StreamClock,
    TriggerConfig,
    TimerStore,
    read_decoded_stream,
    read_folder_stream,
    run,
    state_table,
)

_IS_REQUEST = "request_id IS NOT NULL"


def run_aligned_streams(
    requests: DataFrame,
    updates: DataFrame,
    update_time_col: str,
    handler: BatchHandler,
    checkpoint: str,
    pace: TriggerConfig,
    inputs_complete: bool,
) -> Report:
    """Pass rows from two time-ordered streams to ``handler`` once both advance past their timestamp.

    Rows from the leading stream are buffered in a state table. If ``inputs_complete`` is set, no
    earlier rows can arrive after the streams end, so the buffered rows are flushed as well.
    """
    spark = requests.sparkSession
    timers = TimerStore(spark, checkpoint)
    clock = StreamClock(spark, checkpoint, "requested_at", update_time_col)
    tick = F.lit(timedelta.resolution)
    ready_at = F.coalesce("requested_at", update_time_col) + tick

    def emit_ready_rows(batch_df: DataFrame, batch_tag: str) -> None:
        previous_time, current_time = clock.advance(batch_df, batch_tag)
        is_ready = F.coalesce(ready_at <= current_time, F.lit(False))
        handler(
            batch_df.where(is_ready).union(
                timers.due(batch_tag, batch_df, previous_time + tick, current_time)
            ),
            batch_tag,
        )
        timers.add(batch_df.where(~is_ready), ready_at, batch_tag, previous_time + tick)

    progress = run(
        requests.unionByName(updates, allowMissingColumns=True),
        emit_ready_rows,
        checkpoint,
        pace,
    )
    if inputs_complete:
        timers.flush(handler, clock.now() + tick)
    return progress


@job
def enrich_requests(
    spark: SparkSession,
    requests: str,
    pushes: str,
    output: str,
    rejects: str,
    checkpoint: str,
    inputs_complete: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Append each request, enriched with its user's latest unexpired feature push received by then."""
    view = USER_PUSHED
    enriched_sink = Output(spark, output)
    rejects_sink = Output(spark, rejects)
    push_state = state_table(spark, checkpoint, "pushes")

    def enrich_batch(batch_df: DataFrame, batch_tag: str) -> None:
        requests_df = batch_df.where(_IS_REQUEST).select(*SCORING_REQUEST_SCHEMA)
        pushes_df = batch_df.where(view.is_placed).select(*view.schema)
        min_time = batch_df.agg(
            F.min(F.coalesce("requested_at", view.written_column))
        ).first()[0]
        is_within_ttl = F.col(view.time_column) >= at(
            (min_time or EPOCH) - view.lifetime
        )
        candidates_df = pushes_df.union(
            push_state.read_before(batch_tag, like=pushes_df).where(is_within_ttl)
        )
        lookup = ViewLookup(view, candidates_df, as_known=True)
        age = micros_between(F.col(view.time_column), F.col("requested_at")).alias(
            "age_micros"
        )
        joined_df = join_views_as_of(
            accepted_requests(requests_df), "requested_at", lookup
        )
        enriched_sink.append(
            joined_df.select(
                *SCORING_REQUEST_SCHEMA, view.id_column, age, *view.fields
            ),
            batch_tag,
        )
        rejects_sink.append(rejected_requests(requests_df), batch_tag)
        push_state.append(pushes_df, batch_tag, retain=is_within_ttl)

    streams = read_folder_stream(
        spark, requests, SCORING_REQUEST_SCHEMA, pace
    ), read_folder_stream(spark, pushes, view.schema, pace)
    return run_aligned_streams(
        *streams, view.written_column, enrich_batch, checkpoint, pace, inputs_complete
    )


@job
def score_live_requests(
    spark: SparkSession,
    requests: str,
    topic: str,
    registry: str,
    output: str,
    rejects: str,
    bad_messages: str,
    checkpoint: str,
    inputs_complete: bool = False,
    events_kept: int = EVENTS_KEPT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Score each request using the features cached from the topic as of the request time.

    A user-product pair is cached while the product is in the user's buffer and the user's last message
    is less than an hour old. Cache misses are scored with default features. Invalid requests are written
    to ``rejects`` and invalid messages to ``bad_messages``.
    """
    model = load_model(spark, registry)
    replay = BufferReplay(spark, checkpoint, events_kept)
    predictions_sink, rejects_sink, dead_letter_sink = (
        Output(spark, location) for location in (output, rejects, bad_messages)
    )
    missing_inputs = model.absent_inputs(FEATURES, "The live feature set")
    is_fresh = F.col("requested_at") < F.col("last_updated") + F.lit(CACHE_LIFETIME)
    is_cached = is_fresh & F.col("buffered_for_product").isNotNull()

    def score_batch(batch_df: DataFrame, batch_tag: str) -> None:
        dead_letter_sink.append(dead_letters(batch_df), batch_tag)
        events_df = to_live_events(batch_df.where(f"NOT {_IS_REQUEST}"))
        requests_df = batch_df.where(_IS_REQUEST)
        batch_df = events_df.unionByName(
            requests_df.select(*SCORING_REQUEST_SCHEMA), allowMissingColumns=True
        )
        # On timestamp ties, messages sort before requests because their request_id is null.
        timeline_df = accepted_requests(batch_df).selectExpr(
            "*", "nvl(received_at, requested_at) AS time"
        )
        features_df = replay.features_at(
            timeline_df, batch_tag, ("time", "request_id", "message_id")
        )
        model_input_df = apply_feature_defaults(
            features_df.where(_IS_REQUEST), is_cached, "cache", CACHE_DEFAULTS
        )
        predictions_sink.append(predictions(model_input_df, model, 2), batch_tag)
        rejects_sink.append(
            rejected_requests(requests_df.select(*SCORING_REQUEST_SCHEMA)), batch_tag
        )

    streams = read_folder_stream(
        spark, requests, SCORING_REQUEST_SCHEMA, pace
    ), read_decoded_stream(spark, topic, checkpoint, pace)
    progress = run_aligned_streams(
        *streams, "received_at", score_batch, checkpoint, pace, inputs_complete
    )
    return Report(**progress, model_version=model.version, absent_inputs=missing_inputs)
