"""Changelog of live features after every message, not only at the end of a micro-batch.

Every message produces an output row, so keying the state store by user would bottleneck on hot keys.
Buffers are stored in a table instead, and ``aggregate_over_buffer`` distributes each batch's work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.features import (
    LIVE_MEASURES,
    LIVE_WINDOW,
    build_feature_columns,
)
from againcast.functions.measures import Measure
from againcast.jobs import Report, job
from againcast.operators.keyed import semi_join, top_per_key
from againcast.operators.sliding import aggregate_over_buffer
from againcast.schemas import FEATURES, PAIR_KEYS
from againcast.sources.outputs import Output
from againcast.sources.scratch import stage
from againcast.sources.topic import ARRIVAL_ORDER, dead_letters, to_live_events
from againcast.streaming.buffers import EVENTS_KEPT
from againcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_decoded_stream,
    run,
    state_table,
)

_BUFFERED_FOR_PRODUCT = Measure(
    "buffered_for_product", "sum", "1L", per=("product_id",)
)


class BufferReplay:
    """Replays micro-batches against per-user event buffers that persist across batches."""

    def __init__(self, spark: SparkSession, checkpoint: str, size: int):
        self._buffers = state_table(spark, checkpoint, "buffers")
        self._size = size

    def features_at(
        self, df: DataFrame, batch_tag: str, order_by: tuple[str, ...] = ARRIVAL_ORDER
    ) -> DataFrame:
        """Update the buffers and add the user-product features as of each row, inclusive.

        Rows with a null ``event_time`` are read-only lookups and are not buffered.
        Also adds the user's ``last_updated`` and the nullable ``buffered_for_product`` count.
        """
        events = df.where("event_time IS NOT NULL")
        buffered_df = self._buffers.read_before(
            batch_tag, like=df, within=df.select("user_id")
        )
        buffered_df = stage(buffered_df) if self._buffers.exists() else buffered_df
        combined_df = events.union(semi_join(buffered_df, events, ["user_id"]))
        latest_df = top_per_key(
            combined_df,
            ["user_id"],
            [F.desc(name) for name in order_by],
            self._size,
            "rank",
        )
        self._buffers.upsert(latest_df.drop("rank"), ["user_id"], batch_tag)

        timeline = df.selectExpr("*", "true AS is_new").union(
            buffered_df.selectExpr("*", "false")
        )
        aggregated_df = aggregate_over_buffer(
            timeline,
            "user_id",
            order_by,
            self._size,
            LIVE_WINDOW,
            LIVE_MEASURES,
            [_BUFFERED_FOR_PRODUCT],
        )
        feature_columns = build_feature_columns(F.col("last_updated"))
        return aggregated_df.where("is_new").select(
            *df.columns, "last_updated", _BUFFERED_FOR_PRODUCT.name, *feature_columns
        )


@job
def log_feature_changes(
    spark: SparkSession,
    topic: str,
    output: str,
    rejects: str,
    checkpoint: str,
    events_kept: int = EVENTS_KEPT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Append one row per message with the user-product features available for serving at that point."""
    changelog_sink = Output(spark, output)
    dead_letter_sink = Output(spark, rejects)
    replay = BufferReplay(spark, checkpoint, events_kept)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        dead_letter_sink.append(dead_letters(batch_df), batch_tag)
        features_df = replay.features_at(to_live_events(batch_df), batch_tag)
        changelog_sink.append(
            features_df.select(*ARRIVAL_ORDER, *PAIR_KEYS, *FEATURES), batch_tag
        )

    return run(
        read_decoded_stream(spark, topic, checkpoint, pace),
        process_batch,
        checkpoint,
        pace,
    )
