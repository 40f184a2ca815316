"""Streaming ingestion of pushed feature rows into a view's offline log and online table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.times import EPOCH, at
from againcast.jobs import Report, job
from againcast.operators.keyed import anti_join
from againcast.sources.outputs import Output
from againcast.sources.tables import Table
from againcast.store.online import latest_rows
from againcast.store.views import USER_PUSHED, get_view
from againcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_folder_stream,
    run,
)


@job
def apply_pushes(
    spark: SparkSession,
    pushes: str,
    log: str,
    online: str,
    rejects: str,
    checkpoint: str,
    view: str = USER_PUSHED.name,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> Report:
    """Append deduplicated pushes to the view's offline log and upsert its online table.

    A retried push keeps its original push time, so the duplicate check skips log rows written
    before the batch's earliest push.
    """
    feature_view = get_view(view)
    offline_log = Output(spark, log)
    online_table = Table(spark, online)
    dead_letter_sink = Output(spark, rejects)
    written_at = F.col(feature_view.written_column)
    expires_at = F.col(feature_view.time_column) + F.lit(feature_view.lifetime)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        dead_letter_sink.append(
            batch_df.where(f"NOT {feature_view.is_placed}"), batch_tag
        )
        valid_df = batch_df.where(feature_view.is_placed)
        min_written_at = valid_df.agg(F.min(written_at)).first()[0] or EPOCH
        existing_df = offline_log.read() if offline_log.exists() else valid_df.limit(0)
        recent_df = existing_df.where(
            (written_at >= at(min_written_at)) | written_at.isNull()
        )
        offline_log.append(
            anti_join(valid_df.distinct(), recent_df, [feature_view.id_column]),
            batch_tag,
        )
        latest_df = latest_rows(feature_view, valid_df).withColumn(
            "expires_at", expires_at
        )
        online_table.upsert(
            latest_df, [feature_view.key], batch_tag, newest_by=feature_view.precedence
        )

    stream = read_folder_stream(spark, pushes, feature_view.schema, pace)
    return run(stream, process_batch, checkpoint, pace)
