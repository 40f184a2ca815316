"""Streaming sources and the micro-batch runner shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.times import (
    EPOCH,
    at,
    to_micros,
    to_naive_utc,
    to_epoch_micros,
)
from againcast.jobs import Report
from againcast.schemas import MESSAGES, Schema, to_ddl
from againcast.sources.folders import Location
from againcast.sources.layout import repartition_for_parsing
from againcast.sources.outputs import Output
from againcast.sources.scratch import scratch_scope, stage
from againcast.sources.tables import Table
from againcast.sources.topic import (
    ARRIVAL_ORDER,
    decode_messages,
    from_kafka_records,
    parse_kafka_address,
)

BatchHandler = Callable[[DataFrame, str], None]

# Keep state on disk (RocksDB) and checkpoint only each batch's changes, unless overridden in the session.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available data and stop, or keep running if ``every_seconds`` is set.

    ``batch_limit`` caps the number of files or Kafka records per micro-batch. With
    ``from_latest``, a job skips the messages already in the event topic when it first starts.
    """

    every_seconds: float | None = None
    batch_limit: int | None = None
    from_latest: bool = False


AVAILABLE_NOW = TriggerConfig()


def read_folder_stream(
    spark: SparkSession, location: str, schema: Schema, trigger: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files at ``location`` in arrival order."""
    source = Location(spark, location)
    if not source.exists():
        raise FileNotFoundError(f"No stream source at {location}")
    if Table(spark, location).exists():
        raise ValueError(
            f"{location} is a keyed table; its files hold replaced rows and cannot be streamed"
        )
    limit_options = (
        {"maxFilesPerTrigger": trigger.batch_limit} if trigger.batch_limit else {}
    )
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, **limit_options
    )
    return reader.parquet(location)


def kafka_options(
    servers: str, topic: str, trigger: TriggerConfig, start_at: datetime | None = None
) -> dict:
    """Build Kafka source options. Spark only applies the starting offsets to a new checkpoint."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if start_at and not trigger.from_latest:
        options["startingTimestamp"] = to_micros(to_naive_utc(start_at) - EPOCH) // 1000
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = "latest" if trigger.from_latest else "earliest"
    if trigger.batch_limit:
        options["maxOffsetsPerTrigger"] = trigger.batch_limit
    return options


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    trigger: TriggerConfig,
    start_at: datetime | None = None,
) -> DataFrame:
    """Stream the topic's raw messages, applying both ``start_at`` and the trigger's starting offset."""
    if address := parse_kafka_address(topic):
        options = kafka_options(*address, trigger, start_at)
        messages_df = from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    else:
        messages_df = repartition_for_parsing(
            read_folder_stream(spark, topic, MESSAGES, trigger)
        )
        if trigger.from_latest:
            messages_df = messages_df.where(
                _starting_offset_filter(spark, topic, checkpoint)
            )
    return (
        messages_df.where(F.col("received_at") >= at(start_at))
        if start_at
        else messages_df
    )


def read_decoded_stream(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    trigger: TriggerConfig,
    start_at: datetime | None = None,
) -> DataFrame:
    return decode_messages(
        read_topic_stream(spark, topic, checkpoint, trigger, start_at)
    )


def _starting_offset_filter(spark: SparkSession, topic: str, checkpoint: str) -> Column:
    """Match messages after a file source's latest offset, saved on first start and reused on restarts."""
    offset_store = Output(spark, f"{checkpoint}/joined")
    if not offset_store.exists():
        existing_df = spark.read.schema(to_ddl(MESSAGES)).parquet(
            topic, recursiveFileLookup=True
        )
        offset_store.replace(
            existing_df.agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("newest"))
        )
    offset = offset_store.read().first().newest
    if offset is None:
        return F.lit(True)
    received_at = F.col("received_at")
    offset_time = at(offset.received_at)
    return (received_at > offset_time) | (
        (received_at == offset_time) & (F.col("message_id") > offset.message_id)
    )


def run(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: TriggerConfig,
    mode: str = "append",
) -> Report:
    """Call ``handler(batch_df, batch_tag)`` for every micro-batch; a replayed batch has the same tag.

    Each batch is staged first, so sources and stateful operators run once no matter how often the
    handler reads it, and the handler runs in the caller's session with adaptive query execution.
    """
    spark, batch_count = stream_df.sparkSession, 0

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal batch_count
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        _handle_batch(spark, handler, batch_df, f"{query_id}.{batch_id}")
        batch_count += 1

    for key, default in STATE_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(on_batch)
    if trigger.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    query = writer.option("checkpointLocation", f"{checkpoint}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return {"batches": batch_count}


def _handle_batch(
    spark: SparkSession, handler: BatchHandler, batch_df: DataFrame, batch_tag: str
) -> None:
    with scratch_scope(spark):
        handler(stage(batch_df, spark), batch_tag)


def state_table(spark: SparkSession, checkpoint: str, name: str) -> Table:
    """Return a state table stored under the job's checkpoint directory."""
    return Table(spark, f"{checkpoint}/{name}")


class StreamClock:
    """Track stream time, the minimum of the per-column maximum timestamps, across restarts.

    Unlike a watermark, this does not drop late rows and is not limited to millisecond precision.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, *time_cols: str):
        self._table = state_table(spark, checkpoint, "clock")
        self._times = time_cols

    def advance(self, batch_df: DataFrame, batch_tag: str) -> tuple[Column, Column]:
        """Advance the clock and return its time before and after the batch (null until initialized)."""
        max_exprs = [F.max(name).alias(name) for name in self._times]
        previous_df = self._table.read_before(
            batch_tag, like=batch_df.select(*self._times)
        )
        previous_time = _min_timestamp(previous_df.agg(*max_exprs).first())
        self._table.replace(
            previous_df.union(batch_df.select(*self._times)).agg(*max_exprs), batch_tag
        )
        return previous_time, self.now()

    def now(self) -> Column:
        return _min_timestamp(
            self._table.read().first() if self._table.exists() else [None]
        )


class TimerStore:
    """Buffer rows until they are due. Files are sorted by due time, so a batch reads only due rows.

    The due time is stored as epoch microseconds because Spark cannot skip Parquet pages on TIMESTAMP_NTZ.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._table = state_table(spark, checkpoint, "timers")

    def due(
        self, batch_tag: str, like: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Return rows from earlier batches that are due in [start, end], with the schema of ``like``."""
        pending_df = self._table.read_before(
            batch_tag, like.withColumn("_due", to_epoch_micros(end))
        )
        return pending_df.where(
            _due_at_or_after(start) & (F.col("_due") <= to_epoch_micros(end))
        ).drop("_due")

    def add(self, df: DataFrame, due_at: Column, batch_tag: str, start: Column) -> None:
        """Register a timer for each row. Timers due before ``start`` have expired and can be evicted."""
        timers_df = df.withColumn("_due", to_epoch_micros(due_at)).where(
            _due_at_or_after(start)
        )
        self._table.append(
            timers_df.sortWithinPartitions("_due"),
            batch_tag,
            retain=_due_at_or_after(start),
        )

    def flush(self, handler: BatchHandler, start: Column) -> None:
        """Immediately pass all rows due at or after ``start`` to ``handler``."""
        if (
            self._table.exists()
            and not (
                pending_df := self._table.read().where(_due_at_or_after(start))
            ).isEmpty()
        ):
            batch_tag = f"{self._table.last_tag()}.rest"
            handler(pending_df.drop("_due"), batch_tag)
            self._table.replace(pending_df.limit(0), batch_tag)


def _due_at_or_after(timestamp: Column) -> Column:
    return F.col("_due") >= to_epoch_micros(F.coalesce(timestamp, at(datetime.min)))


def _min_timestamp(timestamps: Sequence[datetime | None]) -> Column:
    return (
        F.lit(None).cast("timestamp_ntz")
        if None in tuple(timestamps)
        else at(min(timestamps))
    )
