"""The event topic: JSON messages keyed by user.

A topic is either ``kafka://<servers>/<name>``, which requires Spark's Kafka connector on the
classpath, or a Parquet directory with the ``MESSAGES`` schema that emulates a Kafka topic.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.json_objects import JsonField, evaluate_once, with_json_fields
from againcast.functions.scores import finite_or_zero
from againcast.functions.times import (
    at,
    format_iso,
    from_epoch_micros,
    parse_iso,
    utc_now,
)
from againcast.schemas import EVENTS, MESSAGES
from againcast.sources.folders import Location
from againcast.sources.layout import salted_sort, repartition_for_parsing
from againcast.sources.tables import read_table

ARRIVAL_ORDER = ("received_at", "message_id")
IS_VALID = "reject_reason IS NULL"

# ``amount`` is rounded to cents, as in the event log, and is null on overflow. ``sent_amount`` is
# the original, unrounded value.
_JSON_FIELDS = {
    "user_id": JsonField("user_id", "string"),
    "product_id": JsonField("product_id", "string"),
    "event_type": JsonField("event_type", "string"),
    "session_id": JsonField("session_id", "string"),
    "amount": JsonField("amount", EVENTS["amount"]),
    "sent_amount": JsonField("amount", "double"),
    "iso_timestamp": JsonField("timestamp", "string"),
}

_MAX_KAFKA_PARTITIONS = 65_536

# A send succeeds only after all in-sync replicas acknowledge it.
_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def encode_events(events: DataFrame) -> DataFrame:
    """Add each event's ``message_key`` (user ID) and ``message_value`` (JSON payload)."""
    payload = F.struct(
        "user_id",
        "product_id",
        "event_type",
        F.expr("coalesce(amount, 0) AS amount"),
        format_iso(F.col("event_time")).alias("timestamp"),
    )
    return events.withColumns(
        {"message_key": F.col("user_id"), "message_value": F.to_json(payload)}
    )


def parse_message_fields(messages: DataFrame) -> DataFrame:
    """Extract the declared JSON fields from ``message_value``. Missing or wrongly typed fields are null."""
    return with_json_fields(messages, "message_value", _JSON_FIELDS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into its arrival metadata and either an event or a ``reject_reason``.

    The raw payload is kept only for rejected messages and for events whose amount overflows.
    """
    reject_reason = """CASE
        WHEN NOT is_object THEN 'not_object'
        WHEN user_id IS NULL OR product_id IS NULL OR event_type IS NULL THEN 'missing_field'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END"""
    validated = (
        parse_message_fields(messages)
        .withColumn("event_time", evaluate_once(parse_iso(F.col("iso_timestamp"))))
        .withColumns(
            {
                "amount": F.expr("IF(sent_amount IS NULL, 0, amount)"),
                "sent_amount": F.expr("coalesce(sent_amount, 0)"),
                "reject_reason": F.expr(reject_reason),
            }
        )
    )
    event_exprs = [
        f"IF({IS_VALID}, {n}, NULL) AS {n}"
        for n in [*EVENTS, "sent_amount", "session_id"]
    ]
    raw_payload_expr = (
        f"IF({IS_VALID} AND amount IS NOT NULL, NULL, message_value) AS message_value"
    )
    return validated.selectExpr(
        *ARRIVAL_ORDER, *event_exprs, "reject_reason", raw_payload_expr
    )


def to_log_events(decoded: DataFrame) -> DataFrame:
    """Return valid messages in the event log schema."""
    return decoded.where(IS_VALID).select(*EVENTS)


def to_live_events(decoded: DataFrame) -> DataFrame:
    """Return valid messages as input for live features, with arrival metadata and unrounded amounts."""
    valid = decoded.where(IS_VALID).withColumn("amount", finite_or_zero("sent_amount"))
    return valid.select(*ARRIVAL_ORDER, *EVENTS)


def dead_letters(decoded: DataFrame) -> DataFrame:
    return decoded.where(f"NOT {IS_VALID}").select(
        *ARRIVAL_ORDER, "message_value", "reject_reason"
    )


def parse_kafka_address(topic: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic name, or None if the topic is a directory."""
    address = urlsplit(str(topic))
    return (
        (address.netloc, address.path.strip("/")) if address.scheme == "kafka" else None
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ``MESSAGES`` schema. IDs are unique and increase within a partition."""
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        from_epoch_micros(F.unix_micros("timestamp")).alias("received_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Batch-read all messages currently in the topic."""
    if address := parse_kafka_address(topic):
        options = {"kafka.bootstrap.servers": address[0], "subscribe": address[1]}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())
    return repartition_for_parsing(read_table(spark, topic, MESSAGES))


def send_events(events: DataFrame, topic: str, num_partitions: int) -> None:
    """Publish events to the topic, partitioned by user and ordered by event time.

    In a Parquet topic, a partition's files are ordered by name, so many tasks can write a hot partition.
    Kafka guarantees ordering only per producer, so each user's messages are sent from a single task.
    """
    if address := parse_kafka_address(topic):
        records = (
            encode_events(events)
            .selectExpr("message_key AS key", "message_value AS value", "event_time")
            .repartition("key")
            .sortWithinPartitions("event_time")
            .drop("event_time")
        )
        options = {
            "kafka.bootstrap.servers": address[0],
            "topic": address[1],
            **_PRODUCER_OPTIONS,
        }
        records.write.format("kafka").options(**options).save()
        return
    first_id = _next_message_id(events.sparkSession, topic)
    partitioned = events.withColumn(
        "partition", F.pmod(F.hash("user_id"), F.lit(num_partitions))
    )
    messages = encode_events(
        salted_sort(partitioned, "partition", "event_time")
    ).withColumns(
        {
            "message_id": first_id + F.monotonically_increasing_id(),
            "received_at": at(utc_now()),
        }
    )
    sorted_messages = messages.select("partition", *MESSAGES).sortWithinPartitions(
        "partition", "message_id"
    )
    sorted_messages.write.mode("append").partitionBy("partition").parquet(topic)


def _next_message_id(spark: SparkSession, topic: str) -> int:
    if not Location(spark, topic).exists():
        return 0
    message_ids = spark.read.schema("message_id long").parquet(topic)
    return message_ids.selectExpr("coalesce(max(message_id) + 1, 0)").first()[0]
