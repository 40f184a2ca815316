"""Moves events between CSV exports, the event log and the event topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.jobs import Report, job, overwrite_table
from againcast.operators.keyed import anti_join
from againcast.schemas import CSV_LINES, EVENTS
from againcast.sources.csv_exports import (
    IS_EXPORTABLE,
    parse_export_lines,
    read_export_lines,
    write_export,
)
from againcast.sources.events import HAS_REQUIRED_FIELDS, read_event_log, read_events
from againcast.sources.layout import salted_sort
from againcast.sources.scratch import stage
from againcast.sources.topic import (
    IS_VALID,
    dead_letters,
    decode_messages,
    read_topic,
    send_events,
)

_EVENT_DEDUP_KEYS = ("user_id", "product_id", "event_type", "event_time")


@job
def import_history(
    spark: SparkSession, exports: str, output: str, rejects: str
) -> Report:
    """Load CSV exports into an event table in time order, and quarantine invalid lines."""
    parsed = parse_export_lines(read_export_lines(spark, exports))
    parsed = stage(
        parsed.withColumn("line_text", F.expr(f"IF({IS_VALID}, NULL, line_text)"))
    )
    accepted = (
        parsed.where(IS_VALID)
        .select("line_id", *EVENTS)
        .orderBy("event_time", "line_id")
    )
    rejected = parsed.where(f"NOT {IS_VALID}").select(*CSV_LINES, "reject_reason")
    return Report(
        accepted=overwrite_table(accepted, output)["rows"],
        rejected=overwrite_table(rejected, rejects)["rows"],
    )


@job
def export_history(
    spark: SparkSession, events: str, exports: str, rejects: str
) -> Report:
    """Export the event log to CSV in time order, and quarantine rows the format cannot represent."""
    event_log = read_event_log(spark, events)
    write_export(salted_sort(event_log.where(IS_EXPORTABLE), "event_time"), exports)
    rejected_count = overwrite_table(event_log.where(f"NOT {IS_EXPORTABLE}"), rejects)[
        "rows"
    ]
    return Report(exported=event_log.count() - rejected_count, rejected=rejected_count)


@job
def publish_events(
    spark: SparkSession, events: str, topic: str, unsent: str, partitions: int = 8
) -> Report:
    """Publish logged events to the topic, keyed by user; incomplete rows go to ``unsent``."""
    event_log = read_event_log(spark, events)
    is_complete = F.expr(f"{HAS_REQUIRED_FIELDS} AND event_type IS NOT NULL")
    unsent_count = overwrite_table(event_log.where(~is_complete), unsent)["rows"]
    send_events(event_log.where(is_complete), topic, partitions)
    return Report(sent=event_log.count() - unsent_count, not_sent=unsent_count)


def decode_and_quarantine(messages: DataFrame, rejects: str) -> tuple[DataFrame, int]:
    """Decode messages once and quarantine the invalid ones.

    Return the valid events with their ``message_id``, and the number of rejected messages.
    """
    decoded = stage(decode_messages(messages))
    events = decoded.where(IS_VALID).select("message_id", *EVENTS)
    return events, overwrite_table(dead_letters(decoded), rejects)["rows"]


def merge_event_log(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append incoming events not already in the history, tagging every row with its ``origin``."""
    min_event_time = incoming.agg(F.min("event_time")).scalar()
    new_events = stage(
        anti_join(
            incoming,
            history.where(F.col("event_time") >= min_event_time),
            _EVENT_DEDUP_KEYS,
        )
    )
    return history.withColumn("origin", F.lit("history")).unionByName(
        new_events.withColumn("origin", F.lit("topic"))
    )


@job
def merge_topic(
    spark: SparkSession, events: str, topic: str, output: str, rejects: str
) -> Report:
    """Deduplicate topic events against the event log and write the merged log."""
    history = read_events(spark, events)
    incoming, invalid_count = decode_and_quarantine(read_topic(spark, topic), rejects)
    merged = salted_sort(
        merge_event_log(history, incoming.select(*EVENTS)), "event_time"
    )
    write_metrics = overwrite_table(
        merged,
        output,
        added=F.expr("count_if(origin = 'topic')"),
        oversized_amounts=F.expr("count_if(origin = 'topic' AND amount IS NULL)"),
    )
    return Report(**write_metrics, invalid_messages=invalid_count)
