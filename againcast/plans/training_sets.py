"""Labelled training tables with point-in-time correct features."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.features import IS_PURCHASE
from againcast.functions.times import at
from againcast.jobs import Report, job, overwrite_table
from againcast.operators.asof import Reach
from againcast.operators.keyed import semi_join, anti_join, lookup_join
from againcast.operators.ranges import sample_rate
from againcast.operators.running import bucketed_totals
from againcast.plans.history_features import with_features, with_live_features
from againcast.plans.ingest import decode_and_quarantine
from againcast.plans.labels import (
    labelled_first_purchases,
    labelled_purchases,
    purchase_times,
)
from againcast.schemas import (
    EVENTS,
    FEATURES,
    LABEL,
    PAIR_KEYS,
    TRAINING_FILE,
    TRAINING_SET,
)
from againcast.sources.events import HAS_REQUIRED_FIELDS, read_event_log, read_events
from againcast.sources.outputs import Output
from againcast.sources.scratch import stage
from againcast.sources.tables import read_table
from againcast.sources.topic import read_topic
from againcast.sources.training_files import read_training_file, write_training_file
from againcast.validation import require_known


def at_first_purchases(events: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Build one row per purchased pair, using the user's full history up to the pair's first purchase."""
    examples = stage(labelled_first_purchases(events).drop("next_purchase_time"))
    return with_features(examples, "cutoff_time", events, sample=sample).select(
        *TRAINING_SET
    )


def at_every_purchase(events: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Build one row per purchase time from strictly earlier events, so recency and repeat counts vary."""
    examples = stage(labelled_purchases(events).drop("next_purchase_time"))
    return with_features(
        examples, "cutoff_time", events, ties=False, sample=sample
    ).select(*TRAINING_SET)


def as_served(events: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Build one row per purchased pair, with the 30-day features the live pipeline would have served."""
    examples = stage(labelled_first_purchases(events).drop("next_purchase_time"))
    return with_live_features(examples, "cutoff_time", events, sample=sample).select(
        *TRAINING_SET
    )


TRAINING_SET_BUILDERS = {
    "first_purchase": at_first_purchases,
    "every_purchase": at_every_purchase,
    "trailing_window": as_served,
}


@job
def build_training_set(
    spark: SparkSession, events: str, output: str, recipe: str = "first_purchase"
) -> Report:
    """Build a training table from the event log, overwriting any existing table.

    ``recipe`` must be first_purchase, every_purchase or trailing_window.
    """
    require_known([recipe], TRAINING_SET_BUILDERS, "recipe")
    event_log = read_event_log(spark, events)
    sample, invalid_count = _sample_and_count_invalid(event_log)
    with bucketed_totals(spark):
        examples = TRAINING_SET_BUILDERS[recipe](
            event_log.where(HAS_REQUIRED_FIELDS), sample
        )
        write_metrics = overwrite_table(examples, output, positive_share=F.avg(LABEL))
    if (applied_output := _applied_messages_output(spark, output)).exists():
        applied_output.clear()
    return Report(
        **write_metrics, feature_names=list(FEATURES), events_set_aside=invalid_count
    )


def _sample_and_count_invalid(event_log: DataFrame) -> tuple[DataFrame, int]:
    """Sample valid events and count invalid ones (staged as all-null rows) in one scan of the log."""
    is_valid = F.expr(HAS_REQUIRED_FIELDS)
    sampled = event_log.where(
        ~is_valid | (F.rand(0) < sample_rate(event_log.sparkSession))
    )
    staged = stage(
        sampled.select(
            *[F.when(is_valid, F.col(name)).alias(name) for name in event_log.columns]
        )
    )
    return staged.where(is_valid), staged.where(~is_valid).count()


@job
def export_training_set(spark: SparkSession, training: str, files: str) -> Report:
    """Write a training table as CSV files, for tools outside Spark."""
    examples = read_table(spark, training)
    write_training_file(examples, files)
    return Report(rows=examples.count())


@job
def import_training_set(
    spark: SparkSession,
    files: str,
    output: str,
    rejects: str | None = None,
    multi_line: bool = False,
) -> Report:
    """Load CSV training files into a typed training table, overwriting any existing table.

    Invalid records are counted by reject reason and written to ``rejects`` if it is provided.
    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file.
    """
    records = stage(read_training_file(spark, files, multi_line))
    examples = records.where("reject_reason IS NULL")
    rejected = records.where("reject_reason IS NOT NULL")
    if rejects:
        Output(spark, rejects).replace(rejected)
    return Report(
        **overwrite_table(
            examples.select(*TRAINING_FILE), output, positive_share=F.avg(LABEL)
        ),
        unreadable_values=examples.selectExpr(
            "coalesce(sum(unreadable_values), 0)"
        ).first()[0],
        rejected=dict(sorted(rejected.groupBy("reject_reason").count().collect())),
    )


def find_affected_pairs(existing: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return pairs with a new purchase, or whose user has a new event at or before the pair's cutoff."""
    min_event_times = new_events.groupBy("user_id").agg(
        F.min("event_time").alias("event_time")
    )
    cutoffs = lookup_join(
        existing.select(*PAIR_KEYS, "cutoff_time"),
        min_event_times,
        ["user_id"],
        "inner",
    )
    late_event_pairs = cutoffs.where("event_time <= cutoff_time").select(*PAIR_KEYS)
    return late_event_pairs.union(purchase_times(new_events).select(*PAIR_KEYS))


def training_changes(
    existing: DataFrame, old_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the first-purchase rows inserted or updated by new events, with their ``change_type``.

    A row depends on its pair's purchases and on its user's events up to the cutoff, so only the
    pairs returned by ``find_affected_pairs`` are recomputed.
    """
    events = old_events.unionByName(new_events)
    purchases = semi_join(
        events.where(IS_PURCHASE),
        stage(find_affected_pairs(existing, new_events)),
        PAIR_KEYS,
    )
    examples = stage(labelled_first_purchases(purchases).drop("next_purchase_time"))
    relevant_events = Reach.of(examples, ["user_id"], "cutoff_time").narrow(
        events, "event_time"
    )
    values = F.struct(*[name for name in TRAINING_SET if name not in PAIR_KEYS])
    previous_values = F.col("before")
    change_type = F.when(previous_values.isNull(), "inserted").when(
        previous_values != values, "updated"
    )
    return (
        with_features(examples, "cutoff_time", relevant_events)
        .join(
            existing.select(*PAIR_KEYS, values.alias("before")), list(PAIR_KEYS), "left"
        )
        .select(*TRAINING_SET, change_type.alias("change_type"))
        .where("change_type IS NOT NULL")
    )


@job
def refresh_training_set(
    spark: SparkSession,
    events: str,
    topic: str,
    received_from: datetime,
    training: str,
    changes: str,
    rejects: str,
) -> Report:
    """Incrementally refresh a first-purchase training table with messages not in the event log.

    The result matches a full rebuild from the log plus all messages applied since the last build, which
    are stored with the table. Rows inserted or updated by this refresh are written to ``changes``.
    """
    existing = read_table(spark, training, TRAINING_SET)
    applied_output = _applied_messages_output(spark, training)
    messages = read_topic(spark, topic).where(F.col("received_at") >= at(received_from))
    new_events, invalid_count = decode_and_quarantine(messages, rejects)
    applied_events = (
        applied_output.read() if applied_output.exists() else new_events.limit(0)
    )
    history = read_events(spark, events).union(
        anti_join(applied_events, new_events, ["message_id"]).select(*EVENTS)
    )
    with bucketed_totals(spark):
        write_metrics = overwrite_table(
            training_changes(existing, history, new_events.select(*EVENTS)),
            changes,
            inserted=F.expr("count_if(change_type = 'inserted')"),
            updated=F.expr("count_if(change_type = 'updated')"),
        )
    if write_metrics.pop("rows"):
        upserts = read_table(spark, changes, TRAINING_SET)
        Output(spark, training).replace(
            anti_join(existing, upserts, PAIR_KEYS).union(upserts)
        )
    applied_output.append(
        anti_join(new_events, applied_events, ["message_id"]), tag=uuid4().hex
    )
    return Report(**write_metrics, invalid_messages=invalid_count)


def _applied_messages_output(spark: SparkSession, training: str) -> Output:
    return Output(spark, f"{training}/_refreshes/messages")
