"""Named queries on the event log in a data directory.

Queries that run a job write its output tables to scratch storage and read them back.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.primitives import AGGREGATES, TRANSFORMS
from againcast.functions.times import at
from againcast.jobs import collect_records, log
from againcast.operators.asof import Reach
from againcast.plans import (
    audits,
    entities,
    event_reports,
    ingest,
    labels,
    sketches,
    training_sets,
)
from againcast.plans.history_features import with_features
from againcast.plans.synthesis import synthesize
from againcast.schemas import (
    EVENTS,
    FEATURES,
    HABIT_FEATURES,
    LABEL,
    ORDER_LINES,
    ORDERS,
    PAIR_KEYS,
)
from againcast.sources.csv_exports import parse_export_lines, read_export_lines
from againcast.sources.dataset import LOG_END, Dataset
from againcast.sources.events import purchases_from_orders
from againcast.sources.requests import accepted_requests
from againcast.sources.scratch import scratch_path, stage
from againcast.sources.tables import read_table
from againcast.sources.topic import parse_message_fields, read_topic


def event_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV records and return each as a typed event or with its reject reason."""
    output_dir = scratch_path(spark, "import")
    exports_path = Dataset(spark, data_dir).path("event_csv_lines")
    ingest.import_history(
        spark, exports_path, f"{output_dir}/events", f"{output_dir}/rejects"
    )
    rejected = read_table(spark, f"{output_dir}/rejects").select(
        "line_id", "reject_reason"
    )
    return read_table(spark, f"{output_dir}/events").unionByName(
        rejected, allowMissingColumns=True
    )


def event_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log to CSV and read it back with the import parser."""
    events_path = Dataset(spark, data_dir).path("shop_events")
    output_dir = scratch_path(spark, "export")
    ingest.export_history(
        spark, events_path, f"{output_dir}/files", f"{output_dir}/rejects"
    )
    return parse_export_lines(read_export_lines(spark, f"{output_dir}/files")).select(
        *EVENTS
    )


def event_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log as keyed JSON messages and read them back from the topic."""
    output_dir = scratch_path(spark, "publish")
    events_path = Dataset(spark, data_dir).path("shop_events")
    ingest.publish_events(
        spark, events_path, f"{output_dir}/topic", f"{output_dir}/unsent"
    )
    messages = read_topic(spark, f"{output_dir}/topic").select(
        "message_key", "message_value"
    )
    return parse_message_fields(messages).selectExpr(
        *messages.columns,
        "product_id",
        "event_type",
        "sent_amount AS amount",
        "iso_timestamp",
    )


def history_topic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log merged with the topic events it does not already contain."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "merge")
    events_path = dataset.path("shop_events")
    topic_path = dataset.path("topic_messages")
    ingest.merge_topic(
        spark, events_path, topic_path, f"{output_dir}/events", f"{output_dir}/rejects"
    )
    return read_table(spark, f"{output_dir}/events")


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event counts by type, date range and revenue, and log the earliest events."""
    events = Dataset(spark, data_dir).event_log()
    log.info(
        "The earliest events: %s",
        collect_records(event_reports.earliest_events(events)),
    )
    return event_reports.profile_event_log(events)


def repeat_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-product pairs and users with repeat purchases."""
    return event_reports.repeat_purchases(Dataset(spark, data_dir).event_log())


def product_repeat_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Compute each product's 30-day repeat rate by monthly cohort of new buyers."""
    return event_reports.cohort_repeat_rates(Dataset(spark, data_dir).events(), as_of)


def repeat_gap_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise repeat purchases, bucketed by the time since the pair's previous purchase."""
    return event_reports.summarize_gap_classes(Dataset(spark, data_dir).events())


def cutoff_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return a deterministic uniform sample of training cutoffs for quick experiments."""
    return labels.sample_cutoffs(
        labels.user_cutoffs(Dataset(spark, data_dir).events()), size
    )


def repeat_labels_by_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Label every first purchase for 7-, 30- and 90-day horizons, flagging censored windows."""
    return labels.labels_by_horizon(
        Dataset(spark, data_dir).events(), (7, 30, 90), as_of
    )


def disjoint_label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select as many cutoffs per pair as possible without overlapping label windows."""
    return labels.disjoint_windows(Dataset(spark, data_dir).events())


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: 14 point-in-time features and a label at each pair's first purchase."""
    return read_table(spark, _stored_training_set(spark, data_dir, "first_purchase"))


def training_set_every_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows at every purchase, with features from strictly earlier events."""
    return read_table(spark, _stored_training_set(spark, data_dir, "every_purchase"))


def training_set_trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set with the 30-day serving features to avoid training-serving skew."""
    return read_table(spark, _stored_training_set(spark, data_dir, "trailing_window"))


def training_set_incremental_refresh(
    spark: SparkSession, data_dir: str, received_from: datetime = LOG_END
) -> DataFrame:
    """Incrementally refresh the training set from the topic and return each row with its change type."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "refresh")
    training_path = _stored_training_set(spark, data_dir, "first_purchase")
    training_sets.refresh_training_set(
        spark,
        events=dataset.path("shop_events"),
        topic=dataset.path("topic_messages"),
        received_from=received_from,
        training=training_path,
        changes=f"{output_dir}/changes",
        rejects=f"{output_dir}/rejects",
    )
    changes = read_table(spark, f"{output_dir}/changes").select(
        *PAIR_KEYS, "change_type"
    )
    return (
        read_table(spark, training_path)
        .select(
            *PAIR_KEYS,
            "cutoff_time",
            "events_count",
            "purchase_count",
            "product_view_count",
            LABEL,
        )
        .join(changes, list(PAIR_KEYS), "left")
        .fillna({"change_type": "unchanged"})
    )


def training_set_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from order data, which contains purchases but no views."""
    dataset = Dataset(spark, data_dir)
    events = purchases_from_orders(
        dataset.read("orders", ORDERS), dataset.read("lineitem", ORDER_LINES)
    )
    return training_sets.at_first_purchases(stage(events)).select(
        *PAIR_KEYS,
        "cutoff_time",
        "purchase_count",
        "product_purchase_count",
        "total_spend",
        "avg_transaction_amount",
        "amount_min",
        "amount_max",
        LABEL,
    )


def training_file_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored training set through CSV export and import."""
    training_path = Dataset(spark, data_dir).path("training_rows")
    output_dir = scratch_path(spark, "exchange")
    training_sets.export_training_set(spark, training_path, f"{output_dir}/files")
    training_sets.import_training_set(
        spark, f"{output_dir}/files", f"{output_dir}/training", multi_line=True
    )
    return read_table(spark, f"{output_dir}/training")


def request_time_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 training features as of each request's timestamp instead of using defaults."""
    dataset = Dataset(spark, data_dir)
    requests = accepted_requests(dataset.requests()).select(
        "request_id", *PAIR_KEYS, "requested_at"
    )
    pruned_events = Reach.of(requests, ["user_id"], "requested_at").narrow(
        dataset.events(), "event_time"
    )
    request_features = with_features(requests, "requested_at", pruned_events)
    return request_features.select("request_id", *PAIR_KEYS, *FEATURES)


def declared_features_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product diversity, purchase timing and weekend share features as of each cutoff."""
    events = Dataset(spark, data_dir).events()
    cutoffs = stage(labels.user_cutoffs(events))
    return with_features(cutoffs, "cutoff_time", events, list(HABIT_FEATURES))


def user_join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra and mislabelled rows that joining on ``user_id`` alone would produce."""
    return audits.user_join_fanout(Dataset(spark, data_dir).events())


def training_serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between the training and serving feature definitions."""
    return audits.training_serving_skew(Dataset(spark, data_dir).events())


def entity_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user and product with aggregates of its events."""
    output_dir = scratch_path(spark, "entities")
    entities.build_entity_set(
        spark, Dataset(spark, data_dir).path("shop_events"), output_dir
    )
    users, products = (
        read_table(spark, f"{output_dir}/{entity}s")
        .withColumnRenamed(key, "entity_id")
        .select(F.lit(entity).alias("entity_type"), "*")
        for entity, key in entities.ENTITY_KEYS.items()
    )
    return users.unionByName(products)


def user_aggregates_at_cutoffs(
    spark: SparkSession,
    data_dir: str,
    aggregates: Sequence[str] = AGGREGATES,
    column: str = "amount",
) -> DataFrame:
    """Compute the requested aggregates of ``column`` over each user's events as of each distinct cutoff."""
    events = Dataset(spark, data_dir).events()
    cutoffs = stage(labels.user_cutoffs(events))
    return entities.aggregates_at_cutoffs(
        cutoffs, events, "user_id", aggregates, [column]
    )


def product_aggregates_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training example with point-in-time product aggregates across all users."""
    return entities.product_history_at_first_purchases(
        Dataset(spark, data_dir).events()
    )


def user_stacked_aggregates(
    spark: SparkSession, data_dir: str, before: datetime = LOG_END
) -> DataFrame:
    """Compute depth-2 features by rolling up product-level aggregates to each user."""
    events = Dataset(spark, data_dir).events()
    return entities.stacked_user_aggregates(
        events.where(F.col("event_time") < at(before))
    )


def event_calendar_features(
    spark: SparkSession, data_dir: str, transforms: Sequence[str] = tuple(TRANSFORMS)
) -> DataFrame:
    """Extract the requested date parts from each event time: day, month and weekday by default."""
    events = Dataset(spark, data_dir).event_log().drop("amount")
    return entities.with_calendar(events, "event_time", "event", transforms)


def automatic_feature_synthesis(
    spark: SparkSession, data_dir: str, depth: int = 2
) -> DataFrame:
    """Generate user features at each cutoff by applying the primitives across events and products."""
    events = Dataset(spark, data_dir).events()
    return synthesize(labels.user_cutoffs(events), events, depth=depth)


def approx_user_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products each user viewed and purchased from stored sketches."""
    output_dir = scratch_path(spark, "reach")
    sketches.add_reach_sketches(
        spark, Dataset(spark, data_dir).path("shop_events"), output_dir
    )
    return sketches.estimate_reach(read_table(spark, output_dir))


def approx_rolling_store_size(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Estimate the daily number of users, buyers and pairs in a feature store with 30-day retention."""
    return sketches.rolling_store_size(
        Dataset(spark, data_dir).events(), first_day, last_day
    )


def _stored_training_set(spark: SparkSession, data_dir: str, recipe: str) -> str:
    output_dir = scratch_path(spark, "training")
    events_path = Dataset(spark, data_dir).path("shop_events")
    training_sets.build_training_set(spark, events_path, output_dir, recipe)
    return output_dir
