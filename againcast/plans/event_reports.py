"""Event log profiling and repeat-purchase reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.features import IS_PURCHASE, IS_VIEW
from againcast.functions.measures import Measure
from againcast.functions.times import DAY, at, days_between, to_micros, micros_between
from againcast.jobs import Report, collect_records, job
from againcast.operators.keyed import lookup_join
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_running_aggregates
from againcast.plans.labels import HORIZON, labelled_first_purchases, purchase_times
from againcast.schemas import EVENTS, LABEL, PAIR_KEYS
from againcast.sources.events import read_event_log
from againcast.sources.scratch import stage

# Inclusive upper bound of each gap class, in days; longer gaps are classified as 'later'.
GAP_CLASSES = {"same_instant": 0, "quick": 7, "medium": 30, "long": 90}


def profile_event_log(event_log: DataFrame) -> DataFrame:
    """Return a one-row summary of volume, date range and revenue for the unfiltered event log."""
    # Grouping sets aggregate by user and by product in one pass, avoiding distinct aggregations.
    per_id = event_log.groupingSets([["user_id"], ["product_id"]], *PAIR_KEYS).agg(
        F.expr("grouping(user_id) = 0 AS by_user"),
        F.expr("count(1) AS events"),
        F.expr(f"count_if({IS_VIEW}) AS views"),
        F.expr(f"count_if({IS_PURCHASE}) AS purchases"),
        F.expr("min(event_time) AS first_time"),
        F.expr("max(event_time) AS last_time"),
        F.expr(f"sum(amount) FILTER (WHERE {IS_PURCHASE}) AS revenue"),
    )

    def total_sql(name: str) -> str:
        return f"coalesce(sum(IF(by_user, {name}, NULL)), 0)"

    return per_id.selectExpr(
        f"{total_sql('events')} AS total_events",
        f"{total_sql('views')} AS view_events",
        f"{total_sql('purchases')} AS purchase_events",
        "min(first_time) AS first_event_time",
        "max(last_time) AS last_event_time",
        f"CAST({total_sql('revenue')} AS decimal(28,2)) AS total_revenue",
        "count(user_id) AS distinct_users",
        "count(product_id) AS distinct_products",
    )


def earliest_events(event_log: DataFrame, limit: int = 10) -> DataFrame:
    return (
        event_log.where("event_time IS NOT NULL")
        .orderBy("event_time", *EVENTS)
        .limit(limit)
    )


def repeat_purchases(event_log: DataFrame) -> DataFrame:
    """Return a one-row summary of the user-product pairs and users with repeat purchases."""
    purchases = event_log.where(
        f"{IS_PURCHASE} AND user_id IS NOT NULL AND product_id IS NOT NULL"
    )
    per_user = (
        purchases.groupBy(*PAIR_KEYS)
        .count()
        .groupBy("user_id")
        .agg(
            F.expr("count(1) AS pairs"),
            F.expr("count_if(count > 1) AS repeated"),
            F.expr("sum(count - 1) AS repeats"),
        )
    )
    return per_user.selectExpr(
        "coalesce(sum(pairs), 0) AS purchased_pairs",
        "coalesce(sum(repeated), 0) AS repeat_pairs",
        "coalesce(sum(repeats), 0) AS repeat_purchases",
        "100 * sum(repeated) / sum(pairs) AS repeat_pair_pct",
        "count(1) AS purchasing_users",
        "count_if(repeated > 0) AS repeat_users",
        "try_divide(100 * count_if(repeated > 0), count(1)) AS repeat_user_pct",
    )


@job
def describe_log(spark: SparkSession, events: str) -> Report:
    """Summarise the event log and its repeat purchases, with the earliest events as a preview."""
    event_log = read_event_log(spark, events)
    return Report(
        **collect_records(profile_event_log(event_log))[0],
        **collect_records(repeat_purchases(event_log))[0],
        earliest_events=collect_records(earliest_events(event_log)),
    )


def cohort_repeat_rates(events: DataFrame, observed_until: datetime) -> DataFrame:
    """Compute repeat rates by product and first-purchase month, excluding censored label windows."""
    buyers = labelled_first_purchases(
        events.where(F.col("event_time") <= at(observed_until))
    )
    days_to_repeat = days_between(F.col("cutoff_time"), F.col("next_purchase_time"))
    return (
        buyers.where(F.col("cutoff_time") <= at(observed_until - HORIZON))
        .groupBy(
            "product_id", F.expr("trunc(date(cutoff_time), 'month') AS cohort_month")
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum(LABEL).alias("repeat_buyers"),
            F.avg(LABEL).alias("repeat_rate"),
            F.avg(F.when(F.col(LABEL) == 1, days_to_repeat)).alias(
                "mean_days_to_repeat"
            ),
        )
    )


def purchase_gaps(events: DataFrame) -> DataFrame:
    """Compute the gaps between consecutive purchases of each user-product pair.

    ``micros`` is the gap duration and ``gaps`` is the number of gaps the row represents.
    """
    purchases = purchase_times(events)
    times = with_running_aggregates(
        purchases.groupBy(*PAIR_KEYS, "event_time").count(),
        Ranges.of(purchases, PAIR_KEYS, ["event_time"]),
        [Measure("previous_time", "max", "event_time")],
        inclusive=False,
    )
    # N purchases at one timestamp yield one gap from the previous timestamp and N - 1 zero-length gaps.
    return (
        times.withColumn(
            "wait", micros_between(F.col("previous_time"), F.col("event_time"))
        )
        .selectExpr("user_id", "stack(2, wait, 1L, 0L, count - 1) AS (micros, gaps)")
        .where("micros IS NOT NULL AND gaps > 0")
    )


def summarize_gap_classes(events: DataFrame) -> DataFrame:
    """Compute the gap count, distinct user count, and mean and exact median duration per gap class."""
    gaps = stage(
        purchase_gaps(events).withColumn("gap_class", _classify_gap(F.col("micros")))
    )
    days = F.col("micros") / to_micros(DAY)
    class_stats = gaps.groupBy("gap_class").agg(
        F.sum("gaps").alias("gap_count"),
        F.count_distinct("user_id").alias("user_count"),
        (F.sum(days * F.col("gaps")) / F.sum("gaps")).alias("mean_days"),
    )
    cumulative_counts = with_running_aggregates(
        gaps.groupBy("gap_class", "micros").agg(F.sum("gaps").alias("gaps")),
        Ranges.of(gaps, ["gap_class"], ["micros"]),
        behind=[Measure("at_most", "sum", "gaps")],
        ahead=[Measure("at_least", "sum", "gaps")],
    )
    # A duration is a median if at least half of the gaps are <= it and at least half are >= it.
    median_rows = cumulative_counts.where("abs(at_most - at_least) <= gaps")
    medians = median_rows.groupBy("gap_class").agg(F.avg(days).alias("median_days"))
    return lookup_join(class_stats, medians, ["gap_class"], "inner")


def _classify_gap(micros: Column) -> Column:
    cases = [
        F.when(micros <= to_micros(days * DAY), name)
        for name, days in GAP_CLASSES.items()
    ]
    return F.coalesce(*cases, F.lit("later"))
