"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.features import IS_PURCHASE, IS_VIEW, LIVE_WINDOW
from againcast.jobs import Report, job
from againcast.operators.keyed import KEY_HASH, with_key_hash
from againcast.sources.events import read_events
from againcast.sources.tables import Table

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches are much smaller and exact.
HLL_LG_CONFIG_K = 14


def _hll_sketch(columns: str, condition: str = "true") -> Column:
    return F.expr(
        f"hll_sketch_agg(IF({condition}, xxhash64({columns}), NULL), {HLL_LG_CONFIG_K})"
    )


def _estimate_distinct_count(sketches: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def build_reach_sketches(events: DataFrame) -> DataFrame:
    """Build per-user HLL sketches of viewed and purchased products."""
    viewed = _hll_sketch("product_id", IS_VIEW)
    purchased = _hll_sketch("product_id", IS_PURCHASE)
    per_user = with_key_hash(events, ["user_id"]).groupBy(KEY_HASH, "user_id")
    return per_user.agg(viewed.alias("viewed"), purchased.alias("purchased")).drop(
        KEY_HASH
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "user_id",
        F.hll_sketch_estimate("viewed").alias("distinct_products_viewed"),
        F.hll_sketch_estimate("purchased").alias("distinct_products_purchased"),
    )


@job
def add_reach_sketches(spark: SparkSession, events: str, sketches: str) -> Report:
    """Merge events into each user's stored sketches. Reprocessing the same events is idempotent."""
    table = Table(spark, sketches)
    new_events = read_events(spark, events)
    merged = build_reach_sketches(new_events)
    if table.exists():
        combined = merged.union(table.read(within=new_events.select("user_id")))
        merged = combined.groupBy("user_id").agg(
            *[F.hll_union_agg(c).alias(c) for c in ("viewed", "purchased")]
        )
    table.upsert(merged, ["user_id"])
    return Report(users=table.read().count())


def rolling_store_size(
    events: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int = LIVE_WINDOW.days,
) -> DataFrame:
    """Count events and estimate distinct users, buyers and pairs over each day's trailing window.

    Events are pre-aggregated by day, so only the daily sketches are replicated across windows.
    """
    event_date = F.col("event_time").cast("date")
    daily_sketches = (
        events.where(
            event_date.between(start_date - timedelta(days=window_days - 1), end_date)
        )
        .groupBy(event_date.alias("day"))
        .agg(
            F.count("*").alias("events"),
            _hll_sketch("user_id").alias("users"),
            _hll_sketch("user_id", IS_PURCHASE).alias("buyers"),
            _hll_sketch("user_id, product_id").alias("pairs"),
        )
    )
    report_dates = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    date_spine = events.sparkSession.range(
        0, (end_date - start_date).days + 1, 1, 1
    ).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("report_date"),
        F.lit(0).alias("events"),
    )
    return (
        daily_sketches.withColumn("report_date", report_dates)
        .where(F.col("report_date").between(start_date, end_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(
            F.sum("events").alias("events_count"),
            _estimate_distinct_count("users").alias("active_users"),
            _estimate_distinct_count("buyers").alias("purchasing_users"),
            _estimate_distinct_count("pairs").alias("active_pairs"),
        )
    )
