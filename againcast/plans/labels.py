"""Training cutoffs and repeat-purchase labels.

A label is 1 if the user-product pair has another purchase in ``(cutoff, cutoff + horizon]``. A second
purchase at exactly the cutoff time is part of the same basket, not a repeat.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from againcast.functions.features import IS_PURCHASE
from againcast.functions.measures import Measure
from againcast.functions.times import DAY, at
from againcast.operators.asof import History, aggregate_as_of
from againcast.operators.keyed import KEY_HASH, lookup_join, with_key_hash
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_running_aggregates
from againcast.schemas import LABEL, PAIR_KEYS
from againcast.sources.scratch import stage

HORIZON = timedelta(days=30)
SEED = 42


def repurchase_label(horizon: timedelta | Column = HORIZON) -> Column:
    """Build the label column from ``cutoff_time`` and ``next_purchase_time``."""
    has_repeat = F.col("next_purchase_time") <= F.col("cutoff_time") + F.lit(horizon)
    return F.when(has_repeat, 1).otherwise(0).alias(LABEL)


def purchase_times(events: DataFrame) -> DataFrame:
    return events.where(IS_PURCHASE).select(*PAIR_KEYS, "event_time")


def first_purchases(events: DataFrame) -> DataFrame:
    """Return each purchased pair with its earliest purchase time as ``cutoff_time``."""
    return (
        purchase_times(events)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("event_time").alias("cutoff_time"))
    )


def labelled_first_purchases(
    events: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return the rows of ``first_purchases`` with ``next_purchase_time`` and the label."""
    purchases = with_key_hash(purchase_times(events).distinct(), PAIR_KEYS)
    row_number = F.row_number().over(
        Window.partitionBy(KEY_HASH, *PAIR_KEYS).orderBy("event_time")
    )
    # Spark applies this limit before the shuffle, so a hot key shuffles at most two rows per task.
    first_two = purchases.withColumn("position", row_number).where("position <= 2")
    spine = first_two.groupBy(KEY_HASH, *PAIR_KEYS).agg(
        F.expr("min(event_time) AS cutoff_time"),
        F.expr("min(IF(position = 2, event_time, NULL)) AS next_purchase_time"),
    )
    return spine.drop(KEY_HASH).select("*", repurchase_label(horizon))


def labelled_purchases(events: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Return a labelled cutoff for every distinct purchase time of each pair."""
    purchases = purchase_times(events)
    with_next_purchase = with_running_aggregates(
        purchases.distinct(),
        Ranges.of(purchases, PAIR_KEYS, ["event_time"]),
        ahead=[Measure("next_purchase_time", "min", "event_time")],
        inclusive=False,
    )
    return with_next_purchase.withColumnRenamed("event_time", "cutoff_time").select(
        "*", repurchase_label(horizon)
    )


def user_cutoffs(events: DataFrame) -> DataFrame:
    """Return the distinct timestamps at which each user first purchases a product."""
    return first_purchases(events).select("user_id", "cutoff_time").distinct()


def sample_cutoffs(cutoffs: DataFrame, size: int = 1000, seed: int = SEED) -> DataFrame:
    """Take a deterministic uniform sample by selecting the cutoffs with the lowest seeded hashes."""
    row_hash = F.xxhash64(F.lit(seed), *cutoffs.columns)
    return cutoffs.orderBy(row_hash, *cutoffs.columns).limit(size)


def labels_by_horizon(
    events: DataFrame, horizon_days: Sequence[int], observed_until: datetime
) -> DataFrame:
    """Label each first purchase for each horizon, flagging windows that are still open as censored."""
    observed = events.where(F.col("event_time") <= at(observed_until))
    horizon = F.col("horizon_days") * F.lit(DAY)
    return (
        labelled_first_purchases(observed)
        .withColumn("horizon_days", F.explode(F.lit(list(horizon_days))))
        .select(
            *PAIR_KEYS,
            "horizon_days",
            "cutoff_time",
            "next_purchase_time",
            repurchase_label(horizon),
            (F.col("cutoff_time") + horizon > at(observed_until)).alias("is_censored"),
        )
    )


def disjoint_windows(events: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Build non-overlapping label windows, each starting at the first purchase after the previous one ends.

    Every purchase time is linked to the start of the window that would follow it. The chain from a
    pair's first purchase is then traversed by pointer jumping, so the number of iterations is
    logarithmic in the length of the longest chain.
    """
    purchase_counts = stage(
        purchase_times(events).groupBy(*PAIR_KEYS, "event_time").count()
    )
    event_time = F.col("event_time")
    windows = purchase_counts.withColumn("closes_at", event_time + F.lit(horizon))
    windows = windows.withColumnRenamed("event_time", "cutoff_time")
    running_count = Measure("bought", "sum", "count")
    next_start = Measure("next_start", "min", "event_time")
    history = History(
        purchase_counts, event_time, behind=[running_count], ahead=[next_start]
    )
    candidates = stage(aggregate_as_of(windows, PAIR_KEYS, "closes_at", history))

    join_keys = [*PAIR_KEYS, "cutoff_time"]
    selected = purchase_counts.groupBy(*PAIR_KEYS).agg(
        F.min(event_time).alias("cutoff_time"), F.lit(1).alias("window_no")
    )
    jumps = candidates.where("next_start IS NOT NULL").select(*join_keys, "next_start")
    stride = 1
    while not jumps.isEmpty():
        successors = selected.join(jumps, join_keys).select(
            *PAIR_KEYS, "next_start", F.col("window_no") + stride
        )
        selected = stage(selected.union(successors))
        midpoints = jumps.selectExpr(
            *PAIR_KEYS, "cutoff_time AS origin", "next_start AS cutoff_time"
        )
        doubled = lookup_join(midpoints, jumps, join_keys, "inner")
        jumps = stage(
            doubled.selectExpr(*PAIR_KEYS, "origin AS cutoff_time", "next_start")
        )
        stride = 2 * stride

    window_purchases = F.col("bought") - F.lag("bought", 1, 0).over(
        Window.partitionBy(*PAIR_KEYS).orderBy("window_no")
    )
    has_repeat = (window_purchases > F.col("count")).cast("int")
    return selected.join(candidates, join_keys).select(
        *PAIR_KEYS,
        "window_no",
        "cutoff_time",
        window_purchases.alias("purchases_in_window"),
        has_repeat.alias(LABEL),
    )
