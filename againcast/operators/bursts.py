"""Sessionization of each key's activity by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.functions.times import tumbling_window_index

_TIME_BOUNDS = (
    Measure("first_time", "min", "first_time"),
    Measure("last_time", "max", "last_time"),
)


def sessionize(
    intervals_df: DataFrame,
    keys: Sequence[str],
    session_gap: timedelta,
    measures: Sequence[Measure],
) -> DataFrame:
    """Merge each key's intervals (``first_time``, ``last_time``) that are less than ``session_gap`` apart.

    Intervals that start in the same time bucket of length ``session_gap`` always merge, so they are
    pre-aggregated map-side. The window then processes one row per bucket, even for a hot key.
    """
    measures = [*_TIME_BOUNDS, *measures]
    time_bucket = tumbling_window_index(F.col("first_time"), session_gap).alias("_slot")
    buckets_df = intervals_df.groupBy(*keys, time_bucket).agg(
        *[measure.of_group() for measure in measures]
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_time") >= previous_end + F.lit(session_gap)
    return (
        buckets_df.withColumn("_is_break", is_new_session)
        .withColumn("_burst", F.count_if("_is_break").over(window))
        .groupBy(*keys, "_burst")
        .agg(*[measure.of_partials() for measure in measures])
        .drop("_burst")
    )
