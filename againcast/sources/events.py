"""Read the event log and map records from other systems to its schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.functions.scores import finite_or_null
from againcast.schemas import EVENTS
from againcast.sources.tables import read_table

HAS_REQUIRED_FIELDS = (
    "user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
)


def read_event_log(spark: SparkSession, location: str) -> DataFrame:
    """Read the full event log, including rows with null IDs or timestamps."""
    return read_table(spark, location, EVENTS)


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Read events with a non-null user ID, product ID and event time."""
    return read_event_log(spark, location).where(HAS_REQUIRED_FIELDS)


def purchases_from_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Build one purchase event per line item, using the order date and the discounted price."""
    purchases = line_items.join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    ).selectExpr(
        "o_custkey AS user_id",
        "l_partkey AS product_id",
        "'purchase' AS event_type",
        "l_extendedprice * (1 - l_discount) AS amount",
        "o_orderdate AS event_time",
    )
    return purchases.withColumn("amount", finite_or_null("amount")).where(
        HAS_REQUIRED_FIELDS
    )
