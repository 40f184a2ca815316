"""Offer targeting, demand estimates and retention risks based on the latest user-product scores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.functions.features import IS_PURCHASE
from againcast.functions.scores import NON_HIGH_CONFIDENCE_RANGE, is_probability
from againcast.functions.times import at
from againcast.operators.keyed import latest_per_key, top_per_key
from againcast.schemas import PAIR_KEYS

UNLIKELY_BELOW, LIKELY_ABOVE = NON_HIGH_CONFIDENCE_RANGE


def latest_scores(predictions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the latest valid prediction per user-product pair in [start, end), across model versions."""
    recent = predictions.where(
        is_probability(F.col("probability"))
        & _in_time_range("prediction_timestamp", start, end)
    )
    return latest_per_key(recent, PAIR_KEYS, ["prediction_timestamp", "prediction_id"])


def offer_targets(scores: DataFrame, max_offers: int = 3) -> DataFrame:
    """Return each user's top products among those with a repurchase probability above ``LIKELY_ABOVE``."""
    candidates = scores.where(F.col("probability") > LIKELY_ABOVE)
    order_by = [F.desc("probability"), F.asc("product_id")]
    top_offers = top_per_key(
        candidates, ["user_id"], order_by, max_offers, "offer_rank"
    )
    return top_offers.select(
        "user_id", "offer_rank", "product_id", "probability", "prediction_id"
    )


def repeat_demand(
    scores: DataFrame, events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Estimate repeat buyers and revenue per product, using the mean price in [start, end)."""
    demand = scores.groupBy("product_id").agg(
        F.count("*").alias("scored_users"),
        F.sum("probability").alias("expected_buyers"),
    )
    purchases = events.where(f"{IS_PURCHASE} AND amount > 0").where(
        _in_time_range("event_time", start, end)
    )
    prices = purchases.groupBy("product_id").agg(
        F.expr("double(sum(amount)) / count(1) AS mean_price")
    )
    return demand.join(prices, "product_id", "left").selectExpr(
        "*", "expected_buyers * mean_price AS expected_revenue"
    )


def retention_risks(scores: DataFrame, events: DataFrame, end: datetime) -> DataFrame:
    """Return users unlikely to repurchase any scored product, with their purchase totals before ``end``."""
    at_risk = (
        scores.groupBy("user_id")
        .agg(
            F.count("*").alias("scored_products"),
            F.max("probability").alias("best_probability"),
        )
        .where(F.col("best_probability") < UNLIKELY_BELOW)
    )
    spending = (
        events.where(F.expr(IS_PURCHASE) & (F.col("event_time") < at(end)))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("amount").alias("spend"),
            F.max("event_time").alias("last_purchase_time"),
        )
    )
    return at_risk.join(spending, "user_id", "left").selectExpr(
        *at_risk.columns,
        "coalesce(purchases, 0) AS purchase_count",
        "coalesce(double(spend), 0) AS total_spend",
        "last_purchase_time",
    )


def _in_time_range(time_col: str, start: datetime, end: datetime) -> Column:
    return (F.col(time_col) >= at(start)) & (F.col(time_col) < at(end))
