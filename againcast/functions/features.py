"""Behavioural feature definitions shared by batch and streaming jobs.

Each feature is an expression over mergeable event measures. The same 14 features can be computed
from either of two sets of measures, which are never mixed:

* ``TRAINING_MEASURES`` aggregates the amounts of all events, so the minimum is usually 0 (a view).
* ``LIVE_MEASURES`` aggregates only positive purchase amounts, and is used over ``LIVE_WINDOW``.

Amounts are summed as whole cents stored in doubles. These sums are exact, and therefore independent
of row order, up to 9e13 currency units; beyond that they lose precision instead of overflowing.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.functions.times import DAY, days_between, whole_intervals_between
from againcast.schemas import FEATURES

LIVE_WINDOW = timedelta(days=30)

IS_PURCHASE = "event_type = 'purchase'"
IS_VIEW = "event_type = 'view'"


def count_measure(name: str, condition: str, per: tuple[str, ...] = ()) -> Measure:
    return Measure(name, "sum", f"IF({condition}, 1L, 0L)", per)


def sum_cents_measure(name: str, amount: str) -> Measure:
    return Measure(name, "sum", f"CAST({amount} * 100 AS double)")


def _build_event_measures(amount: str, spend: str) -> tuple[Measure, ...]:
    return (
        Measure("n_events", "sum", "1L"),
        count_measure("n_purchases", IS_PURCHASE),
        count_measure("n_views", IS_VIEW),
        count_measure("n_amounts", f"{amount} IS NOT NULL"),
        sum_cents_measure("amount_cents", amount),
        Measure("least_amount", "min", f"CAST({amount} AS double)"),
        Measure("greatest_amount", "max", f"CAST({amount} AS double)"),
        count_measure("n_spends", f"{spend} IS NOT NULL"),
        sum_cents_measure("spend_cents", spend),
        Measure("last_purchase_time", "max", f"IF({IS_PURCHASE}, event_time, NULL)"),
        count_measure("n_product_views", IS_VIEW, per=("product_id",)),
        count_measure("n_product_purchases", IS_PURCHASE, per=("product_id",)),
    )


_POSITIVE_PURCHASE_AMOUNT = f"IF({IS_PURCHASE} AND amount > 0, amount, NULL)"

TRAINING_MEASURES = _build_event_measures(
    amount="amount", spend=f"IF({IS_PURCHASE}, amount, NULL)"
)
LIVE_MEASURES = _build_event_measures(
    amount=_POSITIVE_PURCHASE_AMOUNT, spend=_POSITIVE_PURCHASE_AMOUNT
)

# Used with TRAINING_MEASURES to compute the average purchase interval and weekend purchase ratio.
PURCHASE_TIMING_MEASURES = (
    Measure("first_purchase_time", "min", f"IF({IS_PURCHASE}, event_time, NULL)"),
    count_measure("n_weekend_purchases", f"{IS_PURCHASE} AND weekday(event_time) >= 5"),
)

# These sums equal distinct counts when the input has one row per user, product and event type.
PRODUCT_DIVERSITY_MEASURES = (
    count_measure("n_products_viewed", IS_VIEW),
    count_measure("n_products_purchased", IS_PURCHASE),
)

# Measures are null when no events match, so every expression falls back to the feature's default.
_FEATURE_EXPRESSIONS = {
    "events_count": "coalesce(n_events, 0)",
    "amount_max": "coalesce(greatest_amount, 0)",
    "amount_mean": "coalesce(try_divide(amount_cents, 100 * n_amounts), 0)",
    "amount_min": "coalesce(least_amount, 0)",
    "amount_sum": "coalesce(amount_cents / 100, 0)",
    "total_spend": "coalesce(spend_cents / 100, 0)",
    "avg_transaction_amount": "coalesce(try_divide(spend_cents, 100 * n_spends), 0)",
    "repeat_purchase_count": "greatest(n_product_purchases - 1, 0)",
    "purchase_count": "coalesce(n_purchases, 0)",
    "view_count": "coalesce(n_views, 0)",
    "product_view_count": "coalesce(n_product_views, 0)",
    "product_purchase_count": "coalesce(n_product_purchases, 0)",
    "view_to_purchase_ratio": "coalesce(n_views, 0) / greatest(n_purchases, 1)",
    "distinct_products_viewed": "coalesce(n_products_viewed, 0)",
    "distinct_products_purchased": "coalesce(n_products_purchased, 0)",
    "weekend_purchase_ratio": "coalesce(n_weekend_purchases, 0) / greatest(n_purchases, 1)",
}


def build_feature_columns(
    as_of: Column, feature_names: Iterable[str] = FEATURES
) -> list[Column]:
    """Build the requested features at ``as_of`` from existing measure columns."""
    return [_build_feature_column(name, as_of) for name in feature_names]


def _build_feature_column(name: str, as_of: Column) -> Column:
    if name == "days_since_last_purchase":
        days = whole_intervals_between(F.col("last_purchase_time"), as_of, DAY)
        return F.coalesce(days, F.lit(-1)).alias(name)
    if name == "avg_days_between_purchases":
        days = days_between(F.col("first_purchase_time"), F.col("last_purchase_time"))
        return F.coalesce(
            F.try_divide(days, F.col("n_purchases") - 1), F.lit(0.0)
        ).alias(name)
    if name not in _FEATURE_EXPRESSIONS:
        raise ValueError(f"Unknown feature {name!r}")
    return F.expr(f"{_FEATURE_EXPRESSIONS[name]} AS {name}")
