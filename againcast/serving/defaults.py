"""Default feature values for users or pairs with no stored features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.model.inputs import impute_features

# Values for a typical customer, used when the user view has no unexpired row.
VIEW_DEFAULTS = {
    "events_count": 5.0,
    "amount_max": 250.0,
    "amount_mean": 150.0,
    "amount_min": 50.0,
    "amount_sum": 750.0,
    "total_spend": 750.0,
    "avg_transaction_amount": 150.0,
    "days_since_last_purchase": 7.0,
    "repeat_purchase_count": 1.0,
    "purchase_count": 3.0,
    "view_count": 8.0,
    "product_view_count": 2.0,
    "product_purchase_count": 1.0,
    "view_to_purchase_ratio": 2.67,
}

# Used on a cache miss: the same values, but with a more recent last purchase.
CACHE_DEFAULTS = {**VIEW_DEFAULTS, "days_since_last_purchase": 5.0}


def apply_feature_defaults(
    df: DataFrame, has_features: Column, source: str, defaults: Mapping[str, float]
) -> DataFrame:
    """Apply defaults to rows without stored features and record each row's ``feature_source``.

    Defaults apply only to entire rows; individual missing values in stored features are imputed with 0.
    """
    with_source = df.withColumn(
        "feature_source", F.when(has_features, source).otherwise("default")
    )
    feature_exprs = {
        name: F.expr(f"IF(feature_source = 'default', {value}D, {name})")
        for name, value in defaults.items()
    }
    return impute_features(with_source, list(defaults)).withColumns(feature_exprs)
