"""Column expressions for model inputs and predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Confidence is high outside the first range and low inside the second. Both ranges are inclusive.
NON_HIGH_CONFIDENCE_RANGE = (0.3, 0.7)
LOW_CONFIDENCE_RANGE = (0.4, 0.6)


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"IF(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), NULL)"
    )


def finite_or_zero(col_name: str) -> Column:
    return F.coalesce(finite_or_null(col_name), F.lit(0.0))


def is_probability(value: Column) -> Column:
    return value.between(0.0, 1.0)


def predict_label(probability: Column) -> Column:
    """Return 1 above the decision threshold, 0 at or below it, and null for a null probability."""
    return (probability > DECISION_THRESHOLD).cast("int")


def confidence(probability: Column, bands: int = 3) -> Column:
    """Return 'high', 'medium' or (with three bands) 'low', or null for an invalid probability."""
    if bands not in (2, 3):
        raise ValueError(f"A confidence scale has 2 or 3 bands, not {bands}")
    band = F.when(~probability.between(*NON_HIGH_CONFIDENCE_RANGE), "high")
    if bands == 3:
        band = band.when(probability.between(*LOW_CONFIDENCE_RANGE), "low")
    return F.when(is_probability(probability), band.otherwise("medium"))
