"""Prediction request validation. Requests with a missing ID are rejected without failing the batch."""

from pyspark.sql import DataFrame

HAS_BOTH_IDS = "(user_id IS NOT NULL AND product_id IS NOT NULL)"


def accepted_requests(requests: DataFrame) -> DataFrame:
    return requests.where(HAS_BOTH_IDS)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests that cannot be scored, listing their null ID columns in ``missing_fields``."""
    return requests.where(f"NOT {HAS_BOTH_IDS}").selectExpr(
        "*",
        "array_compact(array(IF(user_id IS NULL, 'user_id', NULL), "
        "IF(product_id IS NULL, 'product_id', NULL))) AS missing_fields",
    )
