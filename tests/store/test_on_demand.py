from dataclasses import replace
from operator import methodcaller

import pytest
from pyspark.errors import PythonException

from againcast.schemas import REQUESTS
from againcast.store.on_demand import PROJECTED_SPEND, REQUEST_CONTEXT
from againcast.store.views import USER_PUSHED
from tests.building import START, make_dataframe
from tests.comparing import assert_rows_equal


@pytest.fixture
def inputs(spark):
    requests = [
        (1, None, START, "ann", "tea", 30.5, "purchase"),
        (2, None, START, "bob", "tea", 30.5, None),
    ]
    pushed_features = [
        {"user_id": "ann", "event_timestamp": START, "avg_transaction_amount": 10.0},
        {"user_id": "bob", "event_timestamp": START, "avg_transaction_amount": 0.0},
    ]
    return make_dataframe(spark, REQUESTS, requests), make_dataframe(
        spark, USER_PUSHED.schema, pushed_features
    )


def test_divisor_defaults_to_one_when_average_is_zero(inputs):
    derived_features = REQUEST_CONTEXT.apply(*inputs).select(
        "request_id", *REQUEST_CONTEXT.schema
    )
    assert_rows_equal(derived_features, [(1, 3.05, 1), (2, 30.5, 0)])


def test_column_schema_mismatch_raises_before_execution(inputs):
    mismatched_view = replace(
        REQUEST_CONTEXT,
        schema={**REQUEST_CONTEXT.schema, "is_purchase_event": "string"},
    )
    with pytest.raises(TypeError, match="must return"):
        mismatched_view.apply(*inputs)


@pytest.mark.parametrize(
    "change",
    [
        {"schema": {"projected_spend": "double"}},
        {"schema": {"projected_spend": "bigint", "projected_purchase_count": "bigint"}},
        {"function": methodcaller("head", 0)},
    ],
)
def test_pandas_result_schema_or_row_count_mismatch_raises(inputs, change):
    with pytest.raises(PythonException, match="must return"):
        replace(PROJECTED_SPEND, **change).apply(*inputs).collect()
