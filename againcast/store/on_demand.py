"""Features derived at request time from the request's own context and stored features."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from againcast.schemas import Schema, to_ddl
from againcast.store.point_in_time import ViewLookup, join_views_as_of
from againcast.store.views import USER_PUSHED, FeatureView
from againcast.validation import require_columns


@dataclass(frozen=True)
class OnDemandView:
    """A user-written function with the inputs it may see and the schema it must return.

    The function takes a DataFrame of the inputs and returns one named column per output field.
    With ``in_pandas`` it takes and returns a pandas frame instead, a batch of rows at a time.
    """

    function: Callable
    request_columns: Sequence[str]
    view: FeatureView
    stored_features: Sequence[str]
    schema: Schema
    in_pandas: bool = False

    def apply(
        self, requests: DataFrame, log: DataFrame, time: str = "requested_at"
    ) -> DataFrame:
        """The requests with the stored features valid at their time and the function's outputs."""
        require_columns(
            requests, [self.view.key, time, *self.request_columns], "The request table"
        )
        joined = join_views_as_of(
            requests, time, ViewLookup(self.view, log, self.stored_features)
        )
        rows = joined.select(*requests.columns, *self.stored_features)
        inputs = [*self.request_columns, *self.stored_features]
        return (
            self._in_tasks(rows, inputs)
            if self.in_pandas
            else self._as_columns(rows, inputs)
        )

    def _as_columns(self, rows: DataFrame, inputs: list[str]) -> DataFrame:
        visible = rows.select(*inputs)
        outputs = self.function(visible)
        returned = dict(visible.select(*outputs).dtypes)
        if returned != dict(self.schema):
            raise TypeError(
                _schema_mismatch_message(self.function, returned, self.schema)
            )
        return rows.select("*", *outputs)

    def _in_tasks(self, rows: DataFrame, inputs: list[str]) -> DataFrame:
        function, schema = self.function, self.schema
        declared = StructType.fromDDL(to_ddl(schema))
        fields = to_arrow_schema(declared)

        def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                result = function(batch.select(inputs).to_pandas())
                returned = {name: str(kind) for name, kind in result.dtypes.items()}
                if set(returned) != set(schema) or len(result) != batch.num_rows:
                    raise TypeError(
                        _schema_mismatch_message(function, returned, schema)
                    )
                for field in fields:
                    try:
                        values = pa.array(
                            result[field.name], field.type, from_pandas=True
                        )
                    except pa.ArrowException as error:
                        raise TypeError(
                            _schema_mismatch_message(function, returned, schema)
                        ) from error
                    batch = batch.append_column(field, values)
                yield batch

        return rows.mapInArrow(extend, StructType([*rows.schema, *declared]))


def _schema_mismatch_message(
    function: Callable, returned: Schema, declared: Schema
) -> str:
    return f"{function.__name__} must return {dict(declared)} for every row, but gave {returned}"


def _compare_with_average(inputs: DataFrame) -> list[Column]:
    average = inputs["avg_transaction_amount"]
    ratio = inputs["current_amount"] / F.when(average == 0, 1.0).otherwise(average)
    is_purchase = inputs["event_type"].eqNullSafe("purchase").cast("int")
    return [ratio.alias("amount_vs_avg_ratio"), is_purchase.alias("is_purchase_event")]


REQUEST_CONTEXT = OnDemandView(
    _compare_with_average,
    request_columns=("current_amount", "event_type"),
    view=USER_PUSHED,
    stored_features=("avg_transaction_amount",),
    schema={"amount_vs_avg_ratio": "double", "is_purchase_event": "int"},
)


def _include_current_purchase(inputs: pd.DataFrame) -> pd.DataFrame:
    is_paid = (inputs["event_type"] == "purchase") & (inputs["current_amount"] > 0)
    spend = inputs["total_spend"].fillna(0) + inputs["current_amount"].where(is_paid, 0)
    purchases = inputs["purchase_count"].fillna(0) + is_paid
    return pd.DataFrame(
        {"projected_spend": spend, "projected_purchase_count": purchases}
    )


# Spend and purchase count as they will stand once the request's own purchase is stored.
PROJECTED_SPEND = OnDemandView(
    _include_current_purchase,
    request_columns=("current_amount", "event_type"),
    view=USER_PUSHED,
    stored_features=("total_spend", "purchase_count"),
    schema={"projected_spend": "double", "projected_purchase_count": "bigint"},
    in_pandas=True,
)
