"""Aggregation and calendar transform primitives, selected by name."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from againcast.functions.measures import Measure
from againcast.validation import require_known

AGGREGATES = ("count", "max", "mean", "min", "sum")

# Maps transform names to Spark functions; weekday starts at 0 for Monday.
TRANSFORMS = {"day": "dayofmonth", "month": "month", "weekday": "weekday"}


def transform(name: str, timestamp_col: str) -> Column:
    require_known([name], TRANSFORMS, "transform")
    return F.expr(f"{TRANSFORMS[name]}({timestamp_col})")


@dataclass(frozen=True)
class Aggregation:
    """The measures required by a set of aggregates, and the SQL expressions for their final values."""

    measures: tuple[Measure, ...]
    formulas: dict[str, str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        aggregates: Sequence[str],
        columns: Sequence[str],
        prefix: str = "",
    ) -> "Aggregation":
        """Define ``events_count`` for 'count' and ``<column>_<aggregate>`` for the rest, defaulting to 0."""
        require_known(aggregates, AGGREGATES, "aggregate")
        numeric_columns = [
            f.name for f in df.schema if isinstance(f.dataType, NumericType)
        ]
        require_known(columns, numeric_columns, "numeric column")
        measures, formulas = [], {}
        if "count" in aggregates:
            measures.append(Measure("_n_rows", "sum", "1L"))
            formulas[f"{prefix}events_count"] = "coalesce(_n_rows, 0)"
        for column in columns:
            # Sum decimals as unscaled integers, which doubles represent exactly.
            scale_factor = 10 ** getattr(df.schema[column].dataType, "scale", 0)
            total = Measure(
                f"_sum_{column}", "sum", f"double({column} * {scale_factor})"
            )
            count = Measure(f"_n_{column}", "sum", f"IF({column} IS NULL, 0L, 1L)")
            minimum = Measure(f"_min_{column}", "min", f"double({column})")
            maximum = Measure(f"_max_{column}", "max", f"double({column})")
            definitions = {
                "max": ([maximum], maximum.name),
                "mean": (
                    [total, count],
                    f"try_divide({total.name}, {scale_factor} * {count.name})",
                ),
                "min": ([minimum], minimum.name),
                "sum": ([total], f"{total.name} / {scale_factor}"),
            }
            for name in (name for name in aggregates if name in definitions):
                required_measures, formula = definitions[name]
                measures.extend(required_measures)
                formulas[f"{prefix}{column}_{name}"] = f"coalesce({formula}, 0)"
        return cls(tuple(dict.fromkeys(measures)), formulas)

    def columns(self) -> list[Column]:
        return [
            F.expr(f"{formula} AS {name}") for name, formula in self.formulas.items()
        ]
