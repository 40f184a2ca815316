"""Aggregates whose partial results can be merged.

Merging partial sums, minimums or maximums gives the same result as aggregating the raw rows. This
lets one feature definition serve grouped aggregations, range-partitioned running totals, sliding
windows and incremental streaming aggregations.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate that applies ``fold`` to the SQL expression ``value``, ignoring nulls.

    ``per`` lists grouping columns to add to the operator's key, for example to aggregate a user's
    history by product.
    """

    name: str
    fold: Literal["sum", "min", "max"]
    value: str
    per: tuple[str, ...] = ()

    def of_row(self) -> Column:
        return F.expr(f"{self.value} AS {self.name}")

    def of_group(self) -> Column:
        return F.expr(f"{self.fold}({self.value}) AS {self.name}")

    def of_partials(self) -> Column:
        return self.over_partials().of_group()

    def of_both(self, left: str, right: str) -> Column:
        """Merge two columns of partial results, either of which may be null."""
        merge_expr = {
            "sum": f"coalesce({left} + {right}, {left}, {right})",
            "min": f"least({left}, {right})",
            "max": f"greatest({left}, {right})",
        }[self.fold]
        return F.expr(f"{merge_expr} AS {self.name}")

    def renamed(self, name: str) -> "Measure":
        return replace(self, name=name)

    def only_if(self, condition: str) -> "Measure":
        return replace(self, value=f"IF({condition}, {self.value}, NULL)")

    def over_partials(self) -> "Measure":
        """Return a copy that aggregates partial results from the column named after this measure."""
        return replace(self, value=self.name)


def get_subkey_columns(measures: Iterable[Measure]) -> list[str]:
    """Return the distinct additional grouping columns used by the measures."""
    return list(dict.fromkeys(column for measure in measures for column in measure.per))
