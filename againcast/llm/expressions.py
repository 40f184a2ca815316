"""Column expression helpers that operate on the words or regex matches of a single text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse the result throughout ``body``.

    Spark does not eliminate common subexpressions inside lambdas passed to ``transform`` or ``filter``,
    so they would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums by stride doubling, as repeated appends are quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are in code points, and ``end`` is exclusive.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
