"""What all jobs share. A job reads and writes tables at given locations and returns a report."""

import logging
from collections.abc import Callable
from functools import wraps
from typing import Any, Concatenate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from againcast.sources.outputs import Output
from againcast.sources.scratch import scratch_scope

Report = dict[str, Any]

type Job[**Options] = Callable[Concatenate[SparkSession, Options], Report]

log = logging.getLogger("againcast")


def job[**Options](function: Job[Options]) -> Job[Options]:
    """Run the function with a scratch folder of its own, removed at its end, and log its report."""

    @wraps(function)
    def run(
        spark: SparkSession, *args: Options.args, **kwargs: Options.kwargs
    ) -> Report:
        with scratch_scope(spark):
            report = function(spark, *args, **kwargs)
        log.info("%s: %s", function.__name__, report)
        return report

    return run


def overwrite_table(rows: DataFrame, location: str, **aggregates: Column) -> Report:
    """Replace the table; return its number of ``rows`` and the aggregates, read from what was written.

    An ``Observation`` would save the read, but in Spark 4.1 it stops every fitted ``pyspark.ml``
    model of the session from being sent to executors.
    """
    table = Output(rows.sparkSession, location)
    table.replace(rows)
    named = [column.alias(name) for name, column in aggregates.items()]
    return collect_records(table.read().agg(F.expr("count(1) AS rows"), *named))[0]


def collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """A summary whose size does not grow with the data, as plain dictionaries."""
    return [row.asDict() for row in summary.collect()]
