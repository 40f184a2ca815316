from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.operators import running as operator
from againcast.operators.ranges import HOT_ROWS_SETTING, Ranges
from againcast.operators.running import (
    bucketed_totals,
    with_running_aggregates,
    running_aggregates_at,
)
from tests.building import HOUR, START, make_dataframe
from tests.comparing import assert_rows_equal, get_query_plan

SCHEMA = {
    "key": "string",
    "item": "string",
    "place": "int",
    "value": "double",
    "time": "timestamp_ntz",
}
MEASURES = [
    Measure("total", "sum", "value"),
    Measure("least", "min", "value", per=("item",)),
    Measure("greatest", "max", "value"),
    Measure("latest", "max", "time"),
    Measure("item_rows", "sum", "1L", per=("item",)),
]


@pytest.mark.parametrize("wanted", ["place % 3 = 0", "place = 7"])
def test_bucketed_aggregates_match_window_aggregates(spark, monkeypatch, wanted):
    monkeypatch.setattr(operator, "ROWS_PER_BUCKET", 100)
    session, rng = spark.newSession(), Random(3)
    session.conf.set(HOT_ROWS_SETTING, "40")

    def make_row(position):
        key = rng.choice(["hot"] * 8 + [None, "a", "huge", "odd"])
        values = {"huge": [1e300], "odd": [None, nan, inf, -inf, 1.0]}.get(
            key, [None, 0.25, -3.0, 8.0]
        )
        time = rng.choice([None, START + rng.randrange(99) * HOUR])
        return key, rng.choice(["x", "y", None]), position, rng.choice(values), time

    df = make_dataframe(session, SCHEMA, map(make_row, range(400)))
    ranges = Ranges.of(df, ["key"], ["place"])
    following_measures = [m.renamed(f"next_{m.name}") for m in MEASURES]
    expected = (
        with_running_aggregates(df, ranges, MEASURES, following_measures)
        .where(wanted)
        .collect()
    )
    original_conf = session.conf.getAll
    with bucketed_totals(session):
        result_df = running_aggregates_at(
            df, ranges, wanted, df.columns, MEASURES, following_measures
        )
        assert ranges.cuts and "FlatMapGroupsInArrow" in get_query_plan(result_df)
        assert_rows_equal(result_df, expected)
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch, count):
    monkeypatch.setattr(operator, "ROWS_PER_TASK", 1_000)
    df = spark.range(count).selectExpr("id div 5 AS key", "id")
    result_df = with_running_aggregates(
        df, Ranges.of(df, ["key"], ["id"]), [Measure("total", "sum", "id")]
    )
    partition_sizes = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("total").alias("size"))
        .collect()
    )
    assert (
        sum(row.size for row in partition_sizes) == count
        and max(row.size for row in partition_sizes) < 2_500
    )
