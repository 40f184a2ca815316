import pytest
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.operators.bursts import sessionize
from againcast.operators.keyed import (
    semi_join,
    anti_join,
    latest_per_key,
    lookup_join,
    top_per_key,
)
from tests.building import HOUR, START, TICK, make_dataframe
from tests.comparing import assert_rows_equal, get_query_plan


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    schema = {"key": "string", "time": "int", "written": "int", "value": "string"}
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, None, "undated"),
        ("a", 2, 1, None),
        ("b", None, None, "only"),
    ]
    latest_df = latest_per_key(
        make_dataframe(spark, schema, rows), ["key"], ["time", "written"]
    )
    assert_rows_equal(latest_df, [("a", 2, 1, None), ("b", None, None, "only")])


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_key_returns_ranked_top_n_rows(spark, limit):
    df = spark.range(0, 4000, 1, 4).selectExpr("id % 2 AS key", "id")
    expected = [
        (key, 3998 + key - 2 * index, index + 1)
        for key in (0, 1)
        for index in range(limit)
    ]
    assert_rows_equal(top_per_key(df, ["key"], [F.desc("id")], limit, "rank"), expected)


def test_top_per_key_applies_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        3,
        "rank",
    )
    assert "WindowGroupLimit" in get_query_plan(top_df).partition("Exchange")[2]


def test_lookup_join_on_aggregated_table_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 20_000, 1, 4).selectExpr(
        "IF(id % 50 = 0, id, -1) AS key", "id"
    )
    joined_df = lookup_join(
        df,
        latest_per_key(df.withColumnRenamed("id", "last"), ["key"], ["last"]),
        ["key"],
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_semi_and_anti_joins_preserve_duplicates_and_never_match_null_keys(spark):
    left_df = make_dataframe(
        spark, {"key": "string"}, [("a",), ("a",), ("b",), (None,)]
    )
    right_df = make_dataframe(spark, {"key": "string"}, [("a",), ("a",), (None,)])
    assert_rows_equal(semi_join(left_df, right_df, ["key"]), [("a",), ("a",)])
    assert_rows_equal(anti_join(left_df, right_df, ["key"]), [("b",), (None,)])


def test_session_ends_when_gap_equals_inactivity_timeout(spark):
    times = [
        START,
        START,
        START + HOUR - TICK,
        START + 2 * HOUR - 2 * TICK,
        START + 3 * HOUR - 2 * TICK,
    ]
    schema = {
        "key": "string",
        "first_time": "timestamp_ntz",
        "last_time": "timestamp_ntz",
    }
    spans = [("a", time, time) for time in times] + [
        ("b", START, times[4]),
        ("b", times[3], times[3]),
    ]
    sessions_df = sessionize(
        make_dataframe(spark, schema, spans),
        ["key"],
        HOUR,
        [Measure("spans", "sum", "1L")],
    )
    assert_rows_equal(
        sessions_df,
        [
            ("a", START, times[3], 4),
            ("a", times[4], times[4], 1),
            ("b", START, times[4], 2),
        ],
    )
