from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from againcast.functions.times import (
    at,
    format_iso,
    micros_between,
    parse_iso,
    whole_intervals_between,
)
from tests.awkward_shop import DST_GAP_TIME
from tests.building import DAY, HOUR, START, TICK, make_dataframe
from tests.comparing import assert_rows_equal


def test_parse_iso_converts_to_utc_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "2025-03-01T12:00:00": START,
        "2025-03-01 12:00:00Z": START,
        "2025-03-01T17:30:00+05:30": START,
        "2025-03-01T11:30:00-00:30": START,
        "2025-03-02T11:00:00+23:00": START,
        "2025-03-01T12:00:00.5": START + timedelta(milliseconds=500),
        "2025-03-01T12:00:00.000001Z": START + TICK,
        "2025-03-09T02:30:00": DST_GAP_TIME,
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        None,
        "",
        "2025-03-01",
        "2025-03-01T12:00",
        "2025-3-1T12:00:00",
        "2025-02-29T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T12:00:60",
        "2025-03-01T12:00:00.1234567",
        "2025-03-01T12:00:00+0530",
        "2025-03-01T12:00:00 UTC",
        " 2025-03-01T12:00:00",
        "2025-03-01T12:00:00\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    df = make_dataframe(spark, {"text": "string"}, [(text,) for text in expected])
    assert_rows_equal(df.select("text", parse_iso(F.col("text"))), expected.items())


def test_format_iso_matches_python_isoformat(spark):
    timestamps = [
        START,
        START + TICK,
        START + timedelta(milliseconds=500),
        DST_GAP_TIME,
    ]
    df = make_dataframe(spark, {"time": "timestamp_ntz"}, [(ts,) for ts in timestamps])
    assert_rows_equal(
        df.select(format_iso(F.col("time"))), [(ts.isoformat(),) for ts in timestamps]
    )


def test_day_intervals_are_24_hours_and_round_down(spark):
    expected_days = {
        47 * HOUR: 1,
        48 * HOUR: 2,
        DAY - TICK: 0,
        0 * DAY: 0,
        -TICK: -1,
        -DAY: -1,
        -DAY - TICK: -2,
    }
    start = DST_GAP_TIME - 12 * HOUR
    df = make_dataframe(
        spark, {"end": "timestamp_ntz"}, [(start + delta,) for delta in expected_days]
    )
    result_df = df.select(
        micros_between(at(start), df.end),
        whole_intervals_between(at(start), df.end, DAY),
    )
    assert_rows_equal(
        result_df, [(delta // TICK, days) for delta, days in expected_days.items()]
    )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    aware_ts = (START + 2 * HOUR).replace(tzinfo=timezone(2 * HOUR))
    assert_rows_equal(spark.range(1).select(at(aware_ts)), [(START,)])
