from random import Random

import pytest

from againcast.functions.measures import Measure
from againcast.operators.sliding import aggregate_over_buffer
from tests.building import DAY, HOUR, START, make_dataframe
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("tiny_ranges")

SCHEMA = {
    "key": "string",
    "arrived": "timestamp_ntz",
    "id": "bigint",
    "item": "string",
    "event_time": "timestamp_ntz",
    "value": "double",
}
RECENT_MEASURES = [Measure("total", "sum", "value"), Measure("least", "min", "value")]
BUFFERED_MEASURES = [Measure("of_item", "sum", "1L", per=("item",))]


@pytest.fixture
def small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("size", "lane_rows"), [(1, 7), (9, 4), (20, 50)])
def test_buffer_aggregates_match_row_by_row_replay(
    spark, small_arrow_batches, size, lane_rows
):
    rng, rows, expected = Random(size), [], []
    for row_id in range(300):
        key, item, arrival_time = (
            rng.choice("hhhhab"),
            rng.choice("xyz"),
            START + row_id // 3 * HOUR,
        )
        event_time = rng.choice(
            [
                None,
                arrival_time,
                arrival_time - DAY,
                arrival_time - 20 * HOUR,
                arrival_time + DAY,
            ]
        )
        rows.append(
            (
                key,
                arrival_time,
                row_id,
                item,
                event_time,
                rng.choice([None, 1.5, -2.0, 7.0, 1e18]),
            )
        )

        buffer = [row for row in rows if row[0] == key and row[4]][-size:]
        updated_at = buffer[-1][1] if buffer else None
        values = [
            row[5]
            for row in buffer
            if row[4] >= updated_at - DAY and row[5] is not None
        ]
        recent_aggregates = (sum(values), min(values)) if values else (None, None)
        expected.append(
            (
                *rows[-1],
                updated_at,
                *recent_aggregates,
                sum(row[3] == item for row in buffer) or None,
            )
        )

    arrivals_df = make_dataframe(spark, SCHEMA, rows)
    result_df = aggregate_over_buffer(
        arrivals_df,
        "key",
        ["arrived", "id"],
        size,
        DAY,
        RECENT_MEASURES,
        BUFFERED_MEASURES,
        lane_rows,
    )
    assert_rows_equal(result_df, expected)
