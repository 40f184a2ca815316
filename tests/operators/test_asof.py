from random import Random

import pytest
from pyspark.sql import functions as F

from againcast.functions.measures import Measure
from againcast.functions.times import EPOCH
from againcast.operators.asof import History, aggregate_as_of, aggregate_trailing
from tests.building import DAY, TICK, make_dataframe
from tests.comparing import assert_rows_equal, get_query_plan

pytestmark = pytest.mark.usefixtures("tiny_ranges")

SCHEMA = {"key": "string", "item": "string", "time": "timestamp_ntz", "value": "bigint"}
MEASURES = [
    Measure("total", "sum", "value"),
    Measure("least", "min", "value"),
    Measure("item_total", "sum", "value", per=("item",)),
]


def generate_rows(seed, num_rows):
    """Generate rows before and after the epoch, with a hot key, many tied timestamps and a few nulls."""
    rng = Random(seed)
    times = [
        None,
        *[
            EPOCH + day * DAY + ticks * TICK
            for day in range(-6, 7)
            for ticks in (-1, 0, 0, 1)
        ],
    ]
    keys = ["hot"] * 6 + ["a", "b", f"only-{seed}", None]
    return [
        (rng.choice(keys), rng.choice("xyz"), rng.choice(times), n - 20)
        for n in range(num_rows)
    ]


HISTORY = generate_rows(1, 200) + [("hot", "x", EPOCH, 5)] * 100
PROBES = generate_rows(2, 120)


def brute_force_asof_join(in_range):
    def compute_measures(key, item, time):
        matches = [
            row
            for row in HISTORY
            if key and time and row[0] == key and row[2] and in_range(row[2], time)
        ]
        values = [row[3] for row in matches]
        item_values = [row[3] for row in matches if row[1] == item]
        return (
            sum(values) if values else None,
            min(values, default=None),
            sum(item_values) if item_values else None,
        )

    return [(*probe, *compute_measures(*probe[:3])) for probe in PROBES]


@pytest.mark.parametrize(
    ("direction", "ties_behind", "counts"),
    [
        ("behind", True, lambda row_time, probe_time: row_time <= probe_time),
        ("behind", False, lambda row_time, probe_time: row_time < probe_time),
        ("ahead", True, lambda row_time, probe_time: row_time > probe_time),
        ("ahead", False, lambda row_time, probe_time: row_time >= probe_time),
    ],
)
def test_asof_aggregation_matches_range_join(spark, direction, ties_behind, counts):
    df = make_dataframe(spark, SCHEMA, HISTORY)
    history = History(
        df, F.col("time"), **{direction: MEASURES}, ties_behind=ties_behind
    )
    assert_rows_equal(
        aggregate_as_of(
            make_dataframe(spark, SCHEMA, PROBES), ["key"], "time", history
        ),
        brute_force_asof_join(counts),
    )


def test_trailing_window_bounds_are_inclusive(spark):
    history = History(make_dataframe(spark, SCHEMA, HISTORY), F.col("time"), MEASURES)
    result_df = aggregate_trailing(
        make_dataframe(spark, SCHEMA, PROBES), ["key"], "time", history, 3 * DAY
    )
    assert_rows_equal(
        result_df,
        brute_force_asof_join(
            lambda row_time, probe_time: probe_time - 3 * DAY <= row_time <= probe_time
        ),
    )
    assert "Join" not in get_query_plan(result_df)


def test_empty_history_preserves_probe_rows(spark):
    history = History(make_dataframe(spark, SCHEMA, []), F.col("time"), MEASURES)
    result_df = aggregate_as_of(
        make_dataframe(spark, SCHEMA, PROBES[:3] * 2), ["key"], "time", history
    )
    assert_rows_equal(
        result_df, [(*probe, None, None, None) for probe in PROBES[:3] * 2]
    )


def test_measure_expressions_are_evaluated_after_shuffle(spark):
    df = make_dataframe(spark.newSession(), SCHEMA, HISTORY).localCheckpoint()
    history = History(df, F.col("time"), [Measure("total", "sum", "value * 12345")])
    post_shuffle, _, pre_shuffle = get_query_plan(
        aggregate_as_of(df, ["key"], "time", history)
    ).partition("Exchange")
    assert "* 12345" in post_shuffle and "* 12345" not in pre_shuffle
