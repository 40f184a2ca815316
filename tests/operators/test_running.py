from collections import Counter
from itertools import accumulate

import pytest

from againcast.functions.measures import Measure
from againcast.operators.ranges import Ranges
from againcast.operators.running import with_row_number, with_running_aggregates
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("tiny_ranges")

SCHEMA = {"key": "string", "place": "int", "value": "bigint"}
ROW_COUNTS_BY_KEY = {"hot": 300, None: 90, "a": 2}
ROWS = [
    (key, position, position * 7 % 11)
    for key, size in ROW_COUNTS_BY_KEY.items()
    for position in range(size)
]


@pytest.mark.parametrize("inclusive", [True, False])
def test_range_partitioned_aggregates_match_single_window(spark, inclusive):
    df = make_dataframe(spark, SCHEMA, ROWS)
    ranges = Ranges.of(df, ["key"], ["place"])
    assert len(ranges.hot_hashes) == 2
    preceding_measures = [Measure("before", "sum", "value")]
    following_measures = [Measure("after", "max", "value")]
    result_df = with_running_aggregates(
        df, ranges, preceding_measures, following_measures, inclusive
    )

    def compute_expected_row(key, position, value):
        key_rows = [
            (p, v) for k, p, v in ROWS if k == key and (inclusive or p != position)
        ]
        before = [v for p, v in key_rows if p <= position]
        after = [v for p, v in key_rows if p >= position]
        return (
            key,
            position,
            value,
            sum(before) if before else None,
            max(after, default=None),
        )

    assert_rows_equal(result_df, [compute_expected_row(*row) for row in ROWS])


def test_hot_key_is_split_into_small_ranges(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, id, -1) AS key", "hash(id) AS place"
    )
    assigned_rows = Ranges.of(df, ["key"], ["place"]).assign(df, "range").collect()
    assert max(
        Counter((row.key, row.range) for row in assigned_rows).values()
    ) < 0.05 * len(assigned_rows)
    assert {row.range for row in assigned_rows if row.key != -1} == {0}
    range_ids = [row.range for row in sorted(assigned_rows) if row.key == -1]
    assert range_ids == list(accumulate(range_ids, max))


def test_global_row_number_sorts_strings_by_code_point(spark):
    prefixes = ["", " ", "'", '"', "\\", "${x}", "～", "\U0001f600"]
    texts = [f"{prefix}{number}" for prefix in prefixes for number in range(20)]
    df = make_dataframe(spark, {"text": "string"}, [(text,) for text in texts])
    ranges = Ranges.of(df, [], ["text"])
    assert ranges.cuts
    assert_rows_equal(
        with_row_number(df, ranges, "number"),
        [(text, n) for n, text in enumerate(sorted(texts), 1)],
    )
