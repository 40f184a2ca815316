from collections import Counter

import pytest

from againcast.model.splits import grouped_split, stratified_folds, stratified_split
from againcast.schemas import LABEL
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("tiny_ranges")


@pytest.fixture
def examples(spark):
    return spark.range(1003).selectExpr("id AS row_id", f"int(id % 10 = 0) AS {LABEL}")


def test_stratified_split_holds_out_20_percent_per_label_regardless_of_partitioning(
    examples,
):
    split = stratified_split(examples, ["row_id"]).collect()
    assert Counter(row[LABEL] for row in split if row.split_name == "test") == {
        0: 902 // 5,
        1: 101 // 5,
    }
    assert_rows_equal(stratified_split(examples.repartition(7), ["row_id"]), split)
    assert set(stratified_split(examples, ["row_id"], seed=7).collect()) != set(split)


def test_stratified_folds_are_contiguous_within_each_label(examples):
    expected = []
    for label in (0, 1):
        ids = [row_id for row_id in range(1003) if (row_id % 10 == 0) == label]
        expected += [
            (row_id, label, 5 * index // len(ids) + 1)
            for index, row_id in enumerate(ids)
        ]
    assert_rows_equal(stratified_folds(examples, ["row_id"], 5), expected)


def test_grouped_split_assignment_is_stable_when_rows_are_added(spark):
    def get_assignments(num_rows):
        users_df = spark.range(num_rows).selectExpr(
            "concat('user_', id % 5000) AS user_id"
        )
        return set(grouped_split(users_df, "user_id").collect())

    initial = get_assignments(1_000)
    expanded = get_assignments(15_000)
    assert initial < expanded and len(expanded) == 5_000
    assert sum(row.split_name == "test" for row in expanded) == pytest.approx(
        1_000, abs=100
    )
