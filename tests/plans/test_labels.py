from collections import Counter

import pytest

from againcast.plans import labels, queries
from againcast.schemas import EVENTS, LABEL
from againcast.sql_specs import load_sql_spec
from tests.building import DAY, START, TICK, make_dataframe, purchase, view
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_positive_label_requires_repurchase_of_same_product_within_30_days(spark):
    label_by_follow_up = {
        purchase("on the last day", "tea", START + 30 * DAY): 1,
        purchase("at once", "tea", START + TICK): 1,
        purchase("too late", "tea", START + 30 * DAY + TICK): 0,
        purchase("same basket", "tea", START): 0,
        purchase("other product", "jam", START + DAY): 0,
        view("only looked", "tea", START + DAY): 0,
    }
    first_purchases = [purchase(user, "tea", START) for user, *_ in label_by_follow_up]
    labelled = labels.labelled_first_purchases(
        make_dataframe(spark, EVENTS, [*first_purchases, *label_by_follow_up])
    )
    expected = [(event[0], label) for event, label in label_by_follow_up.items()]
    assert_rows_equal(
        labelled.where("product_id = 'tea'").select("user_id", LABEL), expected
    )


def test_disjoint_windows_handle_long_purchase_sequences(spark, tiny_ranges):
    daily_purchases = [purchase("ann", "tea", START + day * DAY) for day in range(700)]
    windows = labels.disjoint_windows(
        make_dataframe(spark, EVENTS, daily_purchases + daily_purchases[:1])
    )
    purchase_counts = [32, *[31] * 21, 18]
    assert_rows_equal(
        windows,
        [
            ("ann", "tea", n + 1, START + 31 * n * DAY, count, 1)
            for n, count in enumerate(purchase_counts)
        ],
    )


def test_sample_returns_all_cutoffs_when_fewer_than_sample_size(spark, awkward_shop):
    assert_matches_sql(
        queries.cutoff_sample(spark, awkward_shop),
        load_sql_spec("user_cutoffs"),
        awkward_shop,
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    cutoffs = spark.range(30_000).selectExpr(
        "least(id % 6, 3) AS user_id", "id AS cutoff_time"
    )
    sample = labels.sample_cutoffs(cutoffs).collect()
    assert len(set(sample)) == 1000
    assert set(labels.sample_cutoffs(cutoffs.repartition(7)).collect()) == set(sample)
    assert Counter(row.user_id for row in sample)[3] == pytest.approx(500, abs=60)
    assert sum(row.cutoff_time < 6_000 for row in sample) == pytest.approx(200, abs=50)
