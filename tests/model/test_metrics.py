from itertools import product
from math import isfinite

import pytest

from againcast.model import inputs, metrics, queries
from againcast.schemas import FEATURES, LABEL
from againcast.sources.dataset import Dataset
from againcast.sources.tables import read_table
from againcast.sql_specs import load_sql_spec
from tests.building import make_dataframe, write
from tests.comparing import assert_rows_equal, run_sql


def test_roc_auc_counts_tied_scores_as_half(spark):
    scores_df = make_dataframe(
        spark,
        {LABEL: "int", "probability": "double"},
        [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)],
    )
    assert_rows_equal(metrics.roc_auc(scores_df), [(2, 2, 3.5 / 4)])


def test_approximate_auc_is_accurate_on_edge_case_scores(spark, awkward_shop):
    exact = sorted(run_sql(load_sql_spec("holdout_roc_auc"), awkward_shop)[1])
    estimated = sorted(queries.approx_roc_auc(spark, awkward_shop).collect())
    assert estimated == [pytest.approx(row, abs=0.001) for row in exact]


def test_approximate_auc_is_accurate_on_tightly_clustered_scores(spark):
    clustered_score_expr = (
        "0.5 + (pmod(hash(id), 1000000) + id % 2 * 300000) / 1e15 AS probability"
    )
    scores_df = spark.range(100_000).selectExpr(
        f"int(id % 2) AS {LABEL}", clustered_score_expr
    )
    exact = metrics.roc_auc(scores_df).first()
    assert exact.auc > 0.7
    assert metrics.approximate_roc_auc(scores_df).first() == pytest.approx(
        tuple(exact), abs=0.001
    )


def test_feature_summary_has_exact_counts_and_correct_quantile_ranks(
    spark, awkward_shop
):
    examples = Dataset(spark, awkward_shop).training_rows().collect()
    summary = queries.approx_feature_summary(spark, awkward_shop).collect()
    assert sorted(row[:2] for row in summary) == sorted(product(FEATURES, (0, 1)))
    for name, label, *exact_stats, p01, p50, p99 in summary:
        raw_values = [example[name] for example in examples if example[LABEL] == label]
        values = [
            value for value in raw_values if value is not None and isfinite(value)
        ]
        assert exact_stats == [
            len(values),
            len(raw_values) - len(values),
            min(values),
            max(values),
        ]
        for fraction, quantile in [(0.01, p01), (0.5, p50), (0.99, p99)]:
            lower_rank = sum(v < quantile for v in values)
            upper_rank = sum(v <= quantile for v in values)
            assert lower_rank <= fraction * len(values) <= upper_rank


def test_class_weights_correct_90_to_10_imbalance(spark):
    examples_df = spark.range(100).selectExpr(f"int(id < 10) AS {LABEL}")
    assert_rows_equal(
        inputs.compute_class_weights(examples_df),
        [(0, 90, 0.9, 100 / 180), (1, 10, 0.1, 5.0)],
    )


def test_text_columns_are_label_encoded(spark, tmp_path):
    rows = [(1, "b"), (2, None), (3, "nan"), (4, "B"), (5, "b")]
    table = write(tmp_path / "table", {"id": "int", "text": "string"}, rows)
    inputs.encode_text_columns(spark, table, f"{tmp_path}/encoded", f"{tmp_path}/codes")
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/encoded"),
        [(1, 1), (2, 2), (3, 2), (4, 0), (5, 1)],
    )
