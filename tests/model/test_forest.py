from math import inf, nan

import pytest

from againcast.model import forest
from againcast.model.registry import load_model
from againcast.schemas import MODEL_TREES
from tests.building import make_dataframe, make_decision_stump, write
from tests.comparing import assert_rows_equal


@pytest.fixture
def registry(spark, tmp_path):
    trees = [
        (1, "2025-02", make_decision_stump("views", 2.0, 0.1, 0.9)),
        (2, "2025-02", make_decision_stump("absent", -1.0, 0.0, 0.5)),
        (3, "2025-01", [{"positive_share": 0.25}]),
    ]
    return write(tmp_path / "trees", MODEL_TREES, trees)


def test_left_branch_includes_threshold_and_missing_values_default_to_zero(
    spark, registry
):
    df = make_dataframe(
        spark,
        {"id": "int", "views": "double"},
        enumerate([2.0, None, nan, inf, 2.0000001]),
    )
    scored_df = load_model(spark, registry).score(df)
    assert_rows_equal(
        scored_df.drop("views"),
        [(n, 0.7 if n == 4 else 0.3, "2025-02") for n in range(5)],
    )


def test_loads_older_version_with_single_leaf_tree(spark, registry):
    assert_rows_equal(
        load_model(spark, registry, "2025-01").score(spark.range(1)),
        [(0, 0.25, "2025-01")],
    )


def test_missing_model_raises_file_not_found(spark, registry, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model 2030"):
        load_model(spark, registry, "2030")
    with pytest.raises(FileNotFoundError, match="No saved model at"):
        load_model(spark, write(tmp_path / "empty", MODEL_TREES, []))


def test_rejects_model_too_large_to_broadcast(spark, registry, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="has 6 nodes"):
        load_model(spark, registry)
