"""Test random forest training on large synthetic datasets."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from againcast.model import fitting, levels
from againcast.model.fitting import ForestSettings, fit_forest
from againcast.model.registry import load_model, save_model
from againcast.schemas import LABEL
from tests.building import START
from tests.comparing import assert_rows_equal

INPUT_COLUMNS = ["views", "spend", "constant"]


def make_training_df(spark, num_rows, cardinality=20):
    return spark.range(num_rows).selectExpr(
        "id AS row_id",
        f"pmod(hash(id, 1), {cardinality}) AS views",
        f"pmod(hash(id, 2), {cardinality}) AS spend",
        "1 AS constant",
        f"int(views + spend + pmod(hash(id, 3), {cardinality}) > 1.7 * {cardinality}) AS {LABEL}",
    )


def test_large_dataset_uses_block_training_on_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fitting, "RandomForestClassifier", None)
    df = make_training_df(spark, 150_000)
    fitted = fit_forest(
        df, INPUT_COLUMNS, ForestSettings(trees=4, max_depth=3, partitions=2)
    )
    root_weights = [sum(tree[0].label_weights) for tree in fitted.model.trees]
    assert (
        root_weights == pytest.approx([150_000] * 4, rel=0.01)
        and len(set(root_weights)) == 4
    )
    save_model(fitted, f"{tmp_path}/models", START)
    scored_df = load_model(spark, f"{tmp_path}/models").score(df)
    assert (
        scored_df.selectExpr(f"avg(int(int(probability > 0.5) = {LABEL}))").first()[0]
        > 0.75
    )
    assert fitted.importances()[-1] == ("constant", 0)


@pytest.mark.parametrize("values", [20, 1000])
def test_tree_matches_spark_ml_without_bootstrap(spark, monkeypatch, values):
    monkeypatch.setattr(levels, "_POISSON", np.ones(2**16, np.uint8))
    monkeypatch.setattr(
        fitting,
        "RandomForestClassifier",
        lambda **kwargs: RandomForestClassifier(bootstrap=False, **kwargs),
    )
    df = make_training_df(spark, 3000, values)
    settings = ForestSettings(1, max_depth=4, min_rows_per_leaf=60)
    expected = fit_forest(df, INPUT_COLUMNS, settings)
    monkeypatch.setattr(fitting, "MAX_ROWS_ONE_BY_ONE", 0)
    actual = fit_forest(df, INPUT_COLUMNS, settings)
    assert (
        isinstance(actual.model, levels.TreeEnsemble) and actual.model.node_count() > 7
    )
    assert_rows_equal(actual.trees, expected.trees.collect())
    assert dict(actual.importances()) == pytest.approx(dict(expected.importances()))


def test_trees_are_independent_of_partitioning_and_pass_count(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ROWS_ONE_BY_ONE", 0)
    df = make_training_df(spark, 12_000, 1000)
    settings = ForestSettings(trees=3, max_depth=2)
    expected = fit_forest(df, INPUT_COLUMNS, settings).model.records()
    monkeypatch.setattr(levels, "CANDIDATES_PER_PASS", 6)
    assert (
        fit_forest(df.repartition(5), INPUT_COLUMNS, settings).model.records()
        == expected
    )
