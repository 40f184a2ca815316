"""Test feature importances from block-based forest training on synthetic data."""

import pytest

from againcast.model import fitting, levels
from againcast.model.fitting import ForestSettings
from againcast.model.training import feature_importance
from tests.model.test_levels import make_training_df


def test_mask_and_joint_count_optimizations_preserve_ranking(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ROWS_ONE_BY_ONE", 0)
    df = make_training_df(spark, 3000)
    settings = ForestSettings(trees=3, max_depth=4)
    ranking = feature_importance(df, settings).collect()
    assert ranking[2] == ("constant", 0, 3) and sum(
        row.importance for row in ranking
    ) == pytest.approx(1)
    monkeypatch.setattr(levels, "MASKED_NODES", 0)
    monkeypatch.setattr(levels, "PAIRED_NODES", 0)
    assert feature_importance(df, settings).collect() == ranking


def test_ranking_is_local_relation_requiring_no_python_workers(spark):
    ranking_df = feature_importance(
        make_training_df(spark, 200), ForestSettings(trees=1, max_depth=2)
    )
    assert ranking_df.isLocal()
    assert [dtype for _, dtype in ranking_df.dtypes] == ["string", "double", "int"]
    assert [row.importance_rank for row in ranking_df.collect()] == [1, 2, 3]
