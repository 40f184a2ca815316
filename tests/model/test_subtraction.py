"""Test histogram subtraction on synthetic data: upper levels count only the smaller child of each split."""

import numpy as np
import pytest

from againcast.model import fitting, levels
from againcast.model.descent import picked
from againcast.model.fitting import ForestSettings, fit_forest
from againcast.model.levels import Node
from tests.model.test_level_counts import FEATURES, make_blocks
from tests.model.test_levels import INPUT_COLUMNS, make_training_df


def make_all_features_query(tree, depth, nodes):
    return levels._build_split_request(
        tree, depth, np.array(nodes), np.tile(np.arange(FEATURES)[:, None], len(nodes))
    )


def test_packed_tree_counts_do_not_overflow_when_all_rows_share_one_bin(monkeypatch):
    monkeypatch.setattr(
        levels, "_POISSON", levels._POISSON.max() - levels._POISSON // 4
    )
    sizes = [levels.SLAB_ROWS - 1, levels.BLOCK_ROWS, 7]
    blocks = [
        {
            "cells": bytes(size * (FEATURES + 1)),
            "width": FEATURES + 1,
            "dice": levels._build_rng_states(n, 4, 0),
        }
        for n, size in enumerate(sizes)
    ]
    requests = dict.fromkeys(range(4), make_all_features_query([Node()], 0, [0]))
    np.testing.assert_equal(
        levels._compute_root_histograms(blocks, requests),
        levels._compute_candidate_histograms(blocks, requests),
    )


@pytest.mark.parametrize(("cut", "smaller"), [(3, 1), (27, 2)])
def test_skips_lookups_for_rows_in_larger_child(monkeypatch, cut, smaller):
    monkeypatch.setattr(levels, "HELD_ROWS", 1000)
    blocks = make_blocks(1001, 999)
    tree = [Node(left=1, feature=2, cut=cut), Node(), Node()]
    root_histogram = levels._compute_root_histograms(
        blocks, {0: make_all_features_query(tree, 0, [0])}
    )[0]
    expected = levels._compute_candidate_histograms(
        blocks, {0: make_all_features_query(tree, 1, [smaller])}
    )[0]
    sizes = []
    monkeypatch.setattr(
        levels,
        "picked",
        lambda values, idx: sizes.append(len(idx)) or picked(values, idx),
    )
    request = levels._mark_smaller_children(
        make_all_features_query(tree, 1, [1, 2]), root_histogram
    )
    assert np.array_equal(
        levels._compute_smaller_child_histograms(blocks, {0: request})[0], expected
    )
    assert 0 < max(sizes) < 125


def test_histogram_subtraction_builds_same_trees_as_direct_counting(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ROWS_ONE_BY_ONE", 0)
    df = make_training_df(spark, 4000, 100)
    settings = ForestSettings(trees=3, max_depth=8)
    model = fit_forest(df, INPUT_COLUMNS, settings).model
    monkeypatch.setattr(levels, "FEATURES_PER_CANDIDATE", 0)
    assert (
        model.node_count() > 100
        and model.trees == fit_forest(df, INPUT_COLUMNS, settings).model.trees
    )


@pytest.mark.parametrize(
    ("trees", "features", "tried", "subtracted"),
    [(100, 14, 4, 6), (5000, 14, 4, 1), (100, 100, 10, 0)],
)
def test_histogram_subtraction_is_limited_for_large_forests_and_wide_tables(
    trees, features, tried, subtracted
):
    depths = [
        depth
        for depth in range(30)
        if levels._should_subtract_histograms(depth, trees, features, tried)
    ]
    assert depths == list(range(subtracted))
