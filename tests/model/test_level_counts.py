"""Test per-level histograms against row-by-row counts on synthetic bins and trees."""

import numpy as np
import pytest

from againcast.model import levels
from againcast.model.descent import picked
from againcast.model.levels import NUM_BINS, Node

FEATURES, SEED = 6, 2**63 + 5


def make_blocks(*sizes):
    rng = np.random.default_rng(0)
    matrices = [
        rng.integers(
            [2, *[NUM_BINS] * FEATURES], size=(n, FEATURES + 1), dtype=np.uint8
        )
        for n in sizes
    ]
    return [
        {
            "block": n,
            "cells": matrix.tobytes(),
            "width": FEATURES + 1,
            "dice": levels._build_rng_states(n, 2, SEED),
        }
        for n, matrix in enumerate(matrices)
    ]


def make_unbalanced_tree(depth, num_candidates):
    """Return a tree where every fifth node per level stays a leaf, and a split request for its last level."""
    rng, tree, level = np.random.default_rng(depth), [Node()], [0]
    for _ in range(depth):
        level_start = len(tree)
        for node_id in (node_id for i, node_id in enumerate(level) if i % 5 != 2):
            tree[node_id] = Node(
                left=len(tree),
                feature=rng.integers(FEATURES),
                cut=rng.integers(NUM_BINS - 1),
            )
            tree += [Node(), Node()]
        level = range(level_start, len(tree))
    nodes = np.array([node_id for i, node_id in enumerate(level) if i % 7 != 1])
    return tree, levels._build_split_request(
        tree, depth, nodes, rng.integers(FEATURES, size=(num_candidates, len(nodes)))
    )


@pytest.mark.parametrize("tried", [1, 3, 4])
@pytest.mark.parametrize("depth", [0, 1, 2, 3, 5, 7, 8, 9, 15])
def test_node_histograms_count_every_bootstrap_sampled_row(monkeypatch, depth, tried):
    monkeypatch.setattr(levels, "HELD_ROWS", 3000)
    monkeypatch.setattr(levels, "SLAB_ROWS", 100)
    blocks, (tree, request) = make_blocks(2501, 1, 603, 70), make_unbalanced_tree(
        depth, tried
    )
    slots = {node: slot for slot, node in enumerate(request.nodes)}
    expected = np.zeros((tried, len(slots), 2, NUM_BINS), int)
    for block in blocks:
        rows = (
            np.frombuffer(block["cells"], np.uint8).reshape(-1, FEATURES + 1).tolist()
        )
        rng = np.random.default_rng([2, block["block"] + 1, SEED])
        for (label, *bins), weight_index in zip(
            rows, rng.integers(2**16, size=len(rows), dtype=np.uint16)
        ):
            node_id = 0
            while (node := tree[node_id]).left:
                node_id = node.left + int(bins[node.feature] > node.cut)
            if node_id in slots:
                for candidate_index, feature in enumerate(
                    request.candidates[:, slots[node_id]]
                ):
                    expected[
                        candidate_index, slots[node_id], label, bins[feature]
                    ] += levels._POISSON[weight_index]
    assert expected.any()
    assert np.array_equal(
        levels._compute_candidate_histograms(blocks, {1: request})[1], expected
    )


def test_lookups_per_row_do_not_grow_across_upper_levels(monkeypatch):
    def count_lookups(depth):
        sizes = []
        monkeypatch.setattr(
            levels,
            "picked",
            lambda values, idx: sizes.append(len(idx)) or picked(values, idx),
        )
        levels._compute_candidate_histograms(
            make_blocks(1000), {0: make_unbalanced_tree(depth, 4)[1]}
        )
        return sum(sizes)

    assert count_lookups(2) == 1000
    assert count_lookups(7) == count_lookups(3)
