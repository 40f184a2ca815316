"""Test scoring of deep synthetic forests against row-by-row tree traversal."""

from random import Random

import pytest

from againcast.model import forest
from againcast.model.registry import load_model
from againcast.schemas import MODEL_TREES
from tests.building import make_dataframe, write
from tests.comparing import assert_rows_equal

INPUT_COLUMNS = ["views", "spend", "days"]


def generate_unbalanced_tree(rng, depth):
    nodes = []

    def add_subtree(remaining_depth):
        node_id = len(nodes)
        nodes.append({"positive_share": rng.random()})
        if remaining_depth and (not node_id or rng.random() < 0.85):
            split = {
                "feature_name": rng.choice(INPUT_COLUMNS),
                "threshold": float(rng.randrange(20)),
            }
            nodes[node_id] = split | {
                "right_child": add_subtree(remaining_depth - 1),
                "left_child": add_subtree(remaining_depth - 1),
            }
        return node_id

    add_subtree(depth)
    return nodes


def predict_positive_share(nodes, feature_values):
    node = nodes[0]
    while "threshold" in node:
        exceeds_threshold = (
            feature_values[INPUT_COLUMNS.index(node["feature_name"])]
            > node["threshold"]
        )
        node = nodes[node["right_child" if exceeds_threshold else "left_child"]]
    return node["positive_share"]


@pytest.mark.parametrize(("bitmaps", "levels_by_lookup"), [(2000, 3), (4, 9), (0, 10)])
def test_bitmaps_replace_lookups_up_to_max_bitmaps(
    spark, tmp_path, monkeypatch, bitmaps, levels_by_lookup
):
    monkeypatch.setattr(forest, "MAX_BITMAPS", bitmaps)
    rng = Random(3)
    trees = [generate_unbalanced_tree(rng, depth) for depth in (10, 0, 4, 10)]
    rows = [[float(rng.randrange(20)) for _ in INPUT_COLUMNS] for _ in range(301)]
    registry = write(
        tmp_path / "trees",
        MODEL_TREES,
        [(n, "2025-02", nodes) for n, nodes in enumerate(trees)],
    )
    model = load_model(spark, registry)
    splits, *_, lower_levels = model._upper_levels()
    assert len(splits) <= bitmaps and lower_levels == levels_by_lookup
    expected = [
        (*row, sum(predict_positive_share(nodes, row) for nodes in trees) / len(trees))
        for row in rows
    ]
    assert_rows_equal(
        model.with_probability(
            make_dataframe(spark, dict.fromkeys(INPUT_COLUMNS, "double"), rows)
        ),
        expected,
    )
