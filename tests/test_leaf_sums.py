"""Tests for ensemble leaf sums against a row-by-row reference traversal of random trees."""

import numpy as np
import pandas as pd
import pytest

from riskloom.models.trees import TreeEnsemble

FEATURES = ["a", "b", "unused", "c"]


def random_tree(rng, depth, node_id=0):
    if depth == 0 or rng.random() < 0.05:
        return {node_id: {"leaf_value": rng.normal()}}
    left_id = 2 * node_id + 2
    right_id = 2 * node_id + 1
    split = {
        "feature": "abc"[rng.integers(3)],
        "threshold": rng.integers(20),
        "left_id": left_id,
        "right_id": right_id,
    }
    return (
        {node_id: split}
        | random_tree(rng, depth - 1, left_id)
        | random_tree(rng, depth - 1, right_id)
    )


def reference_leaf_sum(trees, row):
    total = 0.0
    for tree in trees:
        node = tree[0]
        while "feature" in node:
            node = tree[
                node[
                    (
                        "right_id"
                        if row[FEATURES.index(node["feature"])] >= node["threshold"]
                        else "left_id"
                    )
                ]
            ]
        total += node["leaf_value"]
    return total


def assert_leaf_sums_match_reference(depths):
    rng = np.random.default_rng(0)
    trees = [random_tree(rng, depth) for depth in depths]
    nodes = [
        {"tree_id": tree_id, "node_id": node_id, **node}
        for tree_id, tree in enumerate(trees)
        for node_id, node in tree.items()
    ]
    columns = [
        "tree_id",
        "node_id",
        "feature",
        "threshold",
        "left_id",
        "right_id",
        "leaf_value",
        "cover",
    ]
    ensemble = TreeEnsemble(pd.DataFrame(nodes, columns=columns), FEATURES)
    rows = rng.choice(
        [*np.arange(-1, 21, 0.5), np.nan, np.inf, -np.inf], (2_000, len(FEATURES))
    )
    assert ensemble.leaf_sums(rows).tolist() == [
        reference_leaf_sum(trees, row) for row in rows
    ]
    assert ensemble.leaf_sums(rows[:0]).tolist() == []


def test_shallow_trees_match_reference_exactly_without_traversal(monkeypatch):
    monkeypatch.setattr(
        TreeEnsemble,
        "_descend",
        lambda *_: pytest.fail("The rows descended tree after tree."),
    )
    assert_leaf_sums_match_reference([0, 1, 6, 8, 3, 7] * 4)


@pytest.mark.parametrize("depths", [[12, 11], [0, 0]], ids=["deep", "without_splits"])
def test_deep_and_single_leaf_trees_match_reference_exactly(depths):
    assert_leaf_sums_match_reference(depths)
