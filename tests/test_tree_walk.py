import numpy as np
import pytest

from clickloom.ml import block_math
from clickloom.ml.blocks import tree_to_arrays
from clickloom.ml.trees import Node

FEATURE_INDICES = {"size": 0, "age": 1, "kind": 2}
BIN_CODES = np.random.default_rng(1).integers(
    0, 256, (len(FEATURE_INDICES), 500), dtype=np.uint8
)


def build_random_tree(num_splits, rng):
    if not num_splits:
        return Node(rng.normal())
    feature = str(rng.choice(list(FEATURE_INDICES)))
    num_left_bins = int(rng.choice([0, 1, 60, 128, 200, 255, 256]))
    left_codes = (
        sorted(rng.permutation(256)[:num_left_bins].tolist())
        if feature == "kind"
        else list(range(num_left_bins))
    )
    children = [
        build_random_tree(num_splits // 2, rng),
        build_random_tree((num_splits - 1) // 2, rng),
    ]
    return Node(0.0, feature, left_codes, children=children)


def get_leaf_value(node, row):
    while node.children:
        node = node.children[
            row[FEATURE_INDICES[node.predictor]] not in node.left_codes
        ]
    return node.value


def assert_walk_matches_row_by_row(tree):
    expected = [get_leaf_value(tree, row) for row in BIN_CODES.T.tolist()]
    assert (
        block_math.predict_tree(
            tree_to_arrays(tree, FEATURE_INDICES), BIN_CODES
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("splits", [0, 1, 7, 49, 63, 127, 300])
def test_predictions_match_row_by_row_traversal_across_tree_sizes(splits):
    for seed in range(5):
        assert_walk_matches_row_by_row(
            build_random_tree(splits, np.random.default_rng(seed))
        )


def test_fifty_leaf_tree_does_not_use_level_wise_traversal(monkeypatch):
    monkeypatch.setattr(block_math, "_by_levels", None)
    assert_walk_matches_row_by_row(build_random_tree(49, np.random.default_rng(2)))
