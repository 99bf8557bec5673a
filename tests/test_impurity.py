"""Test impurity-based feature importances against a recursive reference decision tree."""

import numpy as np
import pytest
from holdfast.models.impurity import compute_impurity_decrease


def gini(labels: np.ndarray, weights: np.ndarray) -> float:
    positive_rate = np.average(labels, weights=weights)
    return 2 * positive_rate * (1 - positive_rate) * weights.sum()


def reference_tree_importances(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    importances = np.zeros(values.shape[1])
    splits = [
        (
            gini(labels, weights)
            - sum(gini(labels[mask], weights[mask]) for mask in (left, ~left)),
            feature_index,
            left,
        )
        for feature_index, column in enumerate(values.T)
        for left in column <= np.unique(column)[:-1, None]
    ]
    if not splits or not gini(labels, weights):
        return importances
    gain, feature_index, left = max(splits, key=lambda split: split[0])
    importances[feature_index] = gain
    return importances + sum(
        reference_tree_importances(values[mask], labels[mask], weights[mask])
        for mask in (left, ~left)
    )


@pytest.mark.parametrize("seed", range(5))
def test_tree_without_feature_subsampling_selects_best_splits(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(4, size=(2000, 3))
    weights = rng.integers(1, 1000, 2000)
    labels = (rng.random(2000) < 0.2 + 0.05 * values[:, 0] * values[:, 1]).astype(int)
    expected = reference_tree_importances(values, labels, weights)
    np.testing.assert_allclose(
        compute_impurity_decrease(values, labels, weights, 3, rng), expected
    )


def test_trees_grow_until_their_leaves_are_pure():
    # With alternating labels, each split isolates one sample, so this tree is about 200 levels deep.
    values = np.column_stack([np.arange(200), np.zeros(200, int)])
    labels = np.arange(200) % 2
    weights = np.ones(200, int)
    importances = compute_impurity_decrease(
        values, labels, weights, 1, np.random.default_rng(0)
    )
    assert importances == pytest.approx([gini(labels, weights), 0])
