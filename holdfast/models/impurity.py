"""Impurity-based random forest feature importances, computed on a bounded sample and parallelized by tree.

MLlib partitions by row instead and runs one job per tree level. That suits shallow trees on a large table, but for deep
trees on a sample the job overhead far exceeds the cost of splitting. Only impurity decreases are kept, not the trees.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from holdfast.operators.sampling import SEED

NO_SPLIT = -1.0


def compute_feature_importances(
    spark: SparkSession, values: np.ndarray, labels: np.ndarray, num_trees: int
) -> np.ndarray:
    """Return each feature's normalized mean decrease in impurity, or uniform importances if no tree reduces impurity.

    Each tree is fitted on a bootstrap sample, and each split considers the square root of the number of features.
    """
    ranks = np.column_stack(
        [np.unique(column, return_inverse=True)[1] for column in values.T]
    ).astype(np.int32)
    num_rows, num_features = ranks.shape
    broadcast_sample = spark.sparkContext.broadcast((ranks, labels))

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([SEED, tree_id])
            bootstrap_counts = np.bincount(
                rng.integers(num_rows, size=num_rows), minlength=num_rows
            )
            impurity_decrease = compute_impurity_decrease(
                *broadcast_sample.value, bootstrap_counts, math.isqrt(num_features), rng
            )
            yield pa.record_batch(
                {
                    "tree": [tree_id],
                    "shares": [impurity_decrease / (impurity_decrease.sum() or 1)],
                }
            )

    tree_ids = spark.range(
        0, num_trees, 1, min(num_trees, spark.sparkContext.defaultParallelism)
    )
    tree_importances = tree_ids.mapInArrow(
        fit_trees, "tree bigint, shares array<double>"
    ).collect()
    broadcast_sample.destroy()
    totals = np.sum(
        [importances for _, importances in sorted(tree_importances)], axis=0
    )
    return (
        totals / totals.sum()
        if totals.any()
        else np.full(num_features, 1 / num_features)
    )


def compute_impurity_decrease(
    ranks: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each feature's Gini impurity decrease in one tree, grown level by level until no leaf can be split.

    Each node uses the best split among ``max_features`` features, sampled from those that are not constant in the node.
    """
    impurity_decrease = np.zeros(ranks.shape[1])
    rows = np.flatnonzero(weights)
    nodes = np.zeros(len(rows), np.int64)
    while len(rows):
        _, node_starts, nodes = np.unique(nodes, return_index=True, return_inverse=True)
        active_ranks = ranks[rows]
        is_non_constant = np.minimum.reduceat(
            active_ranks, node_starts
        ) < np.maximum.reduceat(active_ranks, node_starts)
        sampled_features = np.argsort(
            rng.random(is_non_constant.shape) - is_non_constant
        )[:, :max_features]
        candidates = np.take_along_axis(active_ranks, sampled_features[nodes], axis=1).T
        gains, best_candidates, thresholds = _find_best_splits(
            candidates, labels[rows], weights[rows], nodes, node_starts
        )

        split_features = sampled_features[np.arange(len(node_starts)), best_candidates]
        impurity_decrease += np.bincount(
            split_features, gains.clip(0), len(impurity_decrease)
        )
        children = 2 * nodes + (ranks[rows, split_features[nodes]] > thresholds[nodes])
        next_indices = np.flatnonzero(gains[nodes] > NO_SPLIT)
        next_indices = next_indices[np.argsort(children[next_indices], kind="stable")]
        rows = rows[next_indices]
        nodes = children[next_indices]
    return impurity_decrease


def _find_best_splits(
    candidates: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    nodes: np.ndarray,
    node_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gain, candidate index and threshold of each node's best split. Rows must be sorted by node."""
    order = np.argsort(nodes << 32 | candidates)
    values = np.take_along_axis(candidates, order, axis=1)

    def compute_split_sums(row_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.add.reduceat(row_weights, node_starts)
        return (
            totals[nodes],
            row_weights[order].cumsum(axis=1) - (totals.cumsum() - totals)[nodes],
        )

    (size, left_size), (churners, left_churners) = compute_split_sums(
        weights
    ), compute_split_sums(weights * labels)
    impurity = _weighted_gini(size, churners)
    gains = (
        impurity
        - _weighted_gini(left_size, left_churners)
        - _weighted_gini(size - left_size, churners - left_churners)
    )
    gains[
        (impurity == 0) | (left_size == size) | (values == np.roll(values, -1, axis=1))
    ] = NO_SPLIT
    split_positions = np.lexsort((-gains.max(axis=0), nodes))[node_starts]
    best_candidates = gains[:, split_positions].argmax(axis=0)
    return (
        gains[best_candidates, split_positions],
        best_candidates,
        values[best_candidates, split_positions],
    )


def _weighted_gini(size: np.ndarray, churners: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of a group multiplied by its size."""
    return 2 * churners * (size - churners) / np.maximum(size, 1)
