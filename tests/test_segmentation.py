"""Test clustering, silhouette scores and PCA against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from holdfast.customers import KEY_COLUMN, NUMERIC_FEATURES
from holdfast.operators import clustering
from holdfast.queries import segmentation
from holdfast.queries.ingestion_sql import LOAD_CUSTOMER_FILES, READ_CUSTOMER_FILES
from holdfast.queries.segmentation_sql import STANDARDIZED_FEATURES
from tests.support import run_sql, to_pandas


def read_standardized_features(data_dir: str) -> np.ndarray:
    return (
        run_sql(data_dir, f"{STANDARDIZED_FEATURES} ORDER BY {KEY_COLUMN}")
        .to_pandas()[list(NUMERIC_FEATURES)]
        .to_numpy()
    )


def read_saved_centers(data_dir: str) -> np.ndarray:
    return (
        run_sql(data_dir, "FROM segment_centers ORDER BY segment_id")
        .to_pandas()[list(NUMERIC_FEATURES)]
        .to_numpy()
    )


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(
        (x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0
    )


def cluster_means(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([x[labels == label].mean(axis=0) for label in np.unique(labels)])


def best_inertia(x: np.ndarray, k: int) -> float:
    """Run k-means to convergence ten times and return the lowest inertia."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(10):
        labels = squared_distances(x, rng.choice(x, k, replace=False)).argmin(axis=1)
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            distances = squared_distances(x, cluster_means(x, labels))
            labels, previous_labels = distances.argmin(axis=1), labels
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def exact_silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    distance_sums = np.vstack(
        [
            np.sqrt(squared_distances(block, x)) @ membership
            for block in np.array_split(x, len(x) // 500 + 1)
        ]
    )
    cluster_sizes = membership @ membership.sum(axis=0)
    intra_distance = distance_sums[membership] / np.maximum(cluster_sizes - 1, 1)
    inter_distance = np.where(
        membership, np.inf, distance_sums / membership.sum(axis=0)
    ).min(axis=1)
    return np.where(
        cluster_sizes > 1,
        (inter_distance - intra_distance) / np.maximum(intra_distance, inter_distance),
        0,
    )


def test_kmeans_converges_on_all_rows_from_a_small_seeding_sample(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(clustering, "SEEDING_POINTS", 2000)
    x = read_standardized_features(medium_dir)
    result = to_pandas(segmentation.kmeans_segments(spark, medium_dir), KEY_COLUMN)
    labels = result.segment_id.to_numpy()
    centroid_distances = np.linalg.norm(x - cluster_means(x, labels)[labels], axis=1)
    assert set(labels) == set(range(5))
    np.testing.assert_allclose(
        np.sqrt(result.squared_distance), centroid_distances, atol=clustering.TOLERANCE
    )
    assert result.squared_distance.sum() <= 1.03 * best_inertia(x, 5)


def test_cluster_count_search_matches_reference_inertia_and_maximizes_silhouette(
    spark, odd_dir
):
    x = read_standardized_features(odd_dir)
    result = to_pandas(segmentation.choose_cluster_count(spark, odd_dir), "k")
    assert result.k.tolist() == list(range(2, 11)) and set(result.customers) == {len(x)}
    np.testing.assert_allclose(
        result.inertia, [best_inertia(x, k) for k in result.k], rtol=0.05
    )
    assert result.index[result.is_best].tolist() == [result.silhouette.idxmax()]


def test_silhouettes_of_saved_segments(spark, medium_dir):
    x = read_standardized_features(medium_dir)
    labels = squared_distances(x, read_saved_centers(medium_dir)).argmin(axis=1)
    result = to_pandas(segmentation.segment_silhouette(spark, medium_dir), "segment_id")
    assert result.customers.tolist() == np.bincount(labels).tolist()
    np.testing.assert_allclose(
        result.silhouette,
        cluster_means(exact_silhouettes(x, labels), labels),
        atol=0.02,
    )


def test_pca_projection_matches_svd(spark, odd_dir):
    x = read_standardized_features(odd_dir)
    _, singular_values, components = np.linalg.svd(x, full_matrices=False)
    basis = np.array(
        [component * np.sign(max(component, key=abs)) for component in components[:2]]
    ).T
    result = to_pandas(
        segmentation.pca_projection(spark, odd_dir), "point_type", "point_id"
    )
    np.testing.assert_allclose(
        result[["pc1", "pc2"]],
        np.vstack([read_saved_centers(odd_dir), x]) @ basis,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        [result.pc1_ratio[0], result.pc2_ratio[0]],
        singular_values[:2] ** 2 / sum(singular_values**2),
    )
