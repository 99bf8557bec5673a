"""Batched k-means across multiple values of k and initializations, with Euclidean silhouette scores.

MLlib fits one k and one seed at a time, so nine values of k with ten initializations each cost thousands of scans.
Its silhouette also uses squared distances. Here all runs share every scan: each is initialized from a small weighted
sample, then iterated on the full dataset until convergence.
"""

import warnings
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

from holdfast.functions.sql import double, quoted, sql_struct
from holdfast.operators.frames import as_matrix, cached, spread
from holdfast.operators.sampling import SEED

SEEDING_POINTS = 8192
MAX_ITERATIONS = 300
MIN_ANCHORS_TO_CALIBRATE = 100

# Convergence threshold: the maximum distance between any center and the mean of its assigned points.
TOLERANCE = 0.01
SEEDING_TOLERANCE = 0.001

_DISTANCES_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster centers, with the count, sum of squared distances and mean of the points assigned to each."""

    centers: np.ndarray
    sizes: np.ndarray
    scatter: np.ndarray
    means: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.scatter.sum())

    @property
    def shift(self) -> float:
        """The maximum distance any center would move in the next k-means iteration."""
        return float(np.linalg.norm(self.means - self.centers, axis=1).max())


@dataclass(frozen=True)
class PackedPoints:
    """Points packed into binary matrix ``blocks``. Each row ends with a random value used for sampling."""

    blocks: DataFrame
    dimensions: int

    def sum(
        self, statistic: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum the ``size`` values that ``statistic`` returns per block, first within and then across partitions."""
        dimensions = self.dimensions

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for x, _ in _unpack_blocks(batches, dimensions):
                total += statistic(x).ravel()
            yield pa.record_batch({"slot": np.arange(size), "amount": total})

        sums = (
            self.blocks.mapInArrow(sum_partition, "slot bigint, amount double")
            .groupBy("slot")
            .sum("amount")
            .toArrow()
        )
        return np.bincount(
            np.asarray(sums.column(0)), np.asarray(sums.column(1)), minlength=size
        )

    def sample(
        self, clustering: ClusteringResult, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample about ``size`` points per cluster and return them with inverse probability weights.

        Points far from their center are oversampled so that outliers are not missed (Bachem, Lucic and Krause, 2018).
        """
        dimensions = self.dimensions

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for x, random_values in _unpack_blocks(batches, dimensions):
                labels, squared_distance = _find_nearest_centers(x, clustering.centers)
                importance = 1 / clustering.sizes[
                    labels
                ] + squared_distance / np.maximum(clustering.scatter[labels], 1e-30)
                probability = np.minimum(size * importance / 2, 1)
                if (is_sampled := random_values < probability).any():
                    yield _pack_block(np.column_stack([x, 1 / probability])[is_sampled])

        sample_bytes = b"".join(
            row.block
            for row in self.blocks.mapInArrow(
                sample_partition, self.blocks.schema
            ).collect()
        )
        rows = np.frombuffer(sample_bytes).reshape(-1, dimensions + 1)
        rows = np.asfortranarray(rows[np.lexsort(rows.T[::-1])])
        return rows[:, :-1], rows[:, -1]


@contextmanager
def packed_points(
    df: DataFrame, columns: Sequence[str], seed: int = SEED
) -> Iterator[PackedPoints]:
    """Pack non-null ``columns`` into ``PackedPoints`` on the executors and cache them until the context exits."""
    points = spread(df.select(*map(quoted, columns), rand(seed).alias("_draw")))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_block(as_matrix(batch, batch.schema.names)) for batch in batches)

    with cached(points.mapInArrow(pack_partition, "block binary")) as blocks:
        yield PackedPoints(blocks, len(columns))


def _pack_block(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [matrix.tobytes()]})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in (block for batch in batches for block in batch.column("block")):
        rows = np.asfortranarray(
            np.frombuffer(block.as_buffer()).reshape(-1, dimensions + 1)
        )
        yield rows[:, :-1], rows[:, -1]


def nearest_center(columns: Sequence[str], centers: Sequence[Sequence[float]]) -> str:
    """Return a SQL struct expression with the nearest center's ``squared_distance`` and 0-based index, ``place``.

    Ties go to the lowest index.
    """

    def build_candidate_expr(place: int, center: Sequence[float]) -> str:
        diffs = [
            f"({quoted(column)} - {double(value)})"
            for column, value in zip(columns, center, strict=True)
        ]
        return sql_struct(
            squared_distance=" + ".join(f"{diff} * {diff}" for diff in diffs),
            place=str(place),
        )

    return f"array_min(array({', '.join(build_candidate_expr(index, center) for index, center in enumerate(centers))}))"


def fit_kmeans(
    points: PackedPoints,
    cluster_counts: Sequence[int],
    n_init: int = 10,
    seed: int = SEED,
) -> dict[int, ClusteringResult]:
    """Fit k-means++ to standardized ``points`` and return the best of ``n_init`` runs for each cluster count.

    Clusters are sorted by center. Fewer than k are returned only if there are too few distinct points.
    """
    (global_stats,) = measure(points, [np.zeros((1, points.dimensions))])
    if not global_stats.sizes.any():
        raise ValueError("There are no rows to cluster")
    runs = [(k, init_index) for k in cluster_counts for init_index in range(n_init)]
    fits = dict(
        zip(
            runs, measure(points, _initialize_centers(points, global_stats, runs, seed))
        )
    )
    for iteration in range(MAX_ITERATIONS + 1):
        unconverged = [run for run, fit in fits.items() if fit.shift > TOLERANCE]
        if not unconverged:
            break
        if iteration == MAX_ITERATIONS:
            warnings.warn(
                f"{len(unconverged)} k-means runs had not converged after {iteration} iterations",
                stacklevel=2,
            )
            break
        fits.update(
            zip(unconverged, measure(points, [fits[run].means for run in unconverged]))
        )
    fits_by_k = {
        k: [fits[k, init_index] for init_index in range(n_init)] for k in cluster_counts
    }
    return {
        k: _sort_clusters(min(candidates, key=lambda fit: fit.inertia))
        for k, candidates in fits_by_k.items()
    }


def measure(
    points: PackedPoints, candidates: Sequence[np.ndarray]
) -> list[ClusteringResult]:
    """Assign points and compute cluster statistics for each candidate set of centers in a single scan."""
    offsets = np.cumsum([len(centers) for centers in candidates])
    width = points.dimensions + 2
    totals = points.sum(
        lambda x: np.vstack([_totals(x, 1.0, c) for c in candidates]),
        offsets[-1] * width,
    )
    return [
        _build_clustering_result(c, sums)
        for c, sums in zip(
            candidates, np.split(totals.reshape(-1, width), offsets[:-1])
        )
    ]


def compute_silhouette_sums(
    points: PackedPoints,
    clusterings: Sequence[ClusteringResult],
    anchors_per_cluster: int,
) -> list[np.ndarray]:
    """Return the per-cluster sums of Euclidean silhouette scores for each clustering (Rousseeuw, 1987).

    Every point is scored against a weighted sample of anchor points rather than all other points, so the cost is
    linear. The error in a cluster's mean score is about ``0.05 / sqrt(anchors_per_cluster)``.
    """
    anchors, weights = points.sample(
        max(clusterings, key=lambda c: len(c.centers)), anchors_per_cluster
    )
    # Add each center with negligible weight as a fallback for small clusters that the sample missed.
    centers = np.vstack([clustering.centers for clustering in clusterings])
    anchors, weights = np.vstack([anchors, centers]), np.append(
        weights, np.full(len(centers), 1e-9)
    )
    anchor_weights = np.vstack(
        [_calibrate_anchor_weights(anchors, weights, c) for c in clusterings]
    ).T.astype(np.float32)
    offsets = np.cumsum([len(clustering.centers) for clustering in clusterings])[:-1]

    def compute_block_sums(x: np.ndarray) -> np.ndarray:
        distances = np.split(
            _compute_mean_distances(x, anchors, anchor_weights), offsets, axis=1
        )
        return np.concatenate(
            [_sum_block_silhouettes(x, c, d) for c, d in zip(clusterings, distances)]
        )

    return np.split(points.sum(compute_block_sums, len(centers)), offsets)


def _calibrate_anchor_weights(
    anchors: np.ndarray, weights: np.ndarray, clustering: ClusteringResult
) -> np.ndarray:
    """Return the normalized anchor weights for each cluster.

    Weights are calibrated to reproduce the cluster's exact mean and scatter, which removes most of the sampling error
    (Deville and Sarndal, 1992).
    """
    labels, squared_distance = _find_nearest_centers(anchors, clustering.centers)
    covariates = np.column_stack([np.ones(len(anchors)), squared_distance, anchors])
    anchor_weights = _build_membership_matrix(labels, len(clustering.centers)) * weights
    anchor_weights /= np.maximum(anchor_weights.sum(axis=1, keepdims=True), 1e-30)
    for cluster_weights, size, scatter, mean in zip(
        anchor_weights, clustering.sizes, clustering.scatter, clustering.means
    ):
        if np.count_nonzero(cluster_weights) >= MIN_ANCHORS_TO_CALIBRATE:
            residual = (
                np.array([1, scatter / size, *mean]) - cluster_weights @ covariates
            )
            cluster_weights *= (
                1
                + covariates
                @ np.linalg.lstsq(
                    covariates.T * cluster_weights @ covariates, residual, rcond=1e-9
                )[0]
            )
    return anchor_weights


def _initialize_centers(
    points: PackedPoints,
    whole: ClusteringResult,
    runs: Sequence[tuple[int, int]],
    seed: int,
) -> list[np.ndarray]:
    """Compute initial centers for each ``(k, init_index)`` run, distributing the runs across executors."""
    x, weights = points.sample(whole, SEEDING_POINTS)

    def initialize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id in (
            run_id for batch in batches for run_id in batch.column("id").to_pylist()
        ):
            centers = _fit_initial_centers(
                x,
                weights,
                runs[run_id][0],
                np.random.default_rng([seed, *runs[run_id]]),
            )
            yield pa.record_batch({"run": [run_id], "centers": [centers.ravel()]})

    centers_df = points.blocks.sparkSession.range(len(runs)).mapInArrow(
        initialize_runs, "run bigint, centers array<double>"
    )
    return [
        np.reshape(row.centers, (-1, x.shape[1]))
        for row in sorted(centers_df.collect())
    ]


def _fit_initial_centers(
    x: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centers, sampling_weights = x[:0], weights
    while len(centers) < n_clusters and sampling_weights.any():
        centers = np.vstack(
            [
                centers,
                x[rng.choice(len(x), p=sampling_weights / sampling_weights.sum())],
            ]
        )
        weighted_sq_distances = weights * np.square(x - centers[-1]).sum(axis=1)
        sampling_weights = (
            weighted_sq_distances
            if len(centers) == 1
            else np.minimum(sampling_weights, weighted_sq_distances)
        )
    for _ in range(MAX_ITERATIONS):
        clustering = _build_clustering_result(centers, _totals(x, weights, centers))
        centers = clustering.means
        if clustering.shift <= SEEDING_TOLERANCE:
            break
    return centers


def _find_nearest_centers(
    x: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance. Ties go to the lowest index."""
    partial_distances = -2 * centers @ x.T + np.square(centers).sum(
        axis=1, keepdims=True
    )
    minima = partial_distances.min(axis=0)
    # Equivalent to argmin, in a form that NumPy vectorizes across points.
    labels = len(centers) - (
        (partial_distances == minima)
        * np.arange(len(centers), 0, -1, dtype=np.int16)[:, None]
    ).max(axis=0)
    return labels, np.maximum(minima + np.einsum("ij,ij->i", x, x), 0)


def _build_membership_matrix(place: np.ndarray, n_clusters: int) -> np.ndarray:
    return place == np.arange(n_clusters, dtype=place.dtype)[:, None]


def _totals(
    x: np.ndarray, weights: np.ndarray | float, centers: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of squared distances and coordinates."""
    labels, squared_distance = _find_nearest_centers(x, centers)
    membership = _build_membership_matrix(labels, len(centers)) * weights
    return np.column_stack(
        [membership.sum(axis=1), membership @ squared_distance, membership @ x]
    )


def _build_clustering_result(
    centers: np.ndarray, totals: np.ndarray
) -> ClusteringResult:
    sizes = totals[:, :1]
    means = np.divide(totals[:, 2:], sizes, out=centers.astype(float), where=sizes > 0)
    return ClusteringResult(centers, totals[:, 0], totals[:, 1], means)


def _sort_clusters(fit: ClusteringResult) -> ClusteringResult:
    nonempty_indices = [
        index for index in np.lexsort(fit.centers.T[::-1]) if fit.sizes[index]
    ]
    return ClusteringResult(
        fit.centers[nonempty_indices],
        fit.sizes[nonempty_indices],
        fit.scatter[nonempty_indices],
        fit.means[nonempty_indices],
    )


def _compute_mean_distances(
    x: np.ndarray, anchors: np.ndarray, anchor_weights: np.ndarray
) -> np.ndarray:
    """Compute each point's weighted mean distance to each cluster's anchors, in blocks that fit in the CPU cache."""
    left = np.column_stack([x, np.square(x).sum(axis=1), np.ones(len(x))]).astype(
        np.float32
    )
    right = np.vstack(
        [-2 * anchors.T, np.ones(len(anchors)), np.square(anchors).sum(axis=1)]
    ).astype(np.float32)
    means = np.empty((len(x), anchor_weights.shape[1]))
    block_size = max(_DISTANCES_PER_BLOCK // len(anchors), 32)
    for start in range(0, len(x), block_size):
        block = left[start : start + block_size] @ right
        means[start : start + block_size] = (
            np.sqrt(np.abs(block, out=block), out=block) @ anchor_weights
        )
    return means


def _sum_block_silhouettes(
    x: np.ndarray, clustering: ClusteringResult, distances: np.ndarray
) -> np.ndarray:
    labels = _find_nearest_centers(x, clustering.centers)[0]
    membership = _build_membership_matrix(labels, len(clustering.centers)).T
    size = clustering.sizes[labels]
    intra_distance = distances[membership] * size / np.maximum(size - 1, 1)
    inter_distance = np.where(
        membership | (clustering.sizes == 0), np.inf, distances
    ).min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (size > 1) & (denominator > 0) & np.isfinite(denominator)
    return (
        np.divide(
            inter_distance - intra_distance,
            denominator,
            out=np.zeros(len(x)),
            where=is_defined,
        )
        @ membership
    )
