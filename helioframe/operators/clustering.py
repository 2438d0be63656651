"""K-means clustering with grid-based initialization to reduce the number of passes over the data.

With random initialization, k-means needs dozens of passes and can converge to a poor local optimum. This module
pre-aggregates the points into a coarse grid, runs multiple initializations on the grid cells, and refines only the
best one on the full dataset. Points should have zero mean and unit variance, and at most about four dimensions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.numeric import clamp

# Cells are half a unit wide near the mean and widen outwards; each axis has 2 * _GRID_EXTENT + 1 cells.
_GRID_EXTENT = 9
_NUM_INITIALIZATIONS = 16
_ITERATIONS_PER_INIT = 50
_SAME_POINT_TOLERANCE = 1e-24


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the centres used for assignment, the cluster means and the within-cluster sum of squares."""

    centres: np.ndarray
    means: np.ndarray
    cost: float


def k_means(
    points: DataFrame, num_clusters: int, tolerance: float = 0.002, seed: int = 0
) -> Clustering:
    """Run k-means until another iteration would reduce the cost by less than the relative ``tolerance``.

    ``points`` must be non-empty, and every column is a coordinate. Fewer than ``num_clusters`` clusters are returned
    only if there are too few distinct points.
    """
    current = _assign_clusters(
        points, _initialize_centres(points, num_clusters, np.random.default_rng(seed))
    )
    while True:
        new_centre = (
            _farthest_point(points, current.means)
            if len(current.means) < num_clusters
            else None
        )
        refined = _assign_clusters(
            points,
            (
                current.means
                if new_centre is None
                else np.vstack([current.means, new_centre])
            ),
        )
        if (
            new_centre is None
            and refined.cost >= (1 - tolerance) * current.cost - _SAME_POINT_TOLERANCE
        ):
            return current
        current = refined


def nearest_centre(coordinates: Sequence[Column], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each point."""
    distances = _squared_distances(coordinates, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(coordinates: Sequence[Column], centres: np.ndarray) -> Column:
    deltas_by_centre = (
        [value - centre_value for value, centre_value in zip(coordinates, centre)]
        for centre in centres.tolist()
    )
    return F.array(
        *(sum(delta * delta for delta in deltas) for deltas in deltas_by_centre)
    )


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> Clustering:
    """Assign each point to its nearest centre in a single pass, dropping empty clusters."""
    coordinates = [F.col(name) for name in points.columns]
    cluster_stats = points.groupBy(nearest_centre(coordinates, centres)).agg(
        F.array(*map(F.avg, coordinates)),
        F.count("*") * sum(map(F.var_pop, coordinates)),
    )
    cluster_ids, means, costs = zip(*sorted(cluster_stats.collect()))
    return Clustering(centres[list(cluster_ids)], np.array(means), sum(costs))


def _farthest_point(points: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    distance = F.array_min(
        _squared_distances([F.col(name) for name in points.columns], centres)
    )
    farthest = (
        points.where(distance > _SAME_POINT_TOLERANCE)
        .orderBy(distance.desc(), *points.columns)
        .first()
    )
    return None if farthest is None else np.array(farthest)


def _initialize_centres(
    points: DataFrame, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    cell_keys = [
        clamp(F.floor(2 * F.asinh(name)), -_GRID_EXTENT, _GRID_EXTENT)
        for name in points.columns
    ]
    grid = points.groupBy(*cell_keys).agg(
        F.array(*map(F.avg, points.columns)).alias("mean"), F.count("*").alias("rows")
    )
    cell_means, weights = map(
        np.array, zip(*sorted(grid.select("mean", "rows").collect()))
    )
    candidates = (
        _cluster_cells(cell_means, weights, num_clusters, rng)
        for _ in range(_NUM_INITIALIZATIONS)
    )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _cluster_cells(
    cell_means: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid cells and return the cost and centres."""

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = cell_means[:0], weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * compute_squared_distances(centres).min(axis=1)

    for _ in range(_ITERATIONS_PER_INIT):
        assignments = compute_squared_distances(centres).argmin(axis=1)
        membership = (assignments == np.unique(assignments)[:, None]) * weights
        previous_centres, centres = centres, membership @ cell_means / membership.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous_centres, centres):
            break
    return weights @ compute_squared_distances(centres).min(axis=1), centres
