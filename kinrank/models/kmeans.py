"""Lloyd's k-means for a bounded number of sparse points with any number of dimensions.

Centroids grow with the number of dimensions, so they are never built in full. Squared distances
are additive over dimensions, so the data is partitioned by dimension: each task computes its slice
of every centroid and emits partial distances. The driver collects only assignments and costs.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

# Pickle this module by value, so executors need only NumPy installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_BLOCK = 100_000


def find_best_clustering(
    entries: DataFrame, initial_labels: list[np.ndarray], max_iter: int = 100
) -> np.ndarray:
    """Run k-means from several initializations at once and return the lowest-inertia labels.

    Args:
        entries: Materialized rows of zero-based ``point`` and ``dimension`` indices and ``value``.
        initial_labels: The initial cluster assignments for each run.
        max_iter: Maximum iterations per run. A run stops early once no assignment changes.
    """
    n_blocks = math.ceil(entries.count() / ENTRIES_PER_BLOCK)
    n_partitions = min(n_blocks, entries.sparkSession.sparkContext.defaultParallelism)
    blocks = (
        entries.groupBy(col("dimension") % n_blocks)
        .agg(
            expr("sort_array(collect_list(struct(dimension, point, value))) AS entries")
        )
        .select("entries.dimension", "entries.point", "entries.value")
        .repartition(n_blocks)
        .rdd.map(_unpack_block)
        .coalesce(n_partitions)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    active_runs = {
        run: init == np.arange(init.max() + 1)[:, None]
        for run, init in enumerate(initial_labels)
    }
    results = {}
    try:
        for _ in range(max_iter):
            partial_distances = blocks.flatMap(
                partial(_partial_distances, runs=active_runs)
            )
            distances = partial_distances.reduceByKey(
                np.add, min(n_partitions, len(active_runs))
            )
            for run, (cost, labels) in distances.mapValues(_assign_clusters).collect():
                # Round the cost so that ties are broken by run order, not floating-point noise.
                results[run] = (round(cost, 9), run, labels)
                old_masks = active_runs.pop(run)
                new_masks = labels == np.arange(len(old_masks))[:, None]
                # An empty cluster keeps its previous centroid.
                new_masks = np.where(
                    new_masks.any(axis=1, keepdims=True), new_masks, old_masks
                )
                if (new_masks != old_masks).any():
                    active_runs[run] = new_masks
            if not active_runs:
                break
    finally:
        blocks.unpersist()
    return min(results.values())[2]


def _unpack_block(row: Row) -> tuple[np.ndarray, ...]:
    _, dimensions = np.unique(row.dimension, return_inverse=True)
    return dimensions, np.array(row.point), np.array(row.value)


def _partial_distances(
    block: tuple[np.ndarray, ...], runs: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield this block's contribution to the squared centroid-to-point distances of each run."""
    dimensions, points, values = block
    for run, cluster_masks in runs.items():
        squared_norms = np.bincount(points, values * values, cluster_masks.shape[1])
        distances = np.full(cluster_masks.shape, np.inf)
        for cluster in np.flatnonzero(cluster_masks.any(axis=1)):
            members = cluster_masks[cluster]
            centroid = np.bincount(dimensions, values * members[points]) / members.sum()
            dot_products = np.bincount(
                points, values * centroid[dimensions], len(members)
            )
            distances[cluster] = (
                squared_norms - 2 * dot_products + (centroid * centroid).sum()
            )
        yield run, distances


def _assign_clusters(distances: np.ndarray) -> tuple[float, np.ndarray]:
    labels = distances.argmin(axis=0).astype(np.min_scalar_type(len(distances)))
    return float(distances.min(axis=0).sum()), labels
