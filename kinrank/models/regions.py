"""Cluster one-degree cells into natural regions by their taxonomic family composition."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, from_json, lit, to_json, xxhash64
from pyspark.sql.types import StructType

from kinrank.functions.geo import CELL_COLUMNS, grid_cell
from kinrank.models.kmeans import find_best_clustering
from kinrank.operators.geography import filter_georeferenced_sightings
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.ranking import with_row_index
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import RANKS

FAMILY_COLUMNS = RANKS[:5]

# The global grid has about 65,000 cells, too few for one run to saturate a Spark cluster.
PARALLEL_RUNS = 5


def cluster_regions(
    occurrences: DataFrame,
    regions: int = 8,
    min_sightings: int = 20,
    restarts: int = 10,
) -> DataFrame:
    """Assign a ``region_no`` to each cell with at least ``min_sightings``, using k-means.

    A cell's feature vector (profile) holds each family's share of its sightings. Of several seeded
    runs, the one with the lowest inertia is kept. Spark's k-means is used only for initialization,
    because each iteration would collect centroids to the driver, and their size grows with the
    number of families.
    """
    counts = materialize(
        filter_georeferenced_sightings(occurrences)
        .withColumns(grid_cell())
        .groupBy(*CELL_COLUMNS, *FAMILY_COLUMNS)
        .agg(expr("count(*) AS seen"))
    )
    cells = counts.groupBy(CELL_COLUMNS).agg(expr("sum(seen) AS sightings"))
    cells = LookupTable.of(cells.filter(col("sightings") >= min_sightings))
    if not cells.size:
        return cells.rows.withColumn("region_no", lit(1))
    shares = lookup(counts, cells, CELL_COLUMNS, "inner").withColumn(
        "share", expr("seen / sightings")
    )
    families = with_row_index(
        shares.select(FAMILY_COLUMNS).distinct(), FAMILY_COLUMNS, into="dimension"
    )
    families = LookupTable.of(families, dimensions=count("*"))
    shares = lookup(shares, families, FAMILY_COLUMNS, costly=True)
    shares = materialize(
        shares.select(*CELL_COLUMNS, "sightings", "dimension", "share")
    )
    profiles = materialize(_build_profile_vectors(shares, families.totals.dimensions))
    # Spark's k-means fails if k exceeds the number of distinct points.
    n_clusters = min(regions, profiles.select(xxhash64("profile")).distinct().count())
    if n_clusters == 1:
        return cells.rows.withColumn("region_no", lit(1))

    @inheritable_thread_target(occurrences.sparkSession)
    def initialize_labels(seed: int) -> np.ndarray:
        model = KMeans(k=n_clusters, seed=seed, maxIter=0, featuresCol="profile").fit(
            profiles
        )
        assignments = model.transform(profiles).select(*CELL_COLUMNS, "prediction")
        return np.array([cell.prediction for cell in sorted(assignments.collect())])

    with ThreadPoolExecutor(PARALLEL_RUNS) as pool:
        initial_labels = list(pool.map(initialize_labels, range(restarts)))
    points = LookupTable.of(with_row_index(cells.rows, CELL_COLUMNS, into="point"))
    entries = lookup(shares, points, CELL_COLUMNS).selectExpr(
        "point", "dimension", "share AS value"
    )
    labels = find_best_clustering(materialize(entries), initial_labels)
    point_regions = occurrences.sparkSession.createDataFrame(
        [(point, int(label) + 1) for point, label in enumerate(labels)],
        "point long, region_no int",
    )
    return points.rows.join(point_regions, "point").drop("point")


def _build_profile_vectors(shares: DataFrame, size: int) -> DataFrame:
    """Build one sparse vector per cell, with a dimension per family.

    Rows are sorted within partitions because seeded runs depend on a deterministic order.
    """
    return (
        shares.groupBy(*CELL_COLUMNS, "sightings")
        .agg(expr("sort_array(collect_list(struct(dimension, share))) AS parts"))
        .withColumn("profile", _sparse_vector(size, "parts.dimension", "parts.share"))
        .drop("parts")
        .sortWithinPartitions(CELL_COLUMNS)
    )


def _sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse vector column via JSON, since Spark SQL has no function to construct one."""
    fields = (
        f"0 AS type, {size} AS size, {indices_col} AS indices, {values_col} AS values"
    )
    vector_json = to_json(expr(f"struct(struct({fields}) AS vector)"))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
