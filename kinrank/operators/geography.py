"""Spatial analysis of species and their relatives, and duplicate record detection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from kinrank.functions.geo import (
    CELL_COLUMNS,
    great_circle_km,
    grid_cell,
    has_valid_coordinates,
    squared_chord,
    unit_vector,
)
from kinrank.functions.keys import digest
from kinrank.operators.joins import LookupTable, lookup, filter_by_keys
from kinrank.operators.proximity import BLOCK_SIZE, Criterion, find_best_scores
from kinrank.operators.relatives import closest_relative, with_path_ids
from kinrank.operators.sightings import drop_incomplete, species_counts
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH

POSITION = ["latitude", "longitude"]
NEARBY_KM = 25.0
# Cube width in search radii. At this size, few points are close enough to a face to be replicated.
RADII_PER_CUBE = 32
DUPLICATE_TOLERANCE_DEGREES = 0.001


def filter_georeferenced_sightings(occurrences: DataFrame) -> DataFrame:
    """Return complete records with valid coordinates."""
    return drop_incomplete(occurrences).filter(has_valid_coordinates())


def relative_range_overlap(occurrences: DataFrame) -> DataFrame:
    """Compute the Jaccard overlap of one-degree cells for each matched path and its relative."""
    matched_paths = _build_matched_path_lookup(occurrences)
    cells = (
        filter_georeferenced_sightings(occurrences)
        .withColumns(grid_cell())
        .select(*PATH, *CELL_COLUMNS)
        .distinct()
    )
    cells = LookupTable.of(
        lookup(cells, matched_paths, PATH, "inner", costly=True).select(
            "path_id", "relative_id", *CELL_COLUMNS
        )
    )
    relative_cells = cells.view(
        "path_id AS relative_id", *CELL_COLUMNS, "true AS is_shared"
    )
    range_sizes = LookupTable.of(
        lookup(cells.rows, relative_cells, ["relative_id", *CELL_COLUMNS])
        .groupBy("path_id")
        .agg(expr("count(*) AS own_cells"), expr("count(is_shared) AS shared_cells"))
    )
    relative_range_sizes = range_sizes.view(
        "path_id AS relative_id", "own_cells AS relative_cells"
    )
    count_cols = ["own_cells", "relative_cells", "shared_cells"]
    return (
        lookup(matched_paths.rows, relative_range_sizes, ["relative_id"])
        .join(range_sizes.rows, "path_id", "left")
        .fillna(0, count_cols)
        .selectExpr(
            *PATH,
            "relative_species",
            *count_cols,
            "try_divide(shared_cells, own_cells + relative_cells - shared_cells) AS overlap",
        )
    )


def find_nearest_relative_sighting(
    occurrences: DataFrame, within_km: float = NEARBY_KM, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute ``distance_km`` from each georeferenced sighting to its relative's nearest sighting.

    The distance is null if it exceeds ``within_km``. Paths without a relative are excluded.
    Many sightings share coordinates, so candidate points are deduplicated before the search.
    Points are also bucketed into a 3D grid and dropped if their cube has no matching probe.

    To reduce shuffle size, a digest replaces the path columns, unit vectors are computed at
    comparison time, and distances are joined back to the records on a single numeric ID.
    """
    path_digest = digest(*PATH).alias("path")
    matched_paths = _build_matched_path_lookup(
        occurrences, keep=[path_digest, "sightings"]
    )
    georeferenced = filter_georeferenced_sightings(occurrences).select(
        "record_id", path_digest, *POSITION
    )
    sightings = materialize(
        lookup(georeferenced, matched_paths, ["path"], "inner", counted_in="sightings")
        .drop("path", "sightings")
        .withColumn("sighting", monotonically_increasing_id())
    )
    radius = math.sqrt(squared_chord(within_km))
    probes = _explode_to_cubes(sightings, "relative_id", radius, margin=0)
    points = (
        _explode_to_cubes(sightings, "path_id", radius, margin=radius)
        .drop("sighting")
        .distinct()
    )
    points = lookup(
        points, probes.select("group").distinct(), ["group"], "left_semi", costly=True
    )
    probes = probes.withColumn("best", lit(squared_chord(within_km)))
    distances = find_best_scores(
        probes, points, _nearest_point_criterion(), block_size
    ).select("sighting", great_circle_km(col("best")).alias("distance_km"))
    return sightings.join(distances, "sighting", "left").select(
        "record_id", "relative_species", "distance_km"
    )


def find_duplicate_records(
    occurrences: DataFrame,
    tolerance: float = DUPLICATE_TOLERANCE_DEGREES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return records that duplicate an earlier record, each with its earliest match.

    Duplicates come from different datasets, have the same path and ``event_time``, and differ by
    less than ``tolerance`` degrees in each coordinate. A prefilter drops most records: those whose
    path and time appear in only one dataset.
    """
    records = drop_incomplete(
        filter_georeferenced_sightings(occurrences), ["event_time"]
    ).select(
        "record_id", "dataset_id", *POSITION, digest(*PATH, "event_time").alias("group")
    )
    multi_dataset_groups = (
        records.groupBy("group")
        .agg(expr("min(dataset_id) != max(dataset_id) AS is_shared"))
        .filter("is_shared")
    )
    candidates = materialize(
        lookup(records, multi_dataset_groups, ["group"], "left_semi")
    )
    earliest_records = candidates.groupBy("group", "dataset_id", *POSITION).agg(
        expr("min(record_id) AS record_id")
    )
    probes = candidates.withColumn("best", col("record_id"))
    duplicates = find_best_scores(
        probes, earliest_records, _earliest_duplicate_criterion(tolerance), block_size
    )
    duplicates = materialize(
        duplicates.selectExpr("record_id", "dataset_id", "best AS first_record_id")
    )
    dataset_lookup = candidates.selectExpr(
        "record_id AS first_record_id", "dataset_id AS first_dataset_id"
    )
    join_keys = ["first_record_id"]
    return lookup(
        duplicates, filter_by_keys(dataset_lookup, duplicates, join_keys), join_keys
    ).select(*duplicates.columns, "first_dataset_id")


def _build_matched_path_lookup(
    occurrences: DataFrame, keep: Sequence[Column | str] = PATH
) -> LookupTable:
    """Build a lookup of paths that have a relative, which includes every path selected as one."""
    matches = closest_relative(with_path_ids(species_counts(occurrences)))
    matched_paths = matches.filter("relative_id IS NOT NULL")
    return LookupTable.of(
        matched_paths.select(*keep, "path_id", "relative_id", "relative_species")
    )


def _explode_to_cubes(
    points: DataFrame, path_col: str, radius: float, margin: float
) -> DataFrame:
    """Emit one row per point and cube within ``margin``. ``group`` hashes the path and cube."""
    cube_size = max(RADII_PER_CUBE * radius, 1e-6)
    points = points.withColumns(unit_vector())
    for axis in "xyz":
        low, high = (
            floor((col(axis) + offset) / cube_size) for offset in (-margin, margin)
        )
        points = points.withColumn(f"cube_{axis}", explode(sequence(low, high)))
    group_key = xxhash64(path_col, "cube_x", "cube_y", "cube_z").alias("group")
    return points.select(group_key, "sighting", *POSITION)


def _bounding_box_exprs(axes: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {
        f"{bound}_{axis}": (axis, f"array_{bound}(members.{bound}_{axis})")
        for axis in axes
        for bound in ("min", "max")
    }


def _axis_distance_expr(axis: str) -> str:
    """Return SQL for the distance from a probe to a member's bounding box along one axis."""
    return f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)"


def _nearest_point_criterion() -> Criterion:
    """Score by squared Euclidean distance. A block is represented by its middle point."""
    axes = ["x", "y", "z"]
    middle_member = "members[int(size(members) / 2)]"
    representative_exprs = {
        f"at_{axis}": (axis, f"{middle_member}.at_{axis}") for axis in axes
    }
    return Criterion(
        summary=representative_exprs | _bounding_box_exprs(axes),
        reached=" + ".join(f"pow(at_{axis} - {axis}, 2)" for axis in axes),
        bound=" + ".join(f"pow({_axis_distance_expr(axis)}, 2)" for axis in axes),
        witnesses=list(representative_exprs),
        derived=unit_vector(),
    )


def _earliest_duplicate_criterion(tolerance: float) -> Criterion:
    """Score by record ID.

    A block is represented by its earliest record (``first``) and the earliest from a different
    dataset (``other``), so one of the two is its earliest record outside the probe's dataset.
    """
    record_expr = "struct(record_id, dataset_id, latitude, longitude)"
    null_record_expr = f"if(false, {record_expr}, NULL)"
    first_expr = "array_min(members.first)"
    other_expr = f"""transform(array({first_expr}), earliest -> array_min(filter(
        concat(members.first, members.other), it -> it.dataset_id != earliest.dataset_id)))[0]"""

    def cross_dataset_expr(field: str) -> str:
        return f"if(first.dataset_id != dataset_id, first.{field}, other.{field})"

    is_close = " AND ".join(
        f"abs({cross_dataset_expr(axis)} - {axis}) < {tolerance!r}D"
        for axis in POSITION
    )
    is_bbox_close = " AND ".join(
        f"{_axis_distance_expr(axis)} < {tolerance!r}D" for axis in POSITION
    )
    representative_exprs = {
        "first": (record_expr, first_expr),
        "other": (null_record_expr, other_expr),
    }
    return Criterion(
        summary=representative_exprs | _bounding_box_exprs(POSITION),
        reached=f"if({is_close}, {cross_dataset_expr('record_id')}, NULL)",
        bound=f"if({is_bbox_close}, {cross_dataset_expr('record_id')}, NULL)",
        witnesses=list(representative_exprs),
    )
