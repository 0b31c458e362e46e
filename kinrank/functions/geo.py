"""Geospatial expressions over the ``latitude`` and ``longitude`` columns, in degrees."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, least, lit, sqrt

EARTH_RADIUS_KM = 6371.0
CELL_COLUMNS = ["cell_latitude", "cell_longitude"]

# 26 bits per axis give sub-metre resolution.
CURVE_BITS = 26
# Spark evaluates ``aggregate`` without codegen, so process several bits per iteration.
BITS_PER_STEP = 4

# Hilbert curve state table, indexed by orientation and then quadrant (south-west, north-west,
# south-east, north-east). Each entry is (visit order, next orientation).
HILBERT_TRANSITIONS = [
    [(0, 1), (1, 0), (3, 3), (2, 0)],
    [(0, 0), (3, 2), (1, 1), (2, 1)],
    [(2, 2), (3, 1), (1, 2), (0, 3)],
    [(2, 3), (1, 3), (3, 0), (0, 2)],
]


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that the coordinates are in range and not (0, 0), the missing-location sentinel."""
    return expr(f"""{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180
            AND NOT ({latitude} = 0 AND {longitude} = 0)""")


def grid_cell(cells_per_degree: int = 1) -> dict[str, Column]:
    """Return the ``CELL_COLUMNS`` expressions: each coordinate floored to its grid cell index."""
    return {
        f"cell_{axis}": expr(f"int(floor({axis} * {cells_per_degree}))")
        for axis in ("latitude", "longitude")
    }


def unit_vector() -> dict[str, Column]:
    """Return the unit vector ``x``, ``y``, ``z``, avoiding antimeridian and pole edge cases."""
    return {
        "x": expr("cos(radians(latitude)) * cos(radians(longitude))"),
        "y": expr("cos(radians(latitude)) * sin(radians(longitude))"),
        "z": expr("sin(radians(latitude))"),
    }


def squared_chord(distance_km: float) -> float:
    """Convert a great-circle distance to a squared chord length on the unit sphere."""
    return (2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2


def great_circle_km(chord_squared: Column) -> Column:
    """Return the great-circle distance in kilometres. Inverse of :func:`squared_chord`."""
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(chord_squared) / 2, lit(1.0)))


def hilbert_index() -> Column:
    """Return the Hilbert curve index of the coordinates, which preserves spatial locality.

    Each iteration uses the next bits of both coordinates to select a subcell, then appends that
    subcell's curve offset to the index. The two lowest bits of the accumulator hold the curve's
    current orientation.
    """
    grid_size = 2**BITS_PER_STEP

    def extract_bits(column: str) -> str:
        return f"(shiftright(int(({column} + 180) * {2**CURVE_BITS / 361}D), step) & {grid_size - 1})"

    transitions = tuple(
        _hilbert_transition(*key)
        for key in product(range(4), range(grid_size), range(grid_size))
    )
    lookup_index = f"(int(code % 4) * {grid_size} + {extract_bits('longitude')}) * {grid_size} + {extract_bits('latitude')}"
    merge_expr = f"code DIV 4 * {4 * grid_size**2} + array{transitions}[{lookup_index}]"
    shifts = tuple(reversed(range(0, CURVE_BITS, BITS_PER_STEP)))
    return expr(f"aggregate(array{shifts}, 0L, (code, step) -> {merge_expr}) DIV 4")


def _hilbert_transition(orientation: int, x: int, y: int) -> int:
    """Encode a subcell's curve offset and next orientation as ``4 * offset + orientation``."""
    offset = 0
    for bit in reversed(range(BITS_PER_STEP)):
        quadrant = 2 * (x >> bit & 1) + (y >> bit & 1)
        visit_order, orientation = HILBERT_TRANSITIONS[orientation][quadrant]
        offset = 4 * offset + visit_order
    return 4 * offset + orientation
