"""Validate coordinates against the spatial distribution of records from the same country.

No boundary data is needed: a country's *core* cells are the five-degree grid cells that each hold
at least ``CORE_PERCENT`` percent of its records. A point passes if it is in or adjacent to one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, col, expr, lit, when

from kinrank.functions.geo import has_valid_coordinates
from kinrank.operators.joins import lookup

CELL_DEGREES = 5
CELLS_AROUND_GLOBE = 360 // CELL_DEGREES
CORE_PERCENT = 1
UNKNOWN_COUNTRY = "ZZ"

# SQL expressions for a usable record's corrected latitude and longitude, keyed by verdict.
COORDINATE_TRANSFORMS = {
    "ok": ("latitude", "longitude"),
    "swapped": ("longitude", "latitude"),
    "mirrored": ("-latitude", "longitude"),
}


def screen_coordinates(occurrences: DataFrame) -> DataFrame:
    """Add a ``verdict``, and ``clean_latitude`` and ``clean_longitude`` if the record is usable.

    The usable verdicts are ``ok``, ``swapped`` and ``mirrored`` (both corrected), and ``unchecked``
    (unknown country). The others are ``missing``, ``zero``, ``outlier`` and ``out_of_range``.
    """
    verdict = (
        when(expr("isnan(latitude) OR latitude IS NULL"), "missing")
        .when(expr("isnan(longitude) OR longitude IS NULL"), "missing")
        .when(expr("latitude = 0 AND longitude = 0"), "zero")
        .when(has_valid_coordinates() & ~_has_country(), "unchecked")
    )
    clean_coords = when(col("verdict") == "unchecked", array("latitude", "longitude"))
    for name, point in COORDINATE_TRANSFORMS.items():
        in_country = array_contains(
            "home_cells", when(has_valid_coordinates(*point), _cell_id(*point))
        )
        verdict = verdict.when(in_country, name)
        clean_coords = clean_coords.when(
            col("verdict") == name, array(*map(expr, point))
        )
    return (
        lookup(occurrences, _get_country_cells(occurrences), ["country_code"])
        .withColumn(
            "verdict",
            verdict.when(has_valid_coordinates(), "outlier").otherwise("out_of_range"),
        )
        .withColumns(
            {"clean_latitude": clean_coords[0], "clean_longitude": clean_coords[1]}
        )
        .drop("home_cells")
    )


def _get_country_cells(occurrences: DataFrame) -> DataFrame:
    """Collect each country's core cells and their neighbors. The grid has under 3,000 cells."""
    row = f"cell DIV {CELLS_AROUND_GLOBE} + north"
    neighbor_cell = (
        f"int(({row}) * {CELLS_AROUND_GLOBE} + pmod(cell + east, {CELLS_AROUND_GLOBE}))"
    )
    return (
        occurrences.filter(has_valid_coordinates() & _has_country())
        .groupBy("country_code", _cell_id("latitude", "longitude").alias("cell"))
        .agg(expr("count(*) AS points"))
        .withColumn("total", F.sum("points").over(Window.partitionBy("country_code")))
        .filter(f"100 * points >= {CORE_PERCENT} * total")
        .withColumn("north", expr("explode(sequence(-1, 1))"))
        .withColumn("east", expr("explode(sequence(-1, 1))"))
        .groupBy("country_code")
        .agg(expr(f"collect_set({neighbor_cell}) AS home_cells"))
    )


def _cell_id(latitude: str, longitude: str) -> Column:
    """Return the row-major cell id, counted from the south pole and east of the prime meridian."""
    row = f"floor({latitude} / {CELL_DEGREES}) + {90 // CELL_DEGREES}"
    column = f"pmod(floor({longitude} / {CELL_DEGREES}), {CELLS_AROUND_GLOBE})"
    return expr(f"int(({row}) * {CELLS_AROUND_GLOBE} + {column})")


def _has_country() -> Column:
    return coalesce("country_code", lit(UNKNOWN_COUNTRY)) != UNKNOWN_COUNTRY
