"""Compare spatial searches with all-pairs results, using small blocks to force deep nesting."""

import math
import random
import re
from datetime import datetime
from itertools import pairwise

import pytest

from kinrank.functions.geo import CURVE_BITS, HILBERT_TRANSITIONS, hilbert_index
from kinrank.operators.geography import (
    find_duplicate_records,
    find_nearest_relative_sighting,
)
from kinrank.plans.answers import NEAREST_RELATIVE_SIGHTING_SQL
from kinrank.plans.quality import DUPLICATE_RECORDS_SQL
from kinrank.sources.tables import load_occurrences
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    capture_shuffles,
    capture_write_plans,
)
from tests.tables import make_df, path, write_tables

# (latitude, longitude, spread) of each site: dense, sparse, on the date line, and at a pole.
SITES = [(54, 10, 0.002), (54, 10, 0.002), (54, 10, 3), (-16, 180, 0.3), (90, 0, 0.3)]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(5)

    def make_record(record_id):
        latitude, longitude, spread = rng.choice(SITES)
        lon_offset = (
            rng.uniform(-180, 180) if latitude == 90 else rng.uniform(-spread, spread)
        )
        return {
            "record_id": record_id,
            "dataset_id": 1 if record_id < 400 else rng.choice([1, 2, 3]),
            **path(f"K P C O F G {rng.choice('aaabbc')}"),
            "latitude": min(latitude + rng.uniform(-spread, spread), 90),
            "longitude": (longitude + lon_offset + 180) % 360 - 180,
            "event_time": datetime(2020, 5, 5),
        }

    rows = [make_record(record_id) for record_id in range(1200)]
    return write_tables(tmp_path_factory.mktemp("crowded"), occurrences=rows)


@pytest.fixture(
    params=[("spark", 4), ("spark_at_scale", 16)], ids=["broadcast", "shuffled"]
)
def occurrences_and_block_size(request, crowded_dir):
    session_fixture, block_size = request.param
    return (
        load_occurrences(request.getfixturevalue(session_fixture), crowded_dir),
        block_size,
    )


def test_nearest_sightings_match_reference_sql(occurrences_and_block_size, crowded_dir):
    occurrences, block_size = occurrences_and_block_size
    nearest = find_nearest_relative_sighting(occurrences, block_size=block_size)
    rows = assert_matches_sql(nearest, NEAREST_RELATIVE_SIGHTING_SQL, crowded_dir)
    assert {row.distance_km is None for row in rows} == {True, False}


def test_sightings_are_shuffled_without_names_or_vectors(spark_at_scale):
    rows = (
        {
            "record_id": n,
            **path(f"K P C O F G {name}"),
            "latitude": lat,
            "longitude": 5.0,
        }
        for n, (name, lat) in enumerate(
            [("a", 1.0), ("a", 1.0), ("b", 1.1), ("b", 9.0)]
        )
    )
    occurrences = make_df(spark_at_scale, "occurrences", rows)
    nearest, shuffles = capture_shuffles(
        lambda: find_nearest_relative_sighting(occurrences)
    )
    distance_km = pytest.approx(6371 * math.radians(0.1))
    expected = [
        (0, "b", distance_km),
        (1, "b", distance_km),
        (2, "a", distance_km),
        (3, "a", None),
    ]
    assert sorted(map(tuple, nearest.collect())) == expected
    shuffled_columns = set().union(
        *(columns for columns in shuffles if "latitude" in columns)
    )
    assert shuffled_columns and not shuffled_columns & {
        "species",
        "relative_species",
        "x",
    }


def test_large_search_scans_occurrences_twice_and_each_probe_once(
    spark_at_scale, crowded_dir
):
    occurrences = load_occurrences(spark_at_scale, crowded_dir)
    plans = capture_write_plans(lambda: find_nearest_relative_sighting(occurrences))
    assert plans.count("occurrences.parquet") == 2
    assert sorted(re.findall(r"PartitionFilters: .*height#\d+ = (\d)", plans)) == [
        "0",
        "1",
    ]


def test_preserves_sightings_with_duplicate_or_null_ids(spark_at_scale):
    valid = [(1, "a", 1.0), (1, "a", 1.0), (1, "b", 9.0), (None, "b", 1.0)]
    excluded = [(2, "b", None), (3, "-", 1.0)]
    rows = (
        {
            "record_id": n,
            **path(f"K P C O F G {name}"),
            "latitude": lat,
            "longitude": 5.0,
        }
        for n, name, lat in valid + excluded
    )
    nearest = find_nearest_relative_sighting(
        make_df(spark_at_scale, "occurrences", rows)
    )
    expected = [(1, "b", 0.0), (1, "b", 0.0), (1, "a", None), (None, "a", 0.0)]
    assert_same_rows(nearest.collect(), expected)


def test_duplicate_records_match_reference_sql(occurrences_and_block_size, crowded_dir):
    occurrences, block_size = occurrences_and_block_size
    duplicates = find_duplicate_records(occurrences, block_size=block_size)
    assert len(assert_matches_sql(duplicates, DUPLICATE_RECORDS_SQL, crowded_dir)) > 200


def test_hilbert_index_matches_bitwise_reference(spark):
    def compute_reference_index(latitude, longitude):
        y, x = (
            int((coord + 180) * (2**CURVE_BITS / 361))
            for coord in (latitude, longitude)
        )
        index = orientation = 0
        for bit in reversed(range(CURVE_BITS)):
            quadrant = 2 * (x >> bit & 1) + (y >> bit & 1)
            digit, orientation = HILBERT_TRANSITIONS[orientation][quadrant]
            index = 4 * index + digit
        return index

    positions = spark.range(1001).selectExpr(
        "id * 0.18D - 90 AS latitude", "id * 97 % 1001 * 0.36D - 180 AS longitude"
    )
    for latitude, longitude, index in positions.withColumn(
        "index", hilbert_index()
    ).collect():
        assert index == compute_reference_index(latitude, longitude)


def test_consecutive_hilbert_cells_are_adjacent(spark):
    side = 361 / 32
    cells = spark.range(32 * 32).selectExpr(
        f"(id DIV 32 + 0.5D) * {side} - 180 AS latitude",
        f"(id % 32 + 0.5D) * {side} - 180 AS longitude",
    )
    ordered_cells = cells.orderBy(hilbert_index()).collect()
    assert all(
        math.dist(*pair) == pytest.approx(side) for pair in pairwise(ordered_cells)
    )
