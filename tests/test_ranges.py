"""Test that the range model scores each path's candidate cells without shuffling them."""

import pytest

from kinrank.models import ranges
from tests.helpers import capture_shuffles
from tests.tables import make_df, path


def test_only_top_ranked_cells_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(ranges, "PATHS_PER_SHARD", 2)
    rare = [f"rare{n}" for n in range(9)]
    sightings = (
        [("common", 40.5)] * 30
        + [("common", 10.5)] * 10
        + [(name, 10.5) for name in rare]
    )
    rows = (
        {
            "record_id": n,
            **path(f"K P C O F G {name}"),
            "latitude": lat,
            "longitude": 0.5,
        }
        for n, (name, lat) in enumerate(sightings)
    )
    occurrences = make_df(spark, "occurrences", rows)
    predicted, shuffles = capture_shuffles(
        lambda: ranges.predict_ranges(occurrences, borrowing=1.0)
    )
    actual = predicted.select("species", "place", "cell_latitude", "score").collect()
    top_cells = [(1, 10, pytest.approx(0.625)), (2, 40, pytest.approx(0.375))]
    assert sorted(map(tuple, actual)) == [
        (name, *cell) for name in rare for cell in top_cells
    ]
    assert shuffles and all(
        "place" in columns for columns in shuffles if "own" in columns
    )
