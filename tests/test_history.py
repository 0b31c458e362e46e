"""Test that relative history is correct regardless of how families and genera are partitioned."""

import random
from datetime import datetime

import pytest

from kinrank.operators import matches
from kinrank.operators.joins import ROWS_PER_SPLIT_SETTING, repartition_by_key_prefix
from kinrank.plans.relatives import RELATIVE_HISTORY_SQL
from kinrank.sources.tables import load_occurrences
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.tables import make_df, path, write_tables


def make_published_records(path_text, year, copies=1):
    published_at = datetime(year, 6, 1) if year else None
    return [{"record_id": 1, **path(path_text), "published_at": published_at}] * copies


def test_cross_genus_search_receives_only_singleton_species_and_candidates(
    spark, monkeypatch
):
    captured = {}
    original_search = matches.closest_relative

    def search_spy(counts, rule, seekers=None):
        for role, df in [("candidates", counts), ("seekers", seekers or counts)]:
            captured[role] = sorted(
                f"{row.species}{row.snapshot_year}" for row in df.collect()
            )
        return original_search(counts, rule, seekers)

    monkeypatch.setattr(matches, "closest_relative", search_spy)
    sightings = [("G a", 2020, 5), ("G b", 2020, 4), ("G c", 2020, 1), ("H d", 2020, 2)]
    sightings += [("G c", 2022, 6), ("H e", 2022, 1)]
    rows = [
        row
        for text, *args in sightings
        for row in make_published_records(f"K P C O F {text}", *args)
    ]
    history_df = matches.relative_history(make_df(spark, "occurrences", rows))
    assert captured == {
        "candidates": ["a2020", "a2022", "b2020", "c2022"],
        "seekers": ["d2020"],
    }
    assert_same_rows(
        (row[6:] for row in history_df.collect()),
        [
            ("a", 2020, "b", "genus", "G", 4),
            ("b", 2020, "a", "genus", "G", 5),
            ("c", 2020, "a", "genus", "G", 5),
            ("d", 2020, "a", "family", "F", 5),
            ("a", 2022, "c", "genus", "G", 7),
            ("b", 2022, "c", "genus", "G", 7),
            ("d", 2022, "e", "genus", "H", 1),
            ("e", 2022, "d", "genus", "H", 2),
        ],
    )


@pytest.mark.parametrize("rows_per_split", [1, 12, 1000])
def test_handles_homonyms_ties_nulls_and_duplicates_at_any_split_size(
    spark, tmp_path, rows_per_split
):
    rng = random.Random(3)
    rows = make_published_records("L P C O F G a", 2019) + make_published_records(
        "L P C O F G b", 2023
    )
    for _ in range(500):
        order, family, genus = (int(rng.expovariate(1 / mean)) for mean in (1, 2, 4))
        name = rng.choice(["a", "a", "b", "c", "d", "", "-"])
        year = rng.choice([None, 2018, 2019, 2021, 2022])
        rows += make_published_records(
            f"K P C O{order} F{family} G{genus} {name}", year, rng.choice([1, 1, 3])
        )
    input_dir = write_tables(tmp_path, occurrences=rows)
    session = spark.newSession()
    session.conf.set(ROWS_PER_SPLIT_SETTING, rows_per_split)
    history_df = matches.relative_history(load_occurrences(session, input_dir))
    ranks = {
        row.shared_rank
        for row in assert_matches_sql(history_df, RELATIVE_HISTORY_SQL, input_dir)
    }
    assert ranks >= {None, "genus", "family", "order", "class"}


def test_repartitions_only_skewed_groups_by_additional_keys(spark_at_scale):
    df = spark_at_scale.range(60).selectExpr(
        "id < 5 AS upper", "id < 10 AS lower", "id"
    )
    rows = repartition_by_key_prefix(df, df.columns, depth=1).orderBy("id").collect()
    assert [row.part_depth for row in rows] == [1] * 5 + [2] * 5 + [3] * 50
    assert len({row.part for row in rows}) == 52
