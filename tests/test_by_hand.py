"""Test queries against hand-calculated expected values on a small synthetic snapshot."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from kinrank.jobs.ingest import publish_screened_records
from kinrank.plans.catalog import QUERIES
from tests.helpers import assert_same_rows
from tests.tables import make_df, path, write_tables

# Fields: row count, taxonomic path, country code, publication year, event year, dataset ID,
# taxon ID, latitude. Record IDs are assigned sequentially from 1.
RECORDS = [
    (3, "K P C O F G a", "AA", 2020, 2010, 1, 4, 1.5),
    (2, "K P C O F G b", "AA", 2021, None, 1, 6, 1.5),
    (2, "K P C O F G c", "BB", 2021, None, 1, 8, 2.5),
    (4, "K P C O F H d", "AA", 2020, 2017, 1, 10, None),
    (1, "K P C O E G e", None, 2021, None, 1, 11, None),
    (1, "K P - O F G a", None, 2020, None, 2, None, None),
    (1, "K P - O F G A", None, 2020, None, 2, None, None),
    (4, "K P C O F H -", None, 2020, None, 2, None, None),
    (1, "L Q D R X Y z", None, 2020, None, 2, None, None),
    (30, "L Q D R X W w", None, 2020, None, 2, None, None),
]
# Fields: taxon ID, parent ID, accepted taxon ID, rank, name.
TAXA = [
    (1, None, None, "kingdom", "K"),
    (2, 1, None, "genus", "G"),
    (3, 2, None, "subgenus", "S"),
    (4, 3, None, "species", "a"),
    (5, 3, None, "species", "b"),
    (6, 2, 7, "species", "older"),
    (7, 2, 5, "species", "old"),
    (8, 4, None, "subspecies", "a minor"),
    (10, 1, None, "species", "d"),
    (11, 11, None, "species", "loop"),
    (12, 99, 98, "species", "lost"),
]
ARCHIVE = [
    (1, "a\tb\tgenus - G\t2"),
    (1, "k\t\t\t0"),
    (2, "a\tc\tgenus - G\t2"),
    (2, "n\tc\tgenus - G\t2"),
]

# Query name -> (columns to select, filter condition, expected rows).
EXPECTED = {
    "ancestors": (
        "depth ancestor_rank ancestor_name lineage",
        "species = 'e'",
        [
            (1, "kingdom", "K", list("K")),
            (2, "phylum", "P", list("KP")),
            (3, "class", "C", list("KPC")),
            (4, "order", "O", list("KPCO")),
            (5, "family", "E", list("KPCOE")),
            (6, "genus", "G", list("KPCOEG")),
        ],
    ),
    "unmatched_species": (
        "species sightings other_names reason",
        "true",
        [
            ("z", 1, 1, "only_single_species_genera"),
            ("w", 30, 1, "only_single_species_genera"),
        ],
    ),
    "rank_counts": (
        "shared_rank species_count",
        "true",
        [("genus", 3), ("family", 1), ("order", 1), ("None", 2)],
    ),
    "rank_counts_by_class": (
        "tax_class shared_rank sightings species_share",
        "kingdom = 'K'",
        [("C", "genus", 7, 0.6), ("C", "family", 4, 0.2), ("C", "order", 1, 0.2)],
    ),
    "format_level": (
        "species level",
        "species IN ('a', 'd', 'e', 'z')",
        [("a", "genus - G"), ("d", "family - F"), ("e", "order - O"), ("z", "")],
    ),
    "tied_relatives": (
        "species shared_rank relative_sightings tied_names first_name last_name",
        "true",
        [("a", "genus", 2, 2, "b", "c")],
    ),
    "relative_history": (
        "species snapshot_year relative_species",
        "species IN ('a', 'e', 'z')",
        [("a", 2020, None), ("a", 2021, "b"), ("e", 2021, "a"), ("z", 2020, None)],
    ),
    "most_chosen_relatives": (
        "species chosen_by chosen_outside_genus is_mutual",
        "true",
        [("a", 4, 2, True), ("b", 1, 0, True)],
    ),
    "relative_rule_differences": (
        "species siblings_species all_species all_rank",
        "true",
        [
            ("e", "a", "d", "order"),
            ("z", None, "w", "family"),
            ("w", None, "z", "family"),
        ],
    ),
    "relative_range_overlap": (
        "species own_cells relative_cells shared_cells overlap",
        "species IN ('a', 'c', 'd', 'z')",
        [("a", 1, 1, 1, 1.0), ("c", 1, 1, 0, 0.0), ("d", 0, 1, 0, 0.0)],
    ),
    "closest_relative_partial_paths": (
        "species relative_species shared_rank relative_sightings",
        "tax_class IS NULL",
        [("a", "A", "genus", 1), ("A", "a", "genus", 1)],
    ),
    "closest_genus": (
        "family genus records relative_genus shared_rank",
        "kingdom = 'K'",
        [
            ("F", "G", 7, "H", "family"),
            ("F", "H", 8, "G", "family"),
            ("E", "G", 1, "H", "order"),
        ],
    ),
    "closest_relative_by_country": (
        "country_code species relative_species",
        "true",
        [("AA", "a", "b"), ("AA", "b", "a"), ("AA", "d", "a"), ("BB", "c", None)],
    ),
    "closest_relative_by_encounters": (
        "species sightings relative_species",
        "family = 'F'",
        [("a", 1, "b"), ("b", 2, "c"), ("c", 2, "b"), ("d", 4, "b")],
    ),
    "surrogates_for_rare_species": (
        "species surrogate_species shared_rank surrogate_sightings",
        "species IN ('d', 'w', 'z')",
        [("d", None, None, 0), ("z", "w", "family", 30)],
    ),
    "relatives_for_new_species": (
        "species line_count relative_species shared_rank",
        "true",
        [("n", 2, "a", "family")],
    ),
    "closest_peer_parts": (
        "p_partkey line_count peer_partkey shared_level",
        "true",
        [(1, 1, 2, "size"), (2, 2, 1, "size"), (3, 3, 2, "type")],
    ),
    "taxon_rollup": (
        "family sightings species_count child_count parent_share",
        "kingdom = 'K' AND depth IN (1, 5)",
        [(None, 12, 5, 1, 12 / 43), ("F", 11, 4, 2, 11 / 12), ("E", 1, 1, 1, 1 / 12)],
    ),
    "top_species_per_taxon": (
        "place species taxon_share",
        "depth = 5 AND family = 'F'",
        [(1, "d", 4 / 11), (2, "a", 3 / 11), (3, "b", 2 / 11)],
    ),
    "species_isolation": (
        "species alone_up_to isolation",
        "species IN ('a', 'e', 'z')",
        [
            ("a", None, 1 + 4 / 5 + 1 / 4 + 1 / 3),
            ("e", "family", 3.8),
            ("z", "genus", 4.5),
        ],
    ),
    "taxonomic_distinctness": (
        "country_code species_count mean_distance weighted_distance",
        "true",
        [("AA", 3, 5 / 3, 46 / 26), ("BB", 1, None, None)],
    ),
    "rarefied_richness": (
        "country_code sightings expected_species",
        "sample_size = 10",
        [("AA", 9, 3 - (6**10 + 7**10 + 5**10) / 9**10), ("BB", 2, 1.0)],
    ),
    "species_trends": (
        "species sightings trend_score trend",
        "true",
        [("a", 3, -math.sqrt(7), "unknown"), ("d", 4, math.sqrt(7), "unknown")],
    ),
    "repair_missing_ranks": (
        "record_id tax_class fitting_paths",
        "true",
        [(13, "C", 1), (14, None, 0)],
    ),
    "missing_rank_patterns": (
        "rank_pattern records species_names is_kept",
        "true",
        [("XXXXXXX", 43, 7, True), ("XXNXXXX", 2, 2, False), ("XXXXXXN", 4, 0, False)],
    ),
    "ingest_loss_by_dataset": (
        "dataset_id title records kept lost_species",
        "true",
        [(1, "One", 12, 12, 0), (2, None, 37, 31, 1)],
    ),
    "homonyms": (
        "family taxon_name sightings lineage_count is_main",
        "true",
        [("F", "G", 7, 2, True), ("E", "G", 1, 2, False)],
    ),
    "name_variants": (
        "species records preferred",
        "true",
        [("a", 4, "a"), ("A", 1, "a")],
    ),
    "confusion_groups": (
        "species group_name group_size linked_names",
        "true",
        [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)],
    ),
    "run_differences": (
        "run_no species difference answers_gained answers_lost",
        "true",
        [(2, "a", "changed", 1, 1), (2, "k", "removed", 0, 1), (2, "n", "added", 1, 0)],
    ),
    "matches_by_taxon": (
        "run_no shared_taxon line_count top_relative",
        "true",
        [(1, "G", 1, "b"), (1, "None", 1, None), (2, "G", 2, "c")],
    ),
    "checklist_lineages": (
        "taxon_id outcome depth genus species",
        "taxon_id >= 8",
        [
            (8, "rooted", 5, "G", "a"),
            (10, "rooted", 2, None, "d"),
            (11, "loop", None, None, None),
            (12, "orphan", None, None, None),
        ],
    ),
    "resolve_synonyms": (
        "taxon_id outcome final_name hops records",
        "true",
        [
            (6, "resolved", "b", 2, 2),
            (7, "resolved", "b", 1, 0),
            (12, "dangling", None, None, 0),
        ],
    ),
    "checklist_record_totals": (
        "taxon_id own_records total_records recorded_taxa",
        "taxon_id != 2",
        [
            (1, 0, 11, 4),
            (3, 0, 7, 3),
            (4, 3, 5, 2),
            (5, 2, 2, 1),
            (8, 2, 2, 1),
            (10, 4, 4, 1),
        ],
    ),
    "closest_relative_in_checklist": (
        "taxon_name sightings shared_rank relative_id",
        "true",
        [("a", 5, "subgenus", 5), ("b", 2, "subgenus", 4), ("d", 4, "kingdom", 4)],
    ),
    "checklist_disagreements": (
        "record_id accepted_taxon_id differing_rank recorded_name checklist_name",
        "true",
        [(6, 8, "species", "c", "a"), (7, 8, "species", "c", "a")],
    ),
}


def make_table_rows() -> dict[str, list[dict]]:
    records = [
        {
            **path(path_text),
            "country_code": country_code,
            "published_at": datetime(published_year, 1, 1),
            "event_time": event_year and datetime(event_year, 1, 1),
            "dataset_id": dataset_id,
            "taxon_id": taxon_id,
            "latitude": lat,
            "longitude": 1.5,
        }
        for count, path_text, country_code, published_year, event_year, dataset_id, taxon_id, lat in RECORDS
        for _ in range(count)
    ]
    taxon_columns = ["taxon_id", "parent_id", "accepted_id", "taxon_rank", "taxon_name"]
    return {
        "occurrences": [
            {"record_id": i, **row} for i, row in enumerate(records, start=1)
        ],
        "occurrence_changes": [
            {"record_id": record_id, "change_type": "update", "species": species}
            for record_id, species in [(1, "b"), (4, "c")]
        ],
        "taxa": [dict(zip(taxon_columns, taxon)) for taxon in TAXA],
        "datasets": [{"dataset_id": 1, "title": "One"}],
        "sighting_lines": [
            {"line_text": "\t".join(f"KPCOF{end}")} for end in ("Hn", "Hn", "Ga")
        ],
        "archive_lines": [
            {"run_no": run, "file_name": "part-0", "line_text": line}
            for run, line in ARCHIVE
        ],
        "part": [
            {"p_partkey": key, "p_brand": "B", "p_type": "T", "p_size": size}
            for key, size in [(1, 1), (2, 1), (3, 2), (4, 2)]
        ],
        "lineitem": [{"l_partkey": key} for key in (1, 2, 2, 3, 3, 3)],
    }


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single query would leave cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **make_table_rows())

    def run_query(name: str) -> list:
        columns, condition, _ = EXPECTED[name]
        return (
            QUERIES[name]
            .run(spark, data_dir)
            .filter(condition)
            .select(columns.split())
            .collect()
        )

    selected = (
        item for item in request.session.items if item.function is test_query_by_hand
    )
    query_names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_by_hand(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][2])


def test_coordinate_validation_covers_all_verdicts(spark, tmp_path):
    cases = [
        ("AA", 41.0, 178.0, "ok", 41.0, 178.0),
        ("AA", 46.0, -179.0, "ok", 46.0, -179.0),
        ("AA", 41.0, 180.0, "ok", 41.0, 180.0),
        ("AA", 178.0, 41.0, "swapped", 41.0, 178.0),
        ("AA", -41.0, 178.0, "mirrored", 41.0, 178.0),
        ("AA", 50.0, 178.0, "outlier", None, None),
        ("AA", math.inf, 178.0, "out_of_range", None, None),
        ("AA", 0.0, 0.0, "zero", None, None),
        ("AA", math.nan, 1.0, "missing", None, None),
        ("ZZ", 1.0, None, "missing", None, None),
        ("ZZ", 1.0, 2.0, "unchecked", 1.0, 2.0),
        (None, 91.0, 2.0, "out_of_range", None, None),
    ]
    cases += cases[:1] * 200
    columns = ["record_id", "country_code", "latitude", "longitude"]
    rows = (dict(zip(columns, (i, *case))) for i, case in enumerate(cases))
    output_df = publish_screened_records(
        make_df(spark, "occurrences", rows), f"{tmp_path}/out"
    )
    actual = output_df.orderBy("record_id").select(
        "verdict", "clean_latitude", "clean_longitude"
    )
    assert actual.collect() == [case[3:] for case in cases]
    assert spark.read.parquet(f"{tmp_path}/out/status=quarantined").count() == 6
