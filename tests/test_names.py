"""Tests for name normalization, misspellings and the consensus taxonomy, using synthetic names."""

import re
import unicodedata

from pyspark.sql.functions import col

from kinrank.functions.names import normalize_name
from kinrank.operators.consensus import (
    build_consensus_counts,
    find_consensus_relatives,
    count_raw_paths,
)
from kinrank.operators.quality import find_likely_misspellings
from kinrank.taxonomy import RANK_LABELS
from tests.helpers import assert_same_rows
from tests.tables import EDGE_CASE_NAMES, make_df, path


def test_normalize_name_matches_python_reference(spark):
    names = [
        *EDGE_CASE_NAMES,
        "İSTANBUL Iris",
        "ΟΔΟΣ ΟΔΟΣ",
        "Straße",
        "\N{ANGSTROM SIGN}",
        "ﬁ x",
    ]
    df = make_df(spark, "counts", [{"species": name} for name in [*names, None]])
    expected = {
        name: re.sub("[ \t\r\n\xa0]+", " ", unicodedata.normalize("NFC", name))
        .strip(" ")
        .lower()
        for name in names
    }
    normalized = df.select("species", normalize_name(col("species")))
    assert dict(normalized.collect()) == {**expected, None: None}
    assert normalized.dtypes[1][1] == "string"


def test_detects_single_edit_misspellings_at_any_position_and_name_length(spark):
    long_name = "ab" * 50_000
    counts = {
        "Aus bus": 10,
        "us bus": 1,
        "Aus bus\N{MUSHROOM}": 1,
        "Aus Bus": 1,
        "Aus bsu": 1,
        "Aus bux": 2,
        long_name + "c": 10,
        long_name + "d": 1,
        long_name[:64_001] + "é" + long_name[64_001:] + "c": 1,
        long_name[:4096] + long_name[4097:] + "c": 1,
        "b" + long_name[1:] + "d": 1,
        "x": 10,
        "": 1,
        "y" * 1_000_000: 50,
    }
    rows = (
        {**path(f"K P C O F G {name}"), "sightings": count}
        for name, count in counts.items()
    )
    actual = find_likely_misspellings(make_df(spark, "counts", rows)).select(
        "species", "suggested_species"
    )
    assert dict(actual.collect()) == {
        **dict.fromkeys(["us bus", "Aus bus\N{MUSHROOM}", "Aus Bus"], "Aus bus"),
        long_name + "d": long_name + "c",
        long_name[:64_001] + "é" + long_name[64_001:] + "c": long_name + "c",
        long_name[:4096] + long_name[4097:] + "c": long_name + "c",
        "": "x",
    }


def test_consensus_merges_variants_but_not_distinct_species(spark):
    path_counts = {
        "K P C O F Aus Aus bellus": 30,
        "K P C O F aus AUS  bellus ": 2,
        "K P C O F Aus Aus belus": 1,
        "K P C O Slip Aus Aus bellus": 1,
        "K P - NA F Aus Aus bellus": 1,
        "K P C O E Old Old bellus": 40,
        "K P C O Slip Aus Aus bellum": 1,
        "K P C O F Aus Aus vague": 2,
        "K P - - F Bus Bus solus": 1,
        "K P - - F Bus Bus sollus": 1,
        "K P C O F Aus null": 5,
    }
    records = [path(text) for text, count in path_counts.items() for _ in range(count)]
    genus = "K\tP\tC\tO\tF\tAus"
    lines = [
        "\t".join(RANK_LABELS),
        f'{genus}\t"Aus bellus"',
        f'{genus}\t"Aus',
        'bellus"',
    ]
    checklist = [
        (1, None, "Aus bellus"),
        (2, None, "Aus bellum"),
        (3, 4, "Old bellus"),
        (4, 1, "Older bellus"),
        (5, 1, "Aus vague"),
        (6, 2, "Aus vague"),
        (7, None, "Bus solus"),
    ]
    taxa = (
        {
            "taxon_id": taxon,
            "accepted_id": accepted,
            "taxon_name": name,
            "taxon_rank": "species",
        }
        for taxon, accepted, name in checklist
    )
    raw_counts = count_raw_paths(
        make_df(spark, "occurrences", records),
        make_df(spark, "sighting_lines", ({"line_text": line} for line in lines)),
    )
    assert_same_rows(
        build_consensus_counts(raw_counts, make_df(spark, "taxa", taxa)).collect(),
        [
            (*path("K P C O F Aus Aus bellus").values(), 76, 6, 4),
            (*path("K P C O F Aus Aus bellum").values(), 1, 1, 1),
            (*path("K P C O F Aus Aus vague").values(), 2, 1, 1),
            (*path("K P - - F Bus Bus solus").values(), 2, 2, 2),
        ],
    )


def test_consensus_separates_unrelated_taxa_resolves_cross_rank_synonyms_and_keeps_counts(
    spark,
):
    counts = {
        "Animalia P C O F Larus Larus major": 50,
        "Plantae P C O F Carus Carus major": 1,
        "Animalia P C O F Larus Larus vetus": 4,
        "- - - - - - Homeless one": 3,
        "Animalia - - - - - Homeless two": 2,
    }
    checklist = [
        (1, None, "species", "Larus major"),
        (2, 3, "species", "Larus vetus"),
        (3, 1, "subspecies", "Larus major vetus"),
    ]
    columns = ["taxon_id", "accepted_id", "taxon_rank", "taxon_name"]
    rows = find_consensus_relatives(
        make_df(
            spark,
            "counts",
            ({**path(text), "sightings": n} for text, n in counts.items()),
        ),
        make_df(spark, "taxa", (dict(zip(columns, taxon)) for taxon in checklist)),
    ).collect()
    assert {row.species: (row.sightings, row.relative_sightings) for row in rows} == {
        "Larus major": (54, 0),
        "Carus major": (1, 0),
        "Homeless one": (3, 0),
        "Homeless two": (2, 0),
    }
