"""Test the relative search against a worked example, and against brute force on random input."""

from collections import Counter
from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrank import (
    PATH,
    TAXONOMY,
    Hierarchy,
    Rule,
    closest_relative,
    species_counts,
    top_relatives,
)
from kinrank.operators.joins import BROADCAST_BYTES_SETTING
from kinrank.operators.relatives import MATCH_COLUMNS, with_path_ids
from kinrank.operators.results import rank_counts
from kinrank.operators.sightings import build_genus_pairs
from tests.helpers import assert_same_rows
from tests.tables import make_df, path

# (path, sightings, expected match for "with_siblings", expected match for "all" if different)
WORKED_EXAMPLE = [
    ("K1 P1 C1 O1 F1 G1 a", 5, "b genus G1 3", None),
    ("K1 P1 C1 O1 F1 G1 b", 3, "a genus G1 5", None),
    ("K1 P1 C1 O1 F1 G1 c", 1, "a genus G1 5", None),
    ("K1 P1 C1 O1 F1 G2 d", 9, "a family F1 5", None),
    ("K1 P1 C1 O1 F2 G3 e", 2, "a order O1 5", "d order O1 9"),
    ("K1 P1 C1 O2 F3 G4 f", 1, "a class C1 5", "d class C1 9"),
    ("K1 P1 C2 O3 F4 G5 g", 1, "a phylum P1 5", "d phylum P1 9"),
    ("K1 P2 C3 O4 F5 G6 h", 1, "a kingdom K1 5", "d kingdom K1 9"),
    ("K1 P1 C1 O1 F6 G7 i", 4, "a order O1 5", "j family F6 6"),
    ("K1 P1 C1 O1 F6 G8 j", 6, "a order O1 5", "i family F6 4"),
    ("K2 P3 C4 O5 F7 G1 k", 7, "", None),
    ("K3 P4 C5 O6 F8 G9 l", 2, "", "m family F8 3"),
    ("K3 P4 C5 O6 F8 G10 m", 3, "", "l family F8 2"),
    ("K4 P5 C6 O7 F9 G11 t1", 2, "t2 genus G11 2", None),
    ("K4 P5 C6 O7 F9 G11 t2", 2, "t1 genus G11 2", None),
    ("K4 P5 C6 O7 F9 G11 t3", 1, "t1 genus G11 2", None),
    ("K5 P6 C7 O8 F10 G12 x", 8, "y genus G12 1", None),
    ("K5 P6 C7 O8 F10 G12 y", 1, "x genus G12 8", None),
    ("K5 P6 C7 O8 F10 G13 x", 7, "z genus G13 2", None),
    ("K5 P6 C7 O8 F10 G13 z", 2, "x genus G13 7", None),
    ("K5 P6 C7 O8 F10 G14 x", 1, "z family F10 2", None),
]


def parse_match(text):
    if not text:
        return (None, None, None, 0)
    *names, count = text.split()
    return (*names, int(count))


def make_counts_df(spark, counts):
    rows = (
        {**dict(zip(PATH, names)), "sightings": count}
        for names, count in counts.items()
    )
    return make_df(spark, "counts", rows)


@pytest.fixture
def worked_counts(spark):
    records = [
        path(text) for text, sightings, *_ in WORKED_EXAMPLE for _ in range(sightings)
    ]
    return species_counts(
        make_df(spark, "occurrences", [*records, path("K1 P1 - O1 F1 G1 c")])
    )


@pytest.mark.parametrize(
    ("candidates", "histogram"),
    [("with_siblings", [1, 1, 1, 3, 2, 10, 3]), ("all", [1, 1, 1, 1, 6, 10, 1])],
)
def test_worked_example(worked_counts, candidates, histogram):
    relatives = closest_relative(worked_counts, Rule(candidates=candidates))
    expected = [
        (
            *text.split(),
            count,
            *parse_match(override if candidates == "all" and override else default),
        )
        for text, count, default, override in WORKED_EXAMPLE
    ]
    assert_same_rows(relatives.collect(), expected)
    ranks = [*TAXONOMY.labels, "None"]
    assert dict(rank_counts(relatives).collect()) == dict(zip(ranks, histogram))


def rank_by_brute_force(counts, rule, top_n):
    genus_sizes = Counter(names[:-1] for names in counts)
    for source in counts:
        matches = []
        for other, sightings in counts.items():
            depth = len(
                list(takewhile(lambda pair: pair[0] == pair[1], zip(source, other)))
            )
            is_candidate = rule.candidates == "all" or genus_sizes[other[:-1]] > 1
            if is_candidate and other[-1] != source[-1] and depth in rule.depths:
                matches.append((-depth, -sightings, other[-1]))
        best_by_name = {}
        for neg_depth, neg_count, name in sorted(matches):
            rank = -neg_depth - 1
            best_by_name.setdefault(
                name, (name, TAXONOMY.labels[rank], source[rank], -neg_count)
            )
        for position, relative in enumerate(
            list(best_by_name.values())[:top_n], start=1
        ):
            yield (*source, position, *relative)


taxonomies = st.dictionaries(
    st.tuples(*[st.sampled_from("aab")] * 6, st.sampled_from("uvwxy")),
    st.integers(1, 3),
    min_size=8,
    max_size=30,
)
rules = st.builds(
    Rule,
    candidates=st.sampled_from(["with_siblings", "all"]),
    max_rank=st.sampled_from([None, *TAXONOMY.labels]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(counts=taxonomies, rule=rules, places=st.integers(1, 3))
def test_random_taxonomies_match_brute_force(spark, counts, rule, places):
    ranked = top_relatives(make_counts_df(spark, counts).repartition(3), places, rule)
    assert_same_rows(
        ranked.select(*PATH, "place", *MATCH_COLUMNS).collect(),
        rank_by_brute_force(counts, rule, places),
    )


def test_results_are_unchanged_when_only_upper_ranks_are_broadcast(spark):
    counts = {tuple(text.split()): sightings for text, sightings, *_ in WORKED_EXAMPLE}
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set(BROADCAST_BYTES_SETTING, "1500")
    assert_same_rows(
        closest_relative(make_counts_df(low_threshold_session, counts)).collect(),
        [
            (*text.split(), count, *parse_match(match))
            for text, count, match, _ in WORKED_EXAMPLE
        ],
    )


def test_ties_between_homonyms_are_broken_by_path(spark):
    texts = [f"K P C O F {name}" for name in ("G2 x", "G2 y", "G1 x", "G1 z", "H s")]
    counts = with_path_ids(
        make_counts_df(spark, {tuple(text.split()): 1 for text in texts})
    )
    rows = {(row.genus, row.species): row for row in closest_relative(counts).collect()}
    assert rows["H", "s"].relative_id == rows["G1", "x"].path_id


def test_supports_64_bit_counts_and_single_level_hierarchy(spark):
    shelves = spark.sql(
        "FROM VALUES (1, 10, 5000000000), (1, 9, 1), (1, 2, 1) AS t(`order`, name, sightings)"
    )
    relatives = closest_relative(
        shelves, Rule(Hierarchy(("order",), ("shelf",), "name"))
    )
    assert_same_rows(
        relatives.select(
            "name", "relative_name", "shared_rank", "relative_sightings"
        ).collect(),
        [(10, 2, "shelf", 1), (9, 10, "shelf", 5 * 10**9), (2, 10, "shelf", 5 * 10**9)],
    )


def test_genus_split_into_blocks_yields_each_pair_once(spark):
    counts = {(*"KPCOFG", f"s{number}"): number + 1 for number in range(11)} | {
        tuple("KPCOXGs"): 4
    }
    expected = [
        (*left, right[-1], sightings)
        for left in counts
        for right, sightings in counts.items()
        if left[:-1] == right[:-1]
    ]
    assert_same_rows(
        build_genus_pairs(make_counts_df(spark, counts), block_size=3).collect(),
        expected,
    )


@pytest.mark.parametrize("options", [{"candidates": "some"}, {"max_rank": "tax_class"}])
def test_rule_rejects_invalid_options(options):
    with pytest.raises(ValueError, match="must be"):
        Rule(**options)
