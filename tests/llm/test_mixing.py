"""Tests for balanced, unbiased cube method sampling and per-source mixing targets."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinrank.llm import cube, queries
from kinrank.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns


def make_source_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def weights(spark, **source_weights):
    return table(
        spark, list(source_weights.items()), source=pa.string(), weight=pa.float64()
    )


def compute_exact_targets(rows: list[tuple]) -> dict:
    """Allocate 150% of the words by weights 5, 2, 1, redistributing any excess over 2x a source's size."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1]))
    )
    targets, excess = dict.fromkeys(sizes, 0), Fraction(3, 2) * sizes.total()
    while excess:
        for source, weight in uncapped_weights.items():
            targets[source] += excess * weight / sum(uncapped_weights.values())
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 2 * sizes[source]) for source in sizes}
        uncapped_weights = {
            s: w for s, w in uncapped_weights.items() if targets[s] < 2 * sizes[s]
        }
    return {source: (sizes[source], float(targets[source])) for source in sizes}


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 50, 10**7]), st.integers(1, 3)), min_size=1
    ),
    st.floats(0.01, 0.99),
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, probability
):
    sizes, row_counts = np.array(sorted(units, reverse=True)).T
    result = cube.run_flight_phase(
        np.full(len(units), probability), sizes, row_counts, np.random.default_rng(1)
    )
    assert ((result >= 0) & (result <= 1)).all() and np.count_nonzero(result % 1) <= 2
    assert result @ row_counts == pytest.approx(probability * row_counts.sum())
    assert result @ (row_counts * sizes) == pytest.approx(
        probability * row_counts @ sizes, abs=0.1
    )


def test_flight_phase_preserves_inclusion_probabilities_across_unit_sizes():
    rng = np.random.default_rng(1)
    sizes = np.array([900, 300, 80, 80, 20, 7, 3, 0])
    probabilities = np.linspace(0.2, 0.9, 8)
    trials = [
        cube.run_flight_phase(probabilities, sizes, np.ones(8), rng)
        for _ in range(2000)
    ]
    assert np.abs(np.mean(trials, axis=0) - probabilities).max() < 0.035


def test_plan_is_deterministic_and_balances_large_source_across_groups(
    spark, spark_at_scale
):
    sizes = np.random.default_rng(2).integers(1, 100, 900).tolist()
    rows = [
        (n, "w " * size, "small" if n % 4 == 0 else "large")
        for n, size in enumerate(sizes)
    ]
    plans = [
        plan_mix(
            make_source_documents_df(session, input_rows),
            weights(session, small=1, large=2),
            MixConfig(group_units=16),
        )
        for session, input_rows in [(spark, rows), (spark_at_scale, rows[::-1])]
    ]
    plan_rows = plans[0].collect()
    assert_same_rows(plans[1].collect(), plan_rows)
    for source, share in [("small", 1 / 3), ("large", 2 / 3)]:
        source_rows = [row for row in plan_rows if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - share * sum(sizes))
            <= 50
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}


def test_edge_case_rows(spark):
    sources = cycle([None, "", "b", "B", "\uffff", "😀"])
    rows = [
        (*row, source) for row, source in zip(make_edge_case_rows() * 3, sources)
    ] + [(1, "", "no words")]
    corpus_df = with_conflicting_columns(
        make_source_documents_df(spark, rows), "weight", "target", "stratum", "copies"
    )
    plan_rows = plan_mix(
        corpus_df,
        assign_cyclic_weights(corpus_df, [5, 2, 1]),
        MixConfig(total_share=1.5),
    ).collect()
    targets = compute_exact_targets(rows)
    assert_same_rows(
        [(row.doc_id, row.source, row.source_size, row.target) for row in plan_rows],
        [(doc_id, source, *targets[source]) for doc_id, _, source in rows],
    )
    assert {row.copies for row in plan_rows} <= {0, 1, 2}


def test_explodes_copies_and_drops_unweighted_sources(spark):
    corpus_df = make_source_documents_df(
        spark, [(1, "a b", "wanted"), (2, "c d", "other")]
    )
    mixed_df = mix_sources(
        corpus_df, weights(spark, wanted=1), MixConfig(total_share=9, max_copies=3)
    )
    assert sorted(mixed_df.collect()) == [
        (1, "a b", "wanted", copy) for copy in (1, 2, 3)
    ]


def test_empty_table(spark):
    assert (
        plan_mix(
            make_source_documents_df(spark, []),
            assign_cyclic_weights(make_source_documents_df(spark, []), [1]),
        ).collect()
        == []
    )


def test_report_on_sample_corpus(spark):
    input_dir = data_dir("sf0.1")
    rows = fetch(
        input_dir, "SELECT doc_id, text, source FROM documents ORDER BY doc_id"
    )
    targets = compute_exact_targets(rows)
    sampled_words = defaultdict(int)
    report = sorted(queries.source_mix(spark, input_dir).collect())
    for row, (_, text, source) in zip(report, rows, strict=True):
        assert (row.source_size, row.target) == pytest.approx(targets[source])
        assert row.size == len(text.encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(
        {source: pair[1] for source, pair in targets.items()}, rel=0.005
    )
