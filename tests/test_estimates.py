"""Test sketches, samples and probability estimates against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from kinrank.functions import poisson
from kinrank.jobs.richness import RichnessStore
from kinrank.operators import contests, estimates, sampling
from kinrank.operators.sightings import species_counts
from kinrank.plans import sql
from kinrank.plans.relatives import CLOSEST_RELATIVE_SQL
from kinrank.sources.tables import load_occurrences, load_table
from tests.helpers import assert_same_rows, data_dir, fetch


@pytest.fixture(params=["ordinary", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def assert_close_counts(estimated, exact):
    """Assert the last column, a distinct count, is within tolerance and the rest match exactly."""
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.99


def test_richness_sketches_merge_across_batches(spark, folder, tmp_path):
    occurrences = load_occurrences(spark, folder)
    store = RichnessStore(spark, str(tmp_path))
    for batch_id, condition in [
        ("old", "< 2023"),
        ("new", ">= 2023"),
        ("old", "< 2023"),
    ]:
        store.add(batch_id, occurrences.filter(f"year(published_at) {condition}"))
    grains = {
        "country_year": "country_code, year(event_time)",
        "country": "country_code, NULL",
        "year": "NULL, year(event_time)",
        "all": "NULL, NULL",
    }
    query = " UNION ALL ".join(
        f"""SELECT '{grain}', {keys}, count(*), count(DISTINCT [{sql.PATH_COLUMNS}])
            FROM sighted GROUP BY ALL""" for grain, keys in grains.items()
    )
    assert_close_counts(
        store.estimates().collect(), fetch(folder, f"WITH {sql.SIGHTINGS} {query}")
    )


def test_range_size_estimates_are_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH {sql.SIGHTINGS}
        SELECT {sql.format_per_column("lineage[{depth}]")}, depth, count(*),
               count(DISTINCT [floor(latitude * 10)::INTEGER, floor(longitude * 10)::INTEGER])
        FROM {sql.explode_depths("sighted", 1, 7)} WHERE {sql.IS_LOCATED} GROUP BY ALL"""
    sizes_df = estimates.estimate_range_sizes(load_occurrences(spark, folder))
    assert_close_counts(sizes_df.collect(), fetch(folder, exact_sql))


@pytest.mark.parametrize("one_off_paths", [0, 40_000])
def test_finds_frequent_species_with_and_without_sketch_overflow(
    spark, folder, one_off_paths
):
    singletons_df = spark.range(one_off_paths).selectExpr(
        "id", "'extra.tsv'", r"concat(repeat('x\t', 6), id)"
    )
    lines_df = (
        load_table(spark, folder, "sighting_lines").union(singletons_df).coalesce(2)
    )
    exact = {
        row[:7]: row[7]
        for row in fetch(folder, f"WITH {sql.DELIVERED_COUNTS} FROM delivered")
    }
    total = sum(exact.values()) + one_off_paths
    reported = {
        row[:7]: row for row in estimates.find_frequent_species(lines_df).collect()
    }
    assert reported.keys() >= {
        path for path, count in exact.items() if count >= 0.005 * total
    }
    for path, row in reported.items():
        assert exact[path] >= 0.004 * total
        assert abs(row.sightings_estimate - exact[path]) <= 0.001 * total
        assert row.total_sightings == total


def test_sighting_quantiles_are_within_tolerance(spark, folder):
    counts_by_class = defaultdict(list)
    for row in fetch(folder, f"WITH {sql.COUNTS} FROM counts"):
        counts_by_class[row[:3]].append(row[7])
    rows = estimates.estimate_sighting_quantiles(
        species_counts(load_occurrences(spark, folder))
    ).collect()
    assert len(rows) == len(counts_by_class) * len(estimates.PERCENTILES)
    for row in rows:
        counts = np.array(counts_by_class[row[:3]])
        assert row.species_count == len(counts) and row.sightings_estimate in counts
        assert 100 * np.mean(counts < row.sightings_estimate) <= row.percentile + 1
        assert 100 * np.mean(counts <= row.sightings_estimate) >= row.percentile - 1


def test_support_matches_monte_carlo_simulation(spark, folder):
    candidates_sql = f"""
        WITH {sql.ANSWERS}
        SELECT {sql.PATH_COLUMNS},
               first(relative_species ORDER BY relative_sightings DESC, relative_species),
               list(relative_sightings ORDER BY relative_sightings DESC)
        FROM answers_pairs SEMI JOIN answers USING ({sql.PATH_COLUMNS}, shared_rank) GROUP BY ALL"""
    expected = {row[:7]: row[7:] for row in fetch(folder, candidates_sql)}
    rows = contests.estimate_relative_stability(
        species_counts(load_occurrences(spark, folder))
    ).collect()
    assert len(rows) == len(expected)
    rng = np.random.default_rng(0)
    for row in rows:
        relative, means = expected[row[:7]]
        assert (row.relative_species, row.contenders) == (relative, len(means))
        draws = rng.poisson(means, size=(4000, len(means)))
        simulated_support = np.mean(draws[:, 0] == draws.max(axis=1))
        assert abs(row.support - simulated_support) <= (0.05 if len(means) > 1 else 0)


def test_poisson_tails_are_accurate_enough_for_millions_of_candidates(spark):
    cases = [
        (draw, mean)
        for mean in (1, 2, 7, 40, 1000)
        for draw in range(int(mean + 6 * math.sqrt(mean) + 4))
    ]
    cases_df = spark.createDataFrame(cases, "draw long, mean long")
    z_score = poisson.normal_deviate(col("draw"), col("mean"))
    result_df = cases_df.select("*", poisson.log_normal_cdf(z_score))
    for draw, mean, log_cdf in result_df.collect():
        tail_range = range(draw + 1, 2 * mean + 60)
        tail_prob = sum(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in tail_range
        )
        assert -math.expm1(log_cdf) == pytest.approx(tail_prob, rel=0.03)


def test_sample_per_species_is_uniform_weighted_and_deterministic(spark, folder):
    ids_sql = f"""WITH {sql.SIGHTINGS}
        SELECT {sql.PATH_COLUMNS}, list(record_id ORDER BY record_id) FROM sighted GROUP BY ALL"""
    ids_by_path = {row[:7]: row[7] for row in fetch(folder, ids_sql)}
    occurrences = load_occurrences(spark, folder)
    rows = sampling.sample_per_species(occurrences).collect()
    assert_same_rows(
        rows, sampling.sample_per_species(occurrences.repartition(5)).collect()
    )

    samples_by_path, positions = defaultdict(list), []
    for row in rows:
        samples_by_path[row[:7]].append(row)
    assert samples_by_path.keys() == ids_by_path.keys()
    for path, sample in samples_by_path.items():
        record_count = len(ids_by_path[path])
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(record_count, 20) + 1)
        )
        assert sum(row.weight for row in sample) == pytest.approx(record_count)
        indices = {ids_by_path[path].index(row.record_id) for row in sample}
        assert len(indices) == len(sample)
        positions += [
            (index + 0.5) / record_count for index in indices if record_count > 20
        ]
    assert abs(np.mean(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


def test_preview_approximates_full_run(spark):
    input_dir = data_dir("sf0.1")
    occurrences = load_occurrences(spark, input_dir)
    exact = {
        row[:7]: row
        for row in sampling.preview_relatives(occurrences, fraction=1).collect()
    }
    rows = sampling.preview_relatives(occurrences).collect()

    total = sum(row.sampled_sightings for row in exact.values())
    assert sum(row.estimated_sightings for row in rows) == pytest.approx(
        total, rel=0.03
    )
    reliable = [row for row in rows if row.estimated_relative_sightings >= 100]
    reliable = [row for row in reliable if row.shared_rank == "genus"]
    assert (
        np.mean(
            [
                row.relative_species == exact[row[:7]].relative_species
                for row in reliable
            ]
        )
        > 0.9
    )
    rank_counts = Counter(row.shared_rank for row in exact.values())
    preview_by_rank = {row.shared_rank: row for row in rows}
    for rank in ("genus", "family", "order"):
        error = abs(preview_by_rank[rank].rank_share - rank_counts[rank] / len(exact))
        assert error <= 3 * preview_by_rank[rank].rank_share_error < 0.12
    close_matches = [
        row for row in rows if row.is_whole and row.shared_rank in ("genus", "family")
    ]
    assert close_matches and all(
        row.relative_species == exact[row[:7]].relative_species for row in close_matches
    )


def test_preview_with_fraction_one_matches_full_run(spark, odd_dir):
    preview_df = sampling.preview_relatives(
        load_occurrences(spark, odd_dir), fraction=1
    )
    assert_same_rows(
        [(*row[:8], row.relative_species) for row in preview_df.collect()],
        [row[:9] for row in fetch(odd_dir, CLOSEST_RELATIVE_SQL)],
    )
