"""Evaluate the models on held-out records and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import expr

from kinrank.models import kmeans
from kinrank.models.country_suggestions import BASE_SPILLOVER, suggest_species
from kinrank.models.missing_species import predict_missing_species
from kinrank.models.ranges import (
    OWN_CELL_SHARE,
    REACH_DEGREES,
    SPREAD_DEGREES,
    predict_ranges,
)
from kinrank.models.regions import cluster_regions
from kinrank.models.reidentification import predict_reidentification
from kinrank.plans import sql
from kinrank.sources.tables import load_occurrences, load_table
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.tables import make_df, path

IS_TRAINING = "year(published_at) < 2024"
PAST = datetime(2023, 12, 31, 23, 59)
LATER = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture
def occurrences(spark, folder):
    return load_occurrences(spark, folder)


def records(spark, *groups):
    """Build synthetic occurrences from (row count, taxonomy path, extra columns) tuples."""
    rows = (
        {"published_at": PAST, **path(text), **columns}
        for row_count, text, columns in groups
        for _ in range(row_count)
    )
    return make_df(
        spark, "occurrences", ({"record_id": n, **row} for n, row in enumerate(rows))
    )


def test_species_prediction_falls_back_to_available_features(spark):
    north = {
        "country_code": "XA",
        "latitude": 60.0,
        "longitude": 5.0,
        "event_time": PAST,
    }
    south = {
        "country_code": "",
        "latitude": -30.0,
        "longitude": 5.0,
        "event_time": LATER,
    }
    occurrences = records(
        spark,
        (1, "K P C O F G -", {"country_code": ""}),
        (
            1,
            "K P C O F G -",
            {"country_code": "XZ", "latitude": -29.0, "longitude": 6.0},
        ),
        (
            1,
            "K P C O F G -",
            {"latitude": 999.0, "longitude": math.nan, "event_time": LATER},
        ),
        (1, "K P C O F G -", {}),
        (1, "K P C O F G unheard of", {**south, "published_at": LATER}),
        (1, "K P C O Other G -", south),
        (9, "K P C O F G northern", north),
        (4, "K P C O F G southern", south),
    )
    assert [
        row[:3] for row in sorted(predict_missing_species(occurrences).collect())
    ] == [
        (0, False, "southern"),
        (1, False, "southern"),
        (2, False, "southern"),
        (3, False, "northern"),
        (4, True, "southern"),
    ]


def test_species_prediction_beats_most_frequent_in_genus_baseline(occurrences, folder):
    targets_sql = f"""
        WITH {sql.SIGHTINGS},
        trained AS (
            SELECT {sql.RANK_COLUMNS}, list(species ORDER BY seen DESC, species) AS known
            FROM (SELECT {sql.PATH_COLUMNS}, count(*) AS seen
                  FROM sighted WHERE {IS_TRAINING} GROUP BY ALL)
            GROUP BY ALL)
        SELECT record_id, species, known FROM occurrences JOIN trained USING ({sql.RANK_COLUMNS})
        WHERE species IS NULL OR NOT {IS_TRAINING} ORDER BY record_id"""
    rows = sorted(predict_missing_species(occurrences).collect())
    model_hits = []
    baseline_hits = []
    confidences = []
    for row, (record_id, species, candidates) in zip(
        rows, fetch(folder, targets_sql), strict=True
    ):
        assert (row.record_id, row.held_out) == (record_id, species is not None)
        assert row.predicted_species in candidates and 0 <= row.confidence <= 1
        if row.held_out:
            model_hits.append(row.predicted_species == species)
            baseline_hits.append(candidates[0] == species)
            confidences.append(row.confidence)
    assert np.mean(model_hits) >= np.mean(baseline_hits) + 0.08
    assert np.mean(confidences) == pytest.approx(np.mean(model_hits), abs=0.1)

    masked = occurrences.withColumn(
        "species", expr(f"if({IS_TRAINING}, species, NULL)")
    )
    assert_same_rows(
        predict_missing_species(masked.drop("taxon_id", "taxon_rank"))
        .drop("held_out")
        .collect(),
        [(row.record_id, row.predicted_species, row.confidence) for row in rows],
    )


LABELS = f"""
    SELECT record_id, EXISTS (
               FROM occurrence_changes c WHERE c.record_id = o.record_id
               AND change_type <> 'delete' AND c.species IS DISTINCT FROM o.species),
           NOT {IS_TRAINING}
    FROM occurrences o"""


def test_edge_case_records_get_label_and_risk_score(spark, odd_dir):
    occurrences = load_occurrences(spark, odd_dir)
    changes = load_table(spark, odd_dir, "occurrence_changes")
    rows = predict_reidentification(occurrences, changes).collect()
    assert_same_rows([row[:3] for row in rows], fetch(odd_dir, LABELS))
    assert all(0 < row.risk < 1 for row in rows)
    never_revised = predict_reidentification(
        occurrences, changes.where("change_type = 'delete'")
    )
    assert {row.risk for row in never_revised.collect()} == {0}


def test_risk_ranks_revised_records_first(spark, occurrences, folder):
    changes = load_table(spark, folder, "occurrence_changes")
    scored = (
        predict_reidentification(occurrences, changes)
        .toPandas()
        .sort_values("record_id")
    )
    assert_same_rows(
        scored.drop(columns="risk").itertuples(index=False), fetch(folder, LABELS)
    )
    assert scored.risk.between(0, 1).all()
    held_out = scored[scored.held_out]
    ranks = held_out.risk.rank()
    revised = held_out.revised
    assert (ranks[revised].mean() - (revised.sum() + 1) / 2) / (~revised).sum() >= 0.8

    train_changes = changes.join(
        occurrences.where(IS_TRAINING), "record_id", "left_semi"
    )
    masked = predict_reidentification(occurrences, train_changes).toPandas()
    assert np.allclose(masked.sort_values("record_id").risk, scored.risk, atol=1e-4)


def test_cells_with_same_family_distribution_share_a_region(spark):
    def make_coordinates(longitude):
        return {"latitude": -0.5, "longitude": longitude}

    occurrences = records(
        spark,
        (20, "K P C O F G a", make_coordinates(-180.0)),
        (60, "K P C O F H b", make_coordinates(180.0)),
        (20, "K P C Other F G a", make_coordinates(3.5)),
        (19, "K P C O F G a", make_coordinates(7.0)),
        (5, "K - C O F G a", make_coordinates(7.0)),
        (30, "K P C O F G a", {"latitude": 0.0, "longitude": 0.0}),
    )
    west, middle, east = sorted(cluster_regions(occurrences).collect())
    assert [row[:3] for row in (west, middle, east)] == [
        (-1, -180, 20),
        (-1, 3, 20),
        (-1, 180, 60),
    ]
    assert west.region_no == east.region_no != middle.region_no


def squared_distances(profiles, labels):
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((profiles[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(profiles, rng):
    """Return the within-cluster sum of squares of one k-means run with k-means++ seeding."""
    distances = ((profiles - rng.choice(profiles)) ** 2).sum(axis=1)[:, None]
    while distances.shape[1] < 8:
        min_distances = distances.min(axis=1)
        centroid = rng.choice(profiles, p=min_distances / min_distances.sum())
        distances = np.column_stack(
            [distances, ((profiles - centroid) ** 2).sum(axis=1)]
        )
    for _ in range(50):
        distances = squared_distances(profiles, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_reference_kmeans(occurrences, folder):
    located_sql = f"""
        WITH {sql.SIGHTINGS}
        SELECT floor(latitude)::INTEGER, floor(longitude)::INTEGER,
               concat_ws('/', kingdom, phylum, tax_class, tax_order, family)
        FROM sighted WHERE {sql.IS_LOCATED}"""
    sightings = pd.DataFrame(fetch(folder, located_sql))
    counts = pd.crosstab([sightings[0], sightings[1]], sightings[2])
    counts = counts[counts.sum(axis=1) >= 20]
    rows = sorted(cluster_regions(occurrences).collect())
    assert [row[:3] for row in rows] == [
        (*cell, n) for cell, n in counts.sum(axis=1).items()
    ]

    labels = np.array([row.region_no - 1 for row in rows])
    assert set(labels) == set(range(8))
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    distances = squared_distances(profiles, labels)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    min_cost = min(
        compute_kmeans_cost(profiles, np.random.default_rng(seed)) for seed in range(10)
    )
    assert distances[np.arange(len(labels)), labels].sum() <= 1.25 * min_cost


def test_clustering_converges_without_collecting_centroids_to_driver(
    spark, monkeypatch
):
    iteration_counts, original_fit = [], KMeans.fit

    def spy_fit(estimator, profiles):
        model = original_fit(estimator, profiles)
        iteration_counts.append(model.summary.numIter)
        return model

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(kmeans, "ENTRIES_PER_BLOCK", 50)
    counts = np.random.default_rng(0).integers(1, 9, (40, 6))
    groups = (
        (count, f"K P C O F{family} G a", {"latitude": 0.5, "longitude": cell + 0.5})
        for (cell, family), count in np.ndenumerate(counts)
    )
    regions = cluster_regions(
        records(spark, *groups), regions=4, min_sightings=1, restarts=2
    )
    labels = np.array([row.region_no - 1 for row in sorted(regions.collect())])
    distances = squared_distances(counts / counts.sum(axis=1, keepdims=True), labels)
    assert set(labels) == set(range(4)) and (distances.argmin(axis=1) == labels).all()
    assert iteration_counts == [0, 0]


def fetch_reported_counts(folder, condition):
    counts_sql = f"""
        WITH {sql.SIGHTINGS} SELECT country_code, species, count(*) FROM sighted
        WHERE country_code IS NOT NULL AND {condition} GROUP BY ALL"""
    return {
        (country, species): count
        for country, species, count in fetch(folder, counts_sql)
    }


def rank_unreported_species(counts, score_fn, top_n):
    """Yield the top N unreported species for each country, scored by brute force."""
    for country in {country for country, _ in counts}:
        candidates = {
            species for _, species in counts if (country, species) not in counts
        }
        ranked = sorted(
            (-score_fn(country, species), species) for species in candidates
        )
        for position, (_, species) in enumerate(ranked[:top_n], start=1):
            yield country, position, species


@pytest.mark.parametrize(
    ("tables", "places"), [("ordinary", 20), ("odd", 3), ("odd", 200)]
)
def test_suggestions_match_brute_force_ranking(spark, folder, odd_dir, tables, places):
    folder = odd_dir if tables == "odd" else folder
    counts = fetch_reported_counts(folder, IS_TRAINING)
    abundance = Counter()
    top_country = {}
    spillover = defaultdict(Counter)
    for (country, species), n in sorted(
        counts.items(), key=lambda item: (-item[1], item[0])
    ):
        abundance[species] += n
        top_country.setdefault(species, country)
    for (country, species), n in counts.items():
        spillover[top_country[species]][country] += (
            math.log(abundance[species]) * n / abundance[species]
        )

    def score(country, species):
        weights = spillover[top_country[species]]
        share = round(weights[country] / (sum(weights.values()) + 1), 9)
        return abundance[species] * (share + BASE_SPILLOVER)

    suggestions = suggest_species(load_occurrences(spark, folder), places)
    assert_same_rows(
        suggestions.collect(), rank_unreported_species(counts, score, places)
    )


def test_suggestions_beat_popularity_baseline(occurrences, folder):
    train = fetch_reported_counts(folder, IS_TRAINING)
    held_out = fetch_reported_counts(folder, f"NOT {IS_TRAINING}")
    abundance = Counter()
    for (_, species), count in train.items():
        abundance[species] += count

    def count_hits(suggestions):
        return sum(
            (country, species) in held_out for country, _, species in suggestions
        )

    baseline = rank_unreported_species(train, lambda _, species: abundance[species], 20)
    assert count_hits(suggest_species(occurrences).collect()) >= 1.5 * count_hits(
        baseline
    )


def test_predicted_cells_match_brute_force_ranking(spark):
    rng = np.random.default_rng(3)
    cells = {
        "G near": [(int(lat), int(lon)) for lat, lon in rng.integers(0, 5, (60, 2))],
        "H far": [(int(lat), int(lon)) for lat, lon in rng.integers(3, 6, (90, 2))],
        "G rare": [(4, 4), (4, 5)],
        "G on the date line": [(10, 179)],
        "G across it": [(11, -179)] * 6,
        "G never located": [(None, None)],
    }
    groups = (
        (1, f"K P C O F {name}", {"latitude": lat, "longitude": lon and lon + 0.5})
        for name, coords in cells.items()
        for lat, lon in coords
    )
    rows = predict_ranges(
        records(spark, *groups), cells=12, donors=2, borrowing=0.45
    ).collect()

    unlocated = [(None, None), (0, 0)]
    cells = {
        name: [c for c in coords if c not in unlocated]
        for name, coords in cells.items()
    }
    sampling_effort = Counter(cell for coords in cells.values() for cell in coords)

    def compute_kernel_weights(origin):
        raw_weights = {}
        for cell, count in sampling_effort.items():
            offsets = abs(cell[0] - origin[0]), abs(
                (cell[1] - origin[1] + 180) % 360 - 180
            )
            if max(offsets) <= REACH_DEGREES:
                raw_weights[cell] = count * math.exp(
                    -((math.hypot(*offsets) / SPREAD_DEGREES) ** 2) / 2
                )
        scale = (1 - OWN_CELL_SHARE) / sum(raw_weights.values())
        normalized = Counter(
            {cell: weight * scale for cell, weight in raw_weights.items()}
        )
        return normalized + Counter({origin: OWN_CELL_SHARE})

    def compute_donor_weights(donor, position):
        scale = 0.3 / position / len(cells[donor])
        return Counter(
            {cell: count * scale for cell, count in Counter(cells[donor]).items()}
        )

    for name in ("G rare", "G on the date line", "G never located"):
        weights = compute_donor_weights("G near", 1) + compute_donor_weights("H far", 2)
        for origin in cells[name]:
            weights += compute_kernel_weights(origin)
        total = len(cells[name]) + 0.45
        actual = [row for row in rows if f"G {row.species}" == name]
        scores = [row.score * total for row in actual]
        assert scores == pytest.approx(
            [weights[r.cell_latitude, r.cell_longitude] for r in actual]
        )
        assert sorted(scores) == pytest.approx(sorted(weights.values())[-12:])


def test_borrowing_weight_is_learned_when_donors_predict_better_than_own_sightings(
    spark,
):
    def make_sighting(lat, year):
        return {
            "latitude": lat + 0.5,
            "longitude": 0.5,
            "published_at": datetime(year, 1, 1),
        }

    occurrences = records(
        spark,
        (40, "K P C O F G common", make_sighting(40, 2020)),
        (1, "K P C O F G settled", make_sighting(10, 2020)),
        (2, "K P C O F G settled", make_sighting(40, 2023)),
        (1, "K P C O F G stray", make_sighting(10, 2023)),
        (1, "L P C O F G nowhere", {}),
    )

    def predict_top_latitudes(**options):
        rows = predict_ranges(occurrences, cells=1, **options).collect()
        return {row.species: row.cell_latitude for row in rows}

    assert predict_top_latitudes() == {"settled": 40, "stray": 40, "nowhere": 40}
    assert predict_top_latitudes(borrowing=0) == {
        "settled": 40,
        "stray": 10,
        "nowhere": 40,
    }


def test_predicted_ranges_cover_held_out_sightings(spark):
    folder = data_dir("sf0.1")
    ranges = defaultdict(dict)
    for row in predict_ranges(
        load_occurrences(spark, folder).where(IS_TRAINING)
    ).collect():
        assert row.sightings < 5 and row.score > 0
        ranges[row[:7]][row.cell_latitude, row.cell_longitude] = row
    for cells in ranges.values():
        scores = [
            row.score for row in sorted(cells.values(), key=lambda row: row.place)
        ]
        assert scores == sorted(scores, reverse=True) and sum(scores) <= 1 + 1e-9

    located_sql = f"""
        WITH {sql.SIGHTINGS}
        SELECT {sql.PATH_COLUMNS}, floor(latitude)::INTEGER, floor(longitude)::INTEGER,
               {IS_TRAINING}
        FROM sighted WHERE {sql.IS_LOCATED}"""
    train_paths_sql = f"""
        WITH {sql.SIGHTINGS} SELECT {sql.PATH_COLUMNS} FROM sighted WHERE {IS_TRAINING}"""
    sightings = [(row[:7], row[7:9], row[9]) for row in fetch(folder, located_sql)]
    train = [(path, cell) for path, cell, is_train in sightings if is_train]
    held_out = [
        (path, cell)
        for path, cell, is_train in sightings
        if not is_train and path in ranges
    ]
    top_cells = dict(Counter(cell for _, cell in train).most_common(20))
    train_pairs = set(train)
    hits = [ranges[path][cell] for path, cell in held_out if cell in ranges[path]]
    assert len(hits) > len(held_out) / 3
    assert len(hits) > 1.5 * sum(sighting in train_pairs for sighting in held_out)
    assert len(hits) > 1.5 * sum(cell in top_cells for _, cell in held_out)
    assert len(ranges) == sum(
        n < 5 for n in Counter(fetch(folder, train_paths_sql)).values()
    )
