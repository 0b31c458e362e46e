"""Tests for Hilbert curve nearest neighbour search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kinrank.llm import queries
from kinrank.llm.hilbert import hilbert_index
from kinrank.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import table, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force(rows: list[tuple], query_stride: int, k: int = 5) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], float)
    norms = np.linalg.norm(matrix, axis=1)
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).sum(axis=1) / (norms * norms[query])
        top_k = [
            candidate for candidate in np.lexsort((ids, -scores)) if candidate != query
        ][:k]
        results += [
            (int(ids[query]), rank + 1, int(ids[idx]), scores[idx])
            for rank, idx in enumerate(top_k)
        ]
    return results


def recall(actual, expected) -> float:
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_small_windows_achieve_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = np.tile(rng.normal(size=(300, 32)), (10, 1)) + 0.15 * rng.normal(
        size=(3000, 32)
    )
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_embeddings_df(spark, rows)
    single_pass_config = CurveSearchConfig(curves=6, window=16, recall=0)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), search=single_pass_config
    )
    assert recall(neighbours_df.collect(), brute_force(rows, 7)) > 0.95


def test_adds_curves_until_recall_target_is_met_on_unclustered_vectors(spark_at_scale):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(2000, 24)).tolist()))
    vectors_df = make_embeddings_df(spark_at_scale, rows)
    undersized_config = CurveSearchConfig(curves=8, window=32, sample=60)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), search=undersized_config
    )
    assert recall(neighbours_df.collect(), brute_force(rows, 5)) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    random_vectors = np.random.default_rng(3).normal(size=(90, 4)).tolist()
    rows = [
        (n, [1.0, 2.0, 3.0, 4.0] if n % 3 == 0 else random_vectors[n])
        for n in range(90)
    ]
    vectors_df = make_embeddings_df(spark, rows)
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df).collect(), brute_force(rows, 1)
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [-1e-300]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(spark, rows + list(enumerate(invalid_vectors, 10))),
        "vector",
        "ids",
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert_same_rows(neighbours_df.collect(), [(0, 1, 1, 0.6), (0, 2, 2, -1.0)])


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, []), make_embeddings_df(spark, [])
        ).collect()
        == []
    )


def test_report_on_sample_embeddings(spark):
    input_dir = data_dir("sf0.01")
    report_df = queries.embedding_neighbours(spark, input_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    expected = brute_force(
        fetch(input_dir, "SELECT vec_id, embedding FROM embeddings"), 50
    )
    assert_same_rows(report_df.collect(), expected)
