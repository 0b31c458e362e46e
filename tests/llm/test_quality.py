"""Tests for quality ranking, evaluated on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa

from kinrank.llm import queries, recipe
from kinrank.llm.quality import drop_low_quality, fit_bradley_terry, score_quality
from tests.helpers import data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    table,
    with_conflicting_columns,
)

ROWS = [
    (n, make_prose(n, 40 + n) if n % 7 else make_low_quality_text(n, 40 + n))
    for n in range(280)
]
LABELS = [(n, int(n % 7 > 0)) for n in range(140)]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        feature_diffs * np.where(first_wins, 1, -1)[:, None]
    )
    assert np.abs(fitted_weights - true_weights).max() < 0.1


def test_scores_unlabelled_and_edge_case_documents(spark_at_scale):
    rows = ROWS + make_edge_case_rows()
    edge_case_labels = [
        (None, 1),
        (200, None),
        (201, 0),
        (201, 1),
        (1, 1),
        (5000, 0),
        (9001, 1),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark_at_scale, rows), "score", "quality", "statistics"
    )
    labels_df = with_conflicting_columns(
        labels(spark_at_scale, LABELS + edge_case_labels), "text"
    )
    scored_rows = score_quality(corpus_df, labels_df, max_training_rows=120).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    predictions = {row.doc_id: row.predicted for row in scored_rows}
    assert [predictions[n] for n in range(280)] == [int(n % 7 > 0) for n in range(280)]
    assert predictions[9005] == predictions[9007] == 1
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}


def test_reject_share_controls_fraction_dropped(spark):
    filtered_df = drop_low_quality(
        make_documents_df(spark, ROWS), labels(spark, LABELS), reject_share=0.5
    )
    assert abs(filtered_df.count() - 140) <= 5


def test_rejects_nothing_without_preference_pairs(spark):
    scored_df = score_quality(
        make_documents_df(spark, ROWS[:9]), labels(spark, [(1, 1)])
    )
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(1, 1)}
    assert (
        score_quality(make_documents_df(spark, []), labels(spark, [])).collect() == []
    )


def test_excludes_held_out_labels_from_training(spark):
    training_ids = {
        row.doc_id
        for row in recipe.get_training_labels(labels(spark, LABELS)).collect()
    }
    assert training_ids == {
        doc_id for doc_id, _ in LABELS if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_held_out_accuracy_on_sample_corpus(spark):
    input_dir = data_dir("sf0.1")
    true_labels = dict(fetch(input_dir, "SELECT doc_id, quality FROM labels"))
    report = queries.quality_scores(spark, input_dir).collect()
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in report
        if r.held_out and r.doc_id in true_labels
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) > 0.98
