"""A quality classifier that learns a ranking from preference pairs (Bradley and Terry, 1952).

Each document has a *strength*, linear in its text features, and is preferred to another with
probability ``sigmoid(difference of strengths)``. Strengths are only defined up to a constant, so
the decision threshold is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    exp,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kinrank.llm.blocks import Batches, list_array, iter_text_blocks
from kinrank.llm.documents import (
    join_by_document_key,
    select_keyed_texts,
    column_sql_type,
    drop_by_document_key,
)
from kinrank.llm.text_features import (
    compute_deviation_features,
    compute_text_statistics,
)
from kinrank.sources.scratch import keeps_only_result, materialize

BLOCK_BYTES = 2**20
MAX_TRAINING_ROWS = 20_000
PAIRS_PER_ROW = 4
RIDGE = 0.1
NEWTON_STEPS = 30

# Strengths are clipped and binned to bound the size of the histogram used for quantiles.
MAX_STRENGTH = 200
STEPS_PER_UNIT = 50
QUANTILES = 1000


@dataclass(frozen=True)
class Ranking:
    """A fitted model: the median statistics of good texts, and weights for deviations from them."""

    typical: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, statistics: np.ndarray, is_positive: np.ndarray) -> "Ranking":
        """Fit on preference pairs, dropping any deviation feature that gets a positive weight.

        Such a weight is sampling noise, and would reward unseen kinds of low-quality text.
        """
        medians = np.median(statistics[is_positive], axis=0)
        features = compute_deviation_features(statistics, medians)
        positive_idx, negative_idx = build_preference_pairs(is_positive)
        differences = features[positive_idx] - features[negative_idx]
        while ((weights := fit_bradley_terry(differences)) > 0).any():
            differences[:, weights > 0] = 0
        return cls(medians, weights)

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        raw_strengths = (
            compute_deviation_features(statistics, self.typical) * self.weights
        ).sum(axis=1)
        return np.clip(raw_strengths, -MAX_STRENGTH, MAX_STRENGTH)

    def column(self) -> Column:
        """Return a column that computes each row's strength from its ``statistics``."""

        def score_batch(batch: pa.Array) -> pa.Array:
            statistics = batch.flatten().to_numpy().reshape(len(batch), -1)
            return pa.array(self.strengths(statistics.astype(float)))

        return arrow_udf(score_batch, "double")("statistics")


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    reject_share: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, so identical texts get the same score and prediction. Null texts
    and texts without words score 0. If the labels don't include both classes, all others score 1.

    Args:
        labels: ``doc_id`` and ``quality``, 1 or 0. Null ids, other values and ids with
            conflicting labels are ignored.
        threshold: The score assigned to a document exactly at the cutoff quantile.
        reject_share: The cutoff quantile. Defaults to the one that best fits the labels, in
            steps of 0.001.
        max_training_rows: Maximum number of labelled documents to train on, sampled by hash.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    scores = _compute_scores(
        documents, labels, threshold, reject_share, max_training_rows
    )
    predicted = (col("score") >= threshold).cast("int")
    return join_by_document_key(documents, scores.withColumn("predicted", predicted))


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Keep the rows that :func:`score_quality` classifies as good, with their columns unchanged."""
    scores = _compute_scores(documents, labels, 0.5, reject_share, max_training_rows)
    return drop_by_document_key(documents, scores.filter("score < 0.5"))


@keeps_only_result
def _compute_scores(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float,
    reject_share: float | None,
    max_training_rows: int,
) -> DataFrame:
    texts = select_keyed_texts(documents)
    schema = f"key {column_sql_type(texts, 'key')}, statistics array<float>"
    doc_stats = materialize(texts.mapInArrow(_extract_statistics, schema))
    has_words = col("statistics")[0] > 0
    statistics, is_positive = _sample_training_data(
        doc_stats.filter(has_words), labels, max_training_rows
    )
    score = lit(1.0)
    if 0 < is_positive.sum() < len(is_positive):
        model = Ranking.fit(statistics, is_positive)
        cutoffs = _compute_quantile_thresholds(
            doc_stats.filter(has_words), model.column()
        )
        if reject_share is None:
            cutoff = _select_best_threshold(
                cutoffs, model.strengths(statistics), is_positive
            )
        else:
            cutoff = cutoffs[round(reject_share * QUANTILES)]
        log_odds = (
            model.column() - float(cutoff) + math.log(threshold / (1 - threshold))
        )
        score = 1 / (1 + exp(-log_odds))
    score = when(has_words, score).otherwise(0.0)
    return doc_stats.select("key", score.alias("score")).distinct()


def build_preference_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices of positive and negative rows. Each row appears in several pairs."""
    num_pairs = PAIRS_PER_ROW * len(is_positive)
    positive_idx, negative_idx = (
        np.resize(np.flatnonzero(mask), num_pairs)
        for mask in (is_positive, ~is_positive)
    )
    return positive_idx, np.random.default_rng(0).permutation(negative_idx)


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Minimize the logistic loss on positive-minus-negative features using Newton's method."""
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.05)
    scaled = differences / scale
    weights = np.zeros(scaled.shape[1])
    for _ in range(NEWTON_STEPS):
        misrank_prob = (1 - np.tanh(scaled @ weights / 2)) / 2
        gradient = RIDGE * weights - scaled.T @ misrank_prob
        hessian = (scaled.T * (misrank_prob * (1 - misrank_prob))) @ scaled
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def _extract_statistics(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        statistics = compute_text_statistics(block["text"].to_pylist()).astype(
            np.float32
        )
        stats_array = list_array(
            np.full(len(block), statistics.shape[1]), statistics.ravel()
        )
        yield pa.record_batch({"key": block["key"], "statistics": stats_array})


def _sample_training_data(
    doc_stats: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, ...]:
    """Collect the statistics and boolean labels of up to ``max_rows`` labelled documents."""
    consistent_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    labelled = materialize(
        doc_stats.join(consistent_labels, col("key.doc_id") == col("doc_id"))
    )
    uniform_hash = shiftrightunsigned(xxhash64("key"), 11) / 2.0**53
    sampled = (
        labelled.filter(uniform_hash * labelled.count() <= max_rows)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
    rows = sampled.select("statistics", "quality").collect()
    statistics = np.array([row.statistics for row in rows])
    return statistics, np.array([row.quality == 1 for row in rows])


def _compute_quantile_thresholds(doc_stats: DataFrame, strength: Column) -> np.ndarray:
    """Return the strength cutoff for each rejection rate from 0 to 1, in ``QUANTILES`` steps.

    Each cutoff is the midpoint of the two adjacent strengths, or just below them if they tie.
    """
    binned = doc_stats.select(floor(strength * STEPS_PER_UNIT).alias("step"))
    histogram = binned.groupBy("step").count().collect()
    bins, counts = np.array(sorted(histogram)).T
    midpoint_ranks = (np.arange(QUANTILES) + 0.5) / QUANTILES * counts.sum()
    midpoint_bins = bins[np.searchsorted(np.cumsum(counts), midpoint_ranks)]
    cutoffs = np.concatenate(
        [[bins[0] - 1], (midpoint_bins[:-1] + midpoint_bins[1:]) / 2, [bins[-1] + 1]]
    )
    return cutoffs / STEPS_PER_UNIT - 1e-9


def _select_best_threshold(
    cutoffs: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the cutoff with the fewest misclassifications, breaking ties by balanced log loss."""

    def compute_cost(cutoff: float) -> tuple[int, float]:
        negative_margin = np.where(is_positive, cutoff - strengths, strengths - cutoff)
        loss = np.logaddexp(0, negative_margin)
        return (
            np.count_nonzero(negative_margin > 0),
            loss[is_positive].mean() + loss[~is_positive].mean(),
        )

    return min(np.unique(cutoffs), key=compute_cost)
