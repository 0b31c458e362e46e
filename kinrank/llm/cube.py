"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), on two totals.

Sampling unit ``i`` represents ``doc_counts[i]`` documents of ``sizes[i]`` words each, and has
inclusion probability ``probs[i]``. The *flight phase* is a random walk on the probabilities that
preserves the expected document and word totals, and runs until at most two are fractional. Each
step preserves every probability in expectation. The *landing phase* rounds the remaining ones.
"""

from itertools import product

import numpy as np

NUM_BALANCING_CONSTRAINTS = 2
TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, doc_counts: np.ndarray, rng
) -> np.ndarray:
    """Resolve all but at most two inclusion probabilities to 0 or 1.

    Units must be sorted by size, descending. Each step targets the largest undecided unit and
    adjusts the others to compensate. This leaves small units for the landing phase, which keeps
    its rounding error small.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > NUM_BALANCING_CONSTRAINTS:
        p = probs[undecided]
        direction = _null_space_direction(p, sizes[undecided], doc_counts[undecided])
        max_forward = 1 / np.maximum(direction / (1 - p), -direction / p).max()
        max_backward = 1 / np.maximum(direction / p, -direction / (1 - p)).max()
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        p += step * direction
        probs[undecided] = np.where(p * (1 - p) < TOLERANCE, p > 0.5, p)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Round the few undecided probabilities, minimizing the error in words, then in documents."""
    undecided = _undecided_indices(probs)

    def compute_imbalance(rounded: tuple[int, ...]) -> tuple[float, float]:
        doc_deltas = (rounded - probs[undecided]) * doc_counts[undecided]
        return abs(doc_deltas @ sizes[undecided]), abs(doc_deltas.sum())

    rounded_probs = probs.copy()
    rounded_probs[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded_probs


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_space_direction(
    probs: np.ndarray, sizes: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Return a direction that adds one document to the pivot unit and preserves both totals.

    This is the least-squares solution, weighted by each unit's inclusion variance. The pivot is
    the first unit, unless all other units share one different size and so cannot compensate for
    it. In that case the first unit is held fixed and the second becomes the pivot.
    """
    pivot = int(sizes[0] != sizes[1] == sizes[-1])
    others = slice(pivot + 1, None)
    variances = (probs * (1 - probs) * doc_counts)[others]
    weights = variances / variances.sum()
    if sizes[pivot + 1] != sizes[-1]:
        deviations = sizes - sizes[others][variances.argmax()]
        deviations = deviations - weights @ deviations[others]
        weights = weights * (
            1
            + deviations[others]
            * deviations[pivot]
            / (weights @ deviations[others] ** 2)
        )
    return np.concatenate([np.zeros(pivot), [1], -weights]) / doc_counts
