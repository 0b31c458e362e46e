"""Closed-form approximations of the Poisson distribution, for means from one to billions."""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    transform,
    when,
)

# Probabilities are clamped to this minimum so that a log probability can be subtracted back out
# of a sum without losing the other terms to floating-point rounding.
MIN_PROBABILITY = 1e-20


def poisson_quantiles(mean: Column, num_bins: int) -> Column:
    """Return an array of Poisson quantiles at the midpoints of ``num_bins`` equal-probability bins.

    Uses the Cornish-Fisher expansion (Giles, ACM Transactions on Mathematical Software, 2016).
    """
    z_scores = [NormalDist().inv_cdf((i + 0.5) / num_bins) for i in range(num_bins)]
    stddev = sqrt(mean)

    def approximate_quantile(z: Column) -> Column:
        value = mean + stddev * z + (2 + z * z) / 6 - z * (2 + z * z) / (72 * stddev)
        return greatest(floor(value), lit(0))

    return transform(lit(z_scores), approximate_quantile)


def normal_deviate(count: Column, mean: Column) -> Column:
    """Return the z-score at which the standard normal CDF equals the Poisson CDF at ``count``.

    Uses the Peizer-Pratt approximation (JASA, 1968), which stays accurate far into the tails.
    """
    rel_diff = (count + 0.5 - mean) / mean
    correction = when(F.abs(rel_diff) < 1e-4, 1 - rel_diff / 3).otherwise(
        2 * ((1 + rel_diff) * log1p(rel_diff) - rel_diff) / (rel_diff * rel_diff)
    )
    return (count - mean + 2 / 3 + 0.022 / (count + 1)) * sqrt(correction / mean)


def log_normal_cdf(z: Column) -> Column:
    """Return the log of the standard normal CDF at ``z``.

    Uses the Borjesson-Sundberg approximation (IEEE Transactions on Communications, 1979), which
    has a relative error below 0.3% anywhere in the tail.
    """
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail_prob = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    log_tail_prob = log(greatest(tail_prob, lit(MIN_PROBABILITY)))
    return when(z > 0, log1p(-tail_prob)).otherwise(log_tail_prob)
