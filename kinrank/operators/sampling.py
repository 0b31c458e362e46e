"""Deterministic sampling that is reproducible across reruns and task retries.

Records are sampled by a seeded hash of their id, so the result is independent of row order and
partitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, sqrt, struct, when, xxhash64

from kinrank.operators.ranking import collect_top_n_per_group
from kinrank.operators.relatives import closest_relative
from kinrank.operators.sightings import drop_incomplete, species_counts
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import NO_RANK, PATH, RANKS, TAXONOMY

FAMILY_KEY = RANKS[:5]


def sample_per_species(
    occurrences: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` sightings per path, with a ``weight`` that sums to its full count."""
    keyed_records = drop_incomplete(occurrences).select(
        *PATH, struct(_sampling_hash(seed).alias("number"), "record_id").alias("ticket")
    )
    return (
        collect_top_n_per_group(keyed_records, PATH, "ticket", size, into="drawn")
        .join(species_counts(occurrences), PATH)
        .selectExpr(
            *PATH, "sightings / size(drawn) AS weight", "posexplode(drawn.record_id)"
        )
        .selectExpr(*PATH, "pos + 1 AS draw_no", "col AS record_id", "weight")
    )


def preview_relatives(
    occurrences: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Run the search on a random sample, as a preview of the full run.

    Record-level sampling misses rare species, which makes matches look more distant than they
    are. The preview therefore samples a ``fraction`` of the families in full (cluster sampling),
    plus the same fraction of the other records to find candidates outside them. The match-rank
    report uses only paths from fully sampled families, whose genus and family matches are exact.

    Returns:
        One row per sampled path with its relative; ``is_whole`` flags fully sampled families.
        ``estimated_sightings`` and ``estimated_relative_sightings`` scale the sampled counts up,
        and ``standard_error`` applies to the former. ``rank_species`` counts the paths of fully
        sampled families that matched at the same ``shared_rank`` (``None`` if unmatched).
        ``rank_share`` estimates that rank's share of the full report, with the standard error
        ``rank_share_error``. These three are null if no family was fully sampled.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")

    def is_sampled(hash_value: Column) -> Column:
        return pmod(hash_value, lit(2**32)) < fraction * 2**32

    is_family_sampled = is_sampled(xxhash64(lit(seed), *FAMILY_KEY))
    n_sampled = col("sightings")
    probability = when(is_family_sampled, 1.0).otherwise(fraction)
    counts = species_counts(
        occurrences.filter(is_family_sampled | is_sampled(_sampling_hash(seed)))
    )
    counts = counts.select(
        *PATH,
        n_sampled.alias("sampled_sightings"),
        is_family_sampled.alias("is_whole"),
        F.round(n_sampled / probability).cast("long").alias("sightings"),
        (sqrt(n_sampled * (1 - probability)) / probability).alias("standard_error"),
    )
    matches = materialize(closest_relative(counts).fillna({"shared_rank": NO_RANK}))
    rank_estimates = _build_rank_estimates(matches.filter("is_whole"), fraction)
    return (
        matches.withColumn("line", rank_estimates)
        .select(*matches.columns, "line.*")
        .withColumnRenamed("sightings", "estimated_sightings")
        .withColumnRenamed("relative_sightings", "estimated_relative_sightings")
    )


def _build_rank_estimates(matches: DataFrame, fraction: float) -> Column:
    """Build the estimates for a row's ``shared_rank``, with standard errors clustered by family."""
    ranks = [*TAXONOMY.labels, NO_RANK]
    families = (
        matches.groupBy(struct(*FAMILY_KEY))
        .pivot("shared_rank", ranks)
        .count()
        .fillna(0)
    )
    n_paths = sum(map(col, ranks))
    moments = [array(*map(F.sum, [n, n * n, n * n_paths])) for n in map(col, ranks)]
    total, total_sum_sq, *moments = families.agg(
        F.sum(n_paths), F.sum(n_paths**2), *moments
    ).first()
    estimates = lit(None)
    for rank, (rank_count, sum_sq, sum_products) in zip(
        ranks, moments if total else []
    ):
        share = rank_count / total
        residual_sum_sq = max(
            sum_sq - 2 * share * sum_products + share**2 * total_sum_sq, 0
        )
        values = rank_count, share, math.sqrt((1 - fraction) * residual_sum_sq) / total
        estimates = when(
            col("shared_rank") == rank, struct(*map(lit, values))
        ).otherwise(estimates)
    return estimates.cast(
        "struct<rank_species: long, rank_share: double, rank_share_error: double>"
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "record_id")
