"""Detect ties between relatives and estimate how sensitive each match is to sampling noise.

Matches are grouped by ``TIE_KEY``: the shared taxon and the chosen relative's count. A taxon has
at most two such groups, however many species are matched in it, so the computation runs per group
rather than per pair of species.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    transform,
    zip_with,
)

from kinrank.functions import poisson
from kinrank.functions.lineage import explode_ancestry, lineage_array, rank_depth
from kinrank.operators.joins import lookup
from kinrank.operators.ranking import collect_top_n_per_group
from kinrank.operators.relatives import closest_relative
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, RANKS

TIE_KEY = ["taxon", "relative_sightings"]


def tied_relatives(counts: DataFrame) -> DataFrame:
    """Find paths whose relative was chosen by a tie-break on species name.

    A tie is the set of names that have the relative's count in the shared taxon. It is the same
    for all paths with the same ``TIE_KEY``, except that each path excludes its own name.
    """
    matches, candidates = _get_matches_and_candidates(counts)
    names = materialize(
        candidates.withColumnRenamed("sightings", "relative_sightings").distinct()
    )
    tie_sizes = (
        names.groupBy(TIE_KEY).agg(expr("count(*) AS names")).filter("names > 1")
    )
    last_two = collect_top_n_per_group(
        names, TIE_KEY, "species", 2, into="last_names", descending=True
    )
    tied_matches = lookup(matches, tie_sizes.join(last_two, TIE_KEY), TIE_KEY, "inner")
    own_name_flags = names.withColumn("is_own", lit(1))
    return (
        lookup(tied_matches, own_name_flags, [*TIE_KEY, "species"], costly=True)
        .selectExpr(
            *PATH,
            "shared_rank",
            "relative_sightings",
            "names - coalesce(is_own, 0) AS tied_names",
            "relative_species AS first_name",
            "if(last_names[0] = species, last_names[1], last_names[0]) AS last_name",
        )
        .filter("tied_names > 1")
    )


def estimate_relative_stability(
    counts: DataFrame, num_quantiles: int = 50
) -> DataFrame:
    """Estimate ``support``, the probability that a relative still ranks first after resampling.

    Each candidate's count is treated as the mean of a Poisson distribution. Given the relative's
    draw, the probability that no candidate exceeds it is a product over the candidates. This is
    averaged over ``num_quantiles`` quantiles, so no random sampling is needed. The product is
    computed once per ``TIE_KEY``, and each path then divides out the candidates with its own name.
    """
    matches, candidates = _get_matches_and_candidates(counts)
    candidates = materialize(
        candidates.groupBy("taxon", "species", "sightings").agg(
            expr("count(*) AS paths")
        )
    )
    outcomes = _compute_draw_outcomes(
        materialize(matches.select(TIE_KEY).distinct()), candidates, num_quantiles
    )
    candidates_by_name = candidates.groupBy("taxon", "species").agg(
        expr("sum(paths) AS own_paths"),
        expr("collect_list(struct(sightings, paths)) AS own"),
    )

    def accumulate_support(support: Column, outcome: Column) -> Column:
        own_name_terms = zip_with(
            "own.paths",
            transform(
                "own.sightings", lambda mean: poisson.normal_deviate(outcome.draw, mean)
            ),
            lambda num_paths, z_score: num_paths * poisson.log_normal_cdf(z_score),
        )
        log_prob = aggregate(
            own_name_terms, outcome.log_chance, lambda acc, term: acc - term
        )
        return support + outcome.weight * exp(coalesce(log_prob, outcome.log_chance))

    with_own_counts = lookup(matches, candidates_by_name, ["taxon", "species"])
    return lookup(with_own_counts, outcomes, TIE_KEY, costly=True).select(
        *PATH,
        "relative_species",
        expr("paths - coalesce(own_paths, 0) AS contenders"),
        F.round(aggregate("outcomes", lit(0.0), accumulate_support), 4).alias(
            "support"
        ),
    )


def _compute_draw_outcomes(
    tie_keys: DataFrame, candidates: DataFrame, num_quantiles: int
) -> DataFrame:
    """Compute the number of ``paths`` and an array of ``outcomes`` for each ``TIE_KEY``.

    An outcome holds a ``draw`` of the relative's count, its ``weight``, and ``log_chance``, the
    log probability that no other path in the taxon exceeds it. Paths with equal counts are
    aggregated first.
    """
    draws = (
        tie_keys.select("relative_sightings")
        .distinct()
        .withColumn(
            "draw",
            explode(
                poisson.poisson_quantiles(col("relative_sightings"), num_quantiles)
            ),
        )
        .groupBy("relative_sightings", "draw")
        .agg(expr(f"count(*) / {num_quantiles} AS weight"))
    )
    num_other_paths = expr("paths - int(sightings = relative_sightings)")
    return (
        candidates.groupBy("taxon", "sightings")
        .agg(expr("sum(paths) AS paths"))
        .join(tie_keys, "taxon")
        .transform(lookup, draws, ["relative_sightings"], "inner", costly=True)
        .withColumn("deviate", poisson.normal_deviate(col("draw"), col("sightings")))
        .groupBy(*TIE_KEY, "draw", "weight")
        .agg(
            expr("sum(paths) AS paths"),
            F.sum(num_other_paths * poisson.log_normal_cdf(col("deviate"))).alias(
                "log_chance"
            ),
        )
        .groupBy(TIE_KEY)
        .agg(
            expr("max(paths) AS paths"),
            expr(
                "sort_array(collect_list(struct(draw, weight, log_chance))) AS outcomes"
            ),
        )
    )


def _get_matches_and_candidates(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the matched paths and their candidate relatives, both keyed by the shared ``taxon``.

    The second DataFrame repeats a candidate for each ancestor in which some path was matched.
    A path's candidates are all rows of its taxon with a different species name: if any of them
    were more closely related, the match would have been made at a deeper rank.
    """
    counts = materialize(counts)
    taxon = F.slice(lineage_array(RANKS), 1, rank_depth("shared_rank"))
    matches = (
        closest_relative(counts)
        .filter("shared_rank IS NOT NULL")
        .withColumn("taxon", taxon)
    )
    matches = materialize(matches)
    genus_level = matches.filter("shared_rank = 'genus'").select(
        "taxon", "species", "sightings"
    )
    # The genus distinguishes rows with the same species name, so a salted join can spread them.
    higher_levels = genus_level.withColumn("genus", col("taxon"))
    higher_levels = higher_levels.withColumn(
        "taxon", explode_ancestry("taxon", range(1, len(RANKS)))
    )
    matched_taxa = matches.filter("shared_rank != 'genus'").select("taxon").distinct()
    higher_levels = lookup(higher_levels, matched_taxa, ["taxon"], "left_semi").drop(
        "genus"
    )
    return matches, genus_level.unionByName(higher_levels)
