"""Recommend the unreported species most likely to be reported next in each country.

A species' *home* is the country with the most sightings of it. For each home, the model estimates
the *spillover*: the fraction of its species' sightings that occur in each other country. A species'
score in a country is its abundance times the spillover from its home.

Within one home, ranking by score is the same as ranking by abundance. The exact top suggestions
can therefore be taken from the top of each home's ranking, avoiding a species-country cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kinrank.models.split import HOLD_OUT_YEAR, published_before
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.ranking import SlicedWindow, collect_top_n_per_group
from kinrank.operators.sightings import drop_incomplete
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH

# Baseline spillover between any two countries, so that common species are always candidates.
BASE_SPILLOVER = 1e-4

# Every species is ranked in two pools: within its home country, and globally.
POOL_EXPR = "explode(array(array(home), array())) AS pool"


def suggest_species(
    occurrences: DataFrame, top_n: int = 20, hold_out_year: int = HOLD_OUT_YEAR
) -> DataFrame:
    """Return the top unreported ``species`` per country, ranked by ``place``.

    Trains on records published before ``hold_out_year``.
    """
    training = drop_incomplete(occurrences, [*PATH, "country_code"])
    reported = materialize(
        training.filter(published_before(hold_out_year))
        .groupBy("country_code", "species")
        .agg(expr("count(*) AS seen"))
    )
    ranked = LookupTable.of(_rank_within_pools(reported, page_size=2 * top_n))
    reported_with_pools = materialize(lookup(reported, ranked, ["species"]))
    spillover = _estimate_spillover(reported_with_pools)

    # For each country, take the first page of every pool it has reported a species from. Include
    # the next page only if too few unreported species remain on the current one.
    pages = (
        reported_with_pools.groupBy("country_code", "pool", "page")
        .agg(expr(f"count(*) > {top_n} AS is_used_up"))
        .withColumn("page", expr("explode(array(0, if(is_used_up, page + 1, 0)))"))
        .drop("is_used_up")
        .distinct()
    )
    candidates = (
        pages.join(ranked.rows, ["pool", "page"])
        .join(reported, ["country_code", "species"], "left_anti")
        .transform(lookup, spillover, ["country_code", "home"], costly=True)
        .selectExpr(
            "country_code",
            f"struct(-abundance * (coalesce(spill, 0) + {BASE_SPILLOVER}), species) AS option",
        )
        .distinct()
    )
    return (
        collect_top_n_per_group(
            candidates, ["country_code"], "option", top_n, into="best"
        )
        .selectExpr("country_code", "posexplode(best.species) AS (position, species)")
        .selectExpr("country_code", "position + 1 AS place", "species")
    )


def _rank_within_pools(reported: DataFrame, page_size: int) -> DataFrame:
    """Return each species with its ``home``, ``abundance`` and ``page`` in each ``pool``."""
    species = reported.groupBy("species").agg(
        expr("min(struct(-seen, country_code)).country_code AS home"),
        expr("sum(seen) AS abundance"),
    )
    rank_window = SlicedWindow(["pool"], ["rarity", "species"])
    pooled = materialize(species).selectExpr("*", "-abundance AS rarity", POOL_EXPR)
    return rank_window.with_running_sum(
        rank_window.slice(pooled), lit(1), "rank"
    ).selectExpr(*species.columns, "pool", f"(rank - 1) DIV {page_size} AS page")


def _estimate_spillover(reported_with_pools: DataFrame) -> DataFrame:
    """Estimate each country's mean fraction of sightings across the species of each home.

    Species are weighted by log abundance: a single sighting carries no information about spread,
    and one ubiquitous species should not dominate the estimate.
    """
    total_weight = F.sum("weight").over(Window.partitionBy("home"))
    return (
        reported_with_pools.filter("size(pool) > 0")
        .groupBy("country_code", "home")
        .agg(expr("sum(ln(abundance) * seen / abundance) AS weight"))
        .select(
            "country_code",
            "home",
            F.round(col("weight") / (total_weight + 1), 9).alias("spill"),
        )
    )
