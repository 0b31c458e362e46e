"""Per-taxon aggregates, and species diversity and isolation metrics.

All functions take counts per path as input. Pairwise metrics are derived from taxon sizes, which
avoids generating species pairs.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from kinrank.functions.lineage import (
    explode_ancestry,
    lineage_array,
    rank_label,
    unpack_lineage,
)
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.ranking import collect_top_n_per_group
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, RANKS

KINGDOM_TO_GENUS = range(1, len(RANKS) + 1)
RAREFACTION_SIZES = (10, 100, 1000, 10000)


def aggregate_by_taxon(
    counts: DataFrame,
    measures: Sequence[str] = ("sightings",),
    group_keys: Sequence[str] = (),
    depths: Iterable[int] = KINGDOM_TO_GENUS,
) -> DataFrame:
    """Compute ``species_count`` and the sum of each measure per ``group_keys`` and ``lineage``.

    Rows are pre-aggregated by genus, so genera rather than species are exploded into their
    ancestors. Depth 0 is the empty lineage, the root above all kingdoms.
    """
    sums = [expr(f"sum({name}) AS {name}") for name in [*measures, "species_count"]]
    return (
        counts.withColumns({"lineage": lineage_array(RANKS), "species_count": lit(1)})
        .groupBy(*group_keys, "lineage")
        .agg(*sums)
        .withColumn("lineage", explode_ancestry("lineage", depths))
        .groupBy(*group_keys, "lineage")
        .agg(*sums)
    )


def taxon_rollup(counts: DataFrame) -> DataFrame:
    """Return each taxon's sighting, species and child counts, and its share of parent sightings."""
    taxa = materialize(
        aggregate_by_taxon(counts).withColumn(
            "parent", expr("slice(lineage, 1, size(lineage) - 1)")
        )
    )
    parents = LookupTable.of(
        taxa.groupBy("parent").agg(
            expr("count(*) AS children"), expr("sum(sightings) AS parent_sightings")
        )
    )
    return (
        lookup(taxa, parents.view("parent", "parent_sightings"), ["parent"])
        .join(
            parents.rows.selectExpr("parent AS lineage", "children"), "lineage", "left"
        )
        .select(
            *unpack_lineage("lineage", RANKS),
            expr("size(lineage) AS depth"),
            "sightings",
            "species_count",
            expr("coalesce(children, species_count) AS child_count"),
            expr("sightings / parent_sightings AS parent_share"),
        )
    )


def top_species_per_taxon(counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most sighted paths in each taxon.

    Only the top paths of each genus are considered as candidates at higher ranks.
    """
    counts = materialize(counts)
    entries = counts.select(
        lineage_array(RANKS).alias("lineage"),
        expr("struct(-sightings AS minus_sightings, species) AS entry"),
    )
    candidates = (
        collect_top_n_per_group(entries, ["lineage"], "entry", top_n, into="top")
        .selectExpr("lineage", "explode(top) AS entry")
        .withColumn("lineage", explode_ancestry("lineage", KINGDOM_TO_GENUS))
    )
    return (
        collect_top_n_per_group(candidates, ["lineage"], "entry", top_n, into="top")
        .join(aggregate_by_taxon(counts), "lineage")
        .selectExpr(
            "lineage", "sightings AS total", "posexplode(top) AS (position, entry)"
        )
        .select(
            *unpack_lineage("lineage", RANKS),
            expr("size(lineage) AS depth"),
            expr("position + 1 AS place"),
            "entry.species",
            expr("-entry.minus_sightings AS sightings"),
            expr("-entry.minus_sightings / total AS taxon_share"),
        )
    )


def species_isolation(counts: DataFrame) -> DataFrame:
    """Compute an isolation score for each path; fewer relatives give a higher score.

    The score is 1 plus the sum of ``1 / species_count`` over the path's ancestors; this is the
    *fair proportion* index on a tree with equal branch lengths. ``alone_up_to`` is the highest
    rank at which the path is the only one in its taxon.
    """
    counts = materialize(counts)
    taxa = LookupTable.of(aggregate_by_taxon(counts, measures=()))
    ancestry = taxa.rows.filter(f"size(lineage) = {len(RANKS)}").select(
        col("lineage").alias("genus_lineage"),
        explode_ancestry("lineage", KINGDOM_TO_GENUS).alias("lineage"),
    )
    genus_scores = (
        lookup(ancestry, taxa, ["lineage"])
        .groupBy("genus_lineage")
        .agg(
            expr("min(size(lineage)) FILTER (WHERE species_count = 1) AS alone_from"),
            expr("1 + sum(1 / species_count) AS isolation"),
        )
    )
    paths = counts.withColumn("genus_lineage", lineage_array(RANKS))
    return lookup(paths, genus_scores, ["genus_lineage"]).select(
        *PATH,
        "sightings",
        rank_label(col("alone_from")).alias("alone_up_to"),
        "isolation",
    )


def taxonomic_distinctness(counts: DataFrame, by: str) -> DataFrame:
    """Compute the mean taxonomic distance between distinct paths for each value of ``by``.

    The distance between two paths is seven minus the number of taxa they share. Summing shared
    taxa over all pairs is equivalent to counting the pairs within each taxon. For path weights w,
    a taxon's ordered pairs have total weight ``sum(w)^2 - sum(w^2)``. Decimals keep this exact.
    """
    decimal_type = "decimal(38, 0)"
    squared = counts.withColumn(
        "squares", expr(f"CAST(sightings AS {decimal_type}) * sightings")
    )
    taxa = aggregate_by_taxon(
        squared, ["sightings", "squares"], [by], depths=range(len(RANKS) + 1)
    )

    def build_distance_sql(pair_weight_sql: str) -> str:
        shared_sql = f"double(sum({pair_weight_sql}) FILTER (WHERE size(lineage) > 0))"
        total_sql = f"double(sum({pair_weight_sql}) FILTER (WHERE size(lineage) = 0))"
        return f"{len(PATH)} - try_divide({shared_sql}, {total_sql})"

    unweighted_sql = build_distance_sql(
        f"CAST(species_count AS {decimal_type}) * (species_count - 1)"
    )
    weighted_sql = build_distance_sql(
        f"CAST(sightings AS {decimal_type}) * sightings - squares"
    )
    return taxa.groupBy(by).agg(
        expr("max(sightings) AS sightings"),
        expr("max(species_count) AS species_count"),
        expr(f"{unweighted_sql} AS mean_distance"),
        expr(f"{weighted_sql} AS weighted_distance"),
    )


def rarefied_richness(
    counts: DataFrame, by: str, sample_sizes: Sequence[int] = RAREFACTION_SIZES
) -> DataFrame:
    """Compute the expected number of distinct paths per ``by`` when sampling with replacement.

    Paths with equal counts are equally likely to be sampled, so the window runs over distinct
    counts. N sightings have at most ``sqrt(2 N)`` distinct counts.
    """
    inclusion_prob_sql = "coalesce(-expm1(sample_size * log1p(-sightings / total)), 1)"
    return (
        counts.groupBy(by, "sightings")
        .agg(expr("count(*) AS paths"))
        .withColumn(
            "total", F.sum(expr("paths * sightings")).over(Window.partitionBy(by))
        )
        .withColumn("sample_size", explode(lit(list(sample_sizes))))
        .groupBy(by, "sample_size")
        .agg(
            expr("max(total) AS sightings"),
            expr("sum(paths) AS species_count"),
            expr(f"sum(paths * {inclusion_prob_sql}) AS expected_species"),
        )
    )
