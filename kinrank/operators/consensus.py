"""Reconcile the classifications from all sources into one canonical path per species."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    struct,
    substring_index,
)

from kinrank.functions.lines import unquote_field
from kinrank.functions.names import canonicalize_name
from kinrank.operators.checklist import resolve_accepted_names
from kinrank.operators.deliveries import count_delivered_sightings
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.quality import MISSPELLING_RATIO, find_likely_misspellings
from kinrank.operators.relatives import closest_relative
from kinrank.operators.sightings import is_complete
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, RANKS

GENUS_KEY = ["kingdom", "genus"]
MIDDLE_RANKS = RANKS[1:-1]
# Blocking key for spelling corrections. Excludes the genus, which may be misspelt as well.
FAMILY_KEY = ["kingdom", "family"]


def count_raw_paths(occurrences: DataFrame, lines: DataFrame) -> DataFrame:
    """Count ``sightings`` per raw path with a species name, across the snapshot and deliveries.

    Higher ranks may be null. Delivered names are unquoted, and header lines and lines that end
    inside a quoted name are dropped.
    """
    delivered_counts = (
        count_delivered_sightings(lines)
        .filter("NOT (lower(kingdom) = 'kingdom' AND lower(species) = 'species')")
        .filter(regexp_count("species", lit('"')) % 2 == 0)
        .withColumns({rank: unquote_field(rank) for rank in PATH})
    )
    return (
        occurrences.filter("species IS NOT NULL")
        .selectExpr(*PATH, "1L AS sightings")
        .unionByName(delivered_counts)
        .groupBy(PATH)
        .agg(expr("sum(sightings) AS sightings"))
    )


def build_consensus_counts(raw_counts: DataFrame, taxa: DataFrame) -> DataFrame:
    """Merge raw paths into one consensus path per species.

    1. Canonicalize every name and replace placeholders with null.
    2. Correct a species name missing from the checklist to a name one edit away in the same
       kingdom and family, if that name is listed and at least as common, or ten times as common.
    3. Replace each synonym with its accepted name, provided the checklist gives exactly one.
    4. Choose each species' kingdom and genus by a vote weighted by sightings.
    5. Choose the middle ranks by the same vote per genus, so its species share one lineage.

    Every sighting of a named species is kept. If no raw path has both its kingdom and its genus,
    the species remains unclassified, with a null in the missing rank.

    Returns:
        The path, its ``sightings``, and the counts ``merged_paths`` and ``merged_spellings``.
        A middle rank is null if no raw path of the genus is complete.
    """
    normalized = materialize(
        raw_counts.withColumn("spelling", col("species")).withColumns(
            {rank: canonicalize_name(col(rank)) for rank in PATH}
        )
    ).filter("species IS NOT NULL")
    renamed = materialize(
        lookup(
            normalized, _build_species_name_mapping(normalized, taxa), ["species"]
        ).withColumns(
            {
                "filed_genus": col("genus"),
                "species": coalesce("new_species", "species"),
                "genus": coalesce(substring_index("new_species", " ", 1), "genus"),
            }
        )
    )
    genus_resolved = lookup(
        renamed.drop(*GENUS_KEY),
        _select_consensus_ranks(renamed, ["species"], GENUS_KEY),
        ["species"],
    )
    genus_resolved = materialize(genus_resolved)
    species_counts = genus_resolved.groupBy(*GENUS_KEY, "species").agg(
        expr("sum(sightings) AS sightings"),
        expr("count(*) AS merged_paths"),
        expr("count(DISTINCT spelling) AS merged_spellings"),
    )
    return lookup(
        species_counts,
        _select_consensus_ranks(genus_resolved, GENUS_KEY, MIDDLE_RANKS),
        GENUS_KEY,
        costly=True,
    ).select(*PATH, "sightings", "merged_paths", "merged_spellings")


def find_consensus_relatives(raw_counts: DataFrame, taxa: DataFrame) -> DataFrame:
    """Find the closest relative of each species using the consensus paths.

    Species missing a kingdom or genus are excluded from the search and returned as unmatched.
    """
    counts = materialize(build_consensus_counts(raw_counts, taxa))
    classified = counts.filter(is_complete(GENUS_KEY))
    unclassified = counts.filter(~is_complete(GENUS_KEY)).withColumn(
        "relative_sightings", lit(0)
    )
    return closest_relative(classified, seekers=classified).unionByName(
        unclassified, allowMissingColumns=True
    )


def _build_species_name_mapping(normalized: DataFrame, taxa: DataFrame) -> DataFrame:
    """Map each misspelt or outdated ``species`` name to its ``new_species``."""
    accepted_name = expr("""CASE WHEN any(hops = 0) THEN NULL
                WHEN min(final_name) = max(final_name) THEN min(final_name) END""")
    # A synonym chain may pass through any rank, but only these ranks hold species names.
    species_name = expr("if(taxon_rank IN ('species', 'subspecies'), taxon_name, NULL)")
    checklist_names = LookupTable.of(
        resolve_accepted_names(taxa.withColumn("taxon_name", species_name))
        .filter("taxon_name IS NOT NULL")
        .withColumn("species", canonicalize_name(col("taxon_name")))
        .groupBy("species")
        .agg(accepted_name.alias("current"))
        .withColumn("current", canonicalize_name(col("current")))
    )
    top_family = F.max(struct(is_complete(FAMILY_KEY), "sightings", *FAMILY_KEY)).alias(
        "main"
    )
    name_counts = materialize(
        normalized.groupBy("species")
        .agg(expr("sum(sightings) AS sightings"), top_family)
        .select("species", "sightings", *(f"main.{rank}" for rank in FAMILY_KEY))
        .join(
            checklist_names.rows.selectExpr("species", "true AS is_listed"),
            "species",
            "left",
        )
        .withColumn(
            "sightings", expr(f"sightings * if(is_listed, {MISSPELLING_RATIO}, 1)")
        )
    )
    misspellings = find_likely_misspellings(
        name_counts, within=FAMILY_KEY, suspect_where="is_listed IS NULL"
    )
    corrected = name_counts.join(misspellings, "species", "left").selectExpr(
        "species", "coalesce(suggested_species, species) AS corrected"
    )
    synonyms = checklist_names.view("species AS corrected", "current")
    return (
        lookup(corrected, synonyms, ["corrected"], costly=True)
        .selectExpr("species", "coalesce(current, corrected) AS new_species")
        .filter("new_species != species")
    )


def _select_consensus_ranks(
    counts: DataFrame, group_keys: list[str], ranks: list[str]
) -> DataFrame:
    """Select each group's values of ``ranks`` by fewest nulls, then by most sightings.

    Sightings reassigned from another genus still carry that genus's ranks, so they are only used
    to break ties.
    """
    null_count_sql = " + ".join(f"int({rank} IS NULL)" for rank in ranks)
    return (
        counts.groupBy(*group_keys, *ranks)
        .agg(
            expr("sum(if(genus <=> filed_genus, sightings, 0)) AS own_votes"),
            expr("sum(sightings) AS all_votes"),
        )
        .groupBy(group_keys)
        .agg(
            expr(
                f"min(struct({null_count_sql}, -own_votes, -all_votes, {', '.join(ranks)})) AS winner"
            )
        )
        .select(*group_keys, *(f"winner.{rank}" for rank in ranks))
    )
