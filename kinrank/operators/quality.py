"""Data quality checks for records dropped at ingest and name errors that distort the counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    length,
    monotonically_increasing_id,
)

from kinrank.functions.keys import DIGEST_FIELDS, digest
from kinrank.functions.lineage import lineage_array, unpack_lineage
from kinrank.functions.names import normalize_name
from kinrank.operators.diversity import aggregate_by_taxon
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.sightings import is_complete
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, RANKS

MISSPELLING_RATIO = 10

# Maximum number of segments a name is split into per iteration. Typical names need one iteration.
NAME_SEGMENTS = 64


def ingest_loss_by_dataset(occurrences: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count, per dataset, the records retained at ingest and the species dropped entirely."""
    record_counts = materialize(
        occurrences.groupBy("dataset_id", "species").agg(
            expr("count(*) AS records"), count_if(is_complete()).alias("kept")
        )
    )
    lost_species = (
        record_counts.groupBy("species")
        .agg(expr("sum(kept) = 0 AS is_lost"))
        .filter("is_lost AND species IS NOT NULL")
    )
    return (
        lookup(record_counts, lost_species, ["species"])
        .groupBy("dataset_id")
        .agg(
            expr("sum(records) AS records"),
            expr("sum(kept) AS kept"),
            expr("count(is_lost) AS lost_species"),
        )
        .join(datasets, "dataset_id", "left")
        .selectExpr(
            "dataset_id",
            "title",
            "publisher",
            "records",
            "kept",
            "kept / records AS kept_share",
            "lost_species",
        )
    )


def missing_rank_patterns(occurrences: DataFrame) -> DataFrame:
    """Count the records by which ranks are null (N), empty (E) or populated (X)."""
    rank_flags = (
        f"if({rank} IS NULL, 'N', if({rank} = '', 'E', 'X'))" for rank in PATH
    )
    pattern = expr(f"concat({', '.join(rank_flags)}) AS rank_pattern")
    return (
        occurrences.groupBy(pattern, "species", "dataset_id")
        .agg(expr("count(*) AS records"))
        .groupBy("rank_pattern")
        .agg(
            expr("sum(records) AS records"),
            expr("count(DISTINCT species) AS species_names"),
            expr("count(DISTINCT dataset_id) AS dataset_count"),
        )
        .withColumn("is_kept", expr("NOT contains(rank_pattern, 'N')"))
    )


def repair_missing_ranks(occurrences: DataFrame) -> DataFrame:
    """Fill a record's null ranks when exactly one complete path matches its other ranks.

    Each complete path is masked with every null pattern found in the incomplete records of its
    species (at most 63), which turns the match into an equi-join and avoids pairing up homonyms.
    """
    incomplete_records = materialize(
        occurrences.filter(~is_complete(RANKS))
        .filter("species IS NOT NULL")
        .select("record_id", "species", lineage_array(PATH).alias("known"))
    )
    masks = incomplete_records.selectExpr(
        "species", "transform(known, name -> name IS NULL) AS gaps"
    )
    complete_paths = occurrences.filter(is_complete()).select(PATH).distinct()
    complete_paths = complete_paths.select("species", lineage_array(PATH).alias("path"))
    matching_paths = (
        lookup(complete_paths, masks.distinct(), ["species"], "inner", costly=True)
        .withColumn(
            "known", expr("zip_with(path, gaps, (name, gap) -> if(gap, NULL, name))")
        )
        .groupBy("known")
        .agg(expr("count(*) AS fitting_paths"), expr("min(path) AS path"))
    )
    return (
        lookup(incomplete_records, matching_paths, ["known"])
        .withColumn("path", expr("if(fitting_paths = 1, path, known)"))
        .select("record_id", *unpack_lineage("path", PATH), "fitting_paths")
        .fillna({"fitting_paths": 0})
    )


def find_homonyms(counts: DataFrame) -> DataFrame:
    """Find lineages ending in the same name at the same depth; flag the most sighted as main."""
    counts = materialize(counts)
    higher_taxa = aggregate_by_taxon(counts, depths=range(2, len(PATH))).drop(
        "species_count"
    )
    lineages = materialize(
        counts.select(lineage_array(PATH).alias("lineage"), "sightings")
        .unionByName(higher_taxa)
        .selectExpr(
            "*", "size(lineage) AS depth", "element_at(lineage, -1) AS taxon_name"
        )
    )
    name_keys = ["depth", "taxon_name"]
    homonyms = (
        lineages.groupBy(name_keys)
        .agg(
            expr("count(*) AS lineage_count"),
            expr("min(struct(-sightings, lineage)).lineage AS main"),
        )
        .filter("lineage_count > 1")
    )
    return lookup(lineages, homonyms, name_keys, "inner").select(
        *unpack_lineage("lineage", PATH),
        *name_keys,
        "sightings",
        "lineage_count",
        expr("lineage = main AS is_main"),
    )


def name_variants(occurrences: DataFrame) -> DataFrame:
    """Find species names that differ only in case, whitespace or Unicode form."""
    spellings = materialize(
        occurrences.filter("species IS NOT NULL")
        .groupBy("species")
        .agg(expr("count(*) AS records"))
        .withColumn("normal_form", normalize_name(col("species")))
    )
    variants = (
        spellings.groupBy("normal_form")
        .agg(
            expr("count(*) AS spellings"),
            expr("min(struct(-records, species)).species AS preferred"),
        )
        .filter("spellings > 1")
    )
    return lookup(spellings, variants, ["normal_form"], "inner").drop("normal_form")


def find_likely_misspellings(
    counts: DataFrame,
    ratio: int = MISSPELLING_RATIO,
    within: Sequence[str] = RANKS,
    suspect_where: str = "true",
) -> DataFrame:
    """Find species one edit away from a name in their group at least ``ratio`` times as common.

    Names are not compared pairwise. Two names are at edit distance 1 if and only if they share a
    *template*: the prefix and suffix around one character, or around one insertion point. The
    join shuffles template digests and numeric name ids, and includes only the best correction
    for each template.

    Args:
        within: The columns that a species and its correction must share.
        suspect_where: A SQL predicate restricting which names can be flagged as misspelled.
    """
    if ratio < 2:
        raise ValueError(
            "A correction must be at least twice as common as the misspelling"
        )
    names = _with_counts_at_similar_length(materialize(counts), within, ratio)
    # Sort before assigning ids so that the best correction has the smallest id.
    names = names.orderBy(desc("sightings"), "species")
    names = names.withColumn("number", monotonically_increasing_id())
    names = LookupTable.of(names, longest=F.max("length"))

    def build_templates(condition: str) -> DataFrame:
        return _hash_name_templates(
            names.rows.filter(condition), within, names.totals.longest or 0
        )

    corrections = build_templates(f"sightings >= {ratio} * rarest").groupBy(
        DIGEST_FIELDS
    )
    corrections = corrections.agg(
        expr("min(number) correction"), expr("max(sightings) most")
    )
    best_corrections = (
        build_templates(f"{ratio} * sightings <= commonest AND ({suspect_where})")
        # Force a sort-merge join: Spark's size estimate ignores the row growth from explode.
        .join(corrections.hint("merge"), DIGEST_FIELDS)
        .filter(f"most >= {ratio} * sightings")
        .groupBy("number")
        .agg(expr("min(correction) AS correction"))
    )
    suggestions = names.view(
        "number AS correction",
        "species AS suggested_species",
        "sightings AS suggested_sightings",
    )
    misspellings = names.rows.join(best_corrections, "number")
    return lookup(misspellings, suggestions, ["correction"], costly=True).select(
        *counts.columns, "suggested_species", "suggested_sightings"
    )


def _hash_name_templates(
    names: DataFrame, within: Sequence[str], max_length: int
) -> DataFrame:
    """Return the digest of every template of each name, with its ``number`` and ``sightings``.

    Hashing the full name at every position would be quadratic. Instead, each iteration splits the
    remaining text (``open``) into segments and hashes each segment's prefix and suffix into its
    digest, until only the wildcard (``hole``) of zero or one characters remains.
    """
    templates = names.select(
        "number",
        "sightings",
        digest(*within).alias("template"),
        col("species").alias("open"),
        expr("explode(array(0, 1)) AS hole"),
    ).filter("hole <= length(open)")
    segment_columns = {
        "template": digest(
            "template",
            expr("left(open, at)"),
            expr("substring(open, at + step + hole)"),
        ),
        "open": expr("substring(open, at + 1, step + hole - 1)"),
    }
    covered_positions = 1
    while covered_positions <= max_length:
        templates = (
            templates.withColumn(
                "step", expr(f"int((length(open) - hole) DIV {NAME_SEGMENTS} + 1)")
            )
            .withColumn("at", expr("explode(sequence(0, length(open) - hole, step))"))
            .withColumns(segment_columns)
        )
        covered_positions *= NAME_SEGMENTS
    return templates.select("number", "sightings", "template.*")


def _with_counts_at_similar_length(
    counts: DataFrame, within: Sequence[str], ratio: int
) -> DataFrame:
    """Add each group's ``rarest`` and ``commonest`` count among names of similar length (+/- 1).

    Names are dropped before template generation if the two counts are too close to allow any
    correction. This avoids most of the work in genera whose species are all rare.
    """
    keys = [*within, "length"]
    counts_with_length = counts.withColumn("length", length("species"))
    count_bounds = (
        counts_with_length.withColumn(
            "length", expr("explode(sequence(length - 1, length + 1))")
        )
        .groupBy(keys)
        .agg(expr("min(sightings) AS rarest"), expr("max(sightings) AS commonest"))
        .filter(f"{ratio} * rarest <= commonest")
    )
    return lookup(counts_with_length, count_bounds, keys, "inner")
