"""Operations on the checklist, a parent-child hierarchy of arbitrary depth with synonym chains.

A record's *accepted taxon* is resolved by following ``accepted_id`` transitively from its
``taxon_id``. A record is counted only if that taxon exists and its parent chain ends at a root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnull

from kinrank.functions.keys import digest
from kinrank.functions.lineage import first_matching_depth, lineage_array, rank_label
from kinrank.operators.graphs import Chains, follow_links
from kinrank.operators.joins import LookupTable, lookup, filter_by_keys
from kinrank.operators.ranking import collect_top_n_per_group
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, RANK_LABELS


def flatten_lineages(taxa: DataFrame) -> DataFrame:
    """Flatten the tree: each rank column names the nearest taxon of that rank in the lineage."""
    rank_exprs = {
        column: f"if(taxon_rank = '{label}', taxon_name, NULL)"
        for column, label in zip(PATH, RANK_LABELS)
    }
    return _resolve_parent_chains(taxa, **rank_exprs).nodes.selectExpr(
        "node AS taxon_id", "outcome", "int(length) AS depth", *PATH
    )


def resolve_accepted_names(taxa: DataFrame) -> DataFrame:
    """Resolve each taxon to its accepted name; ``hops`` is the number of links followed."""
    nodes = taxa.selectExpr(
        "taxon_id AS node",
        "accepted_id AS link",
        "taxon_name",
        "if(accepted_id IS NULL, taxon_id, NULL) AS final_id",
        "if(accepted_id IS NULL, taxon_name, NULL) AS final_name",
    )
    return follow_links(nodes, inherit=["final_id", "final_name"]).nodes.selectExpr(
        "node AS taxon_id",
        "taxon_name",
        "decode(outcome, 'rooted', 'resolved', 'orphan', 'dangling', outcome) AS outcome",
        "final_id",
        "final_name",
        "int(length - 1) AS hops",
    )


def resolve_synonyms(taxa: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each synonym with its accepted name and the number of ``records`` still using it."""
    synonyms = (
        resolve_accepted_names(taxa)
        .filter("hops IS DISTINCT FROM 0")
        .drop("taxon_name")
    )
    return synonyms.join(
        _count_records_per_taxon(occurrences), "taxon_id", "left"
    ).fillna({"records": 0})


def roll_up_record_counts(taxa: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Roll up record counts for every taxon that has records in its subtree."""
    chains = _resolve_parent_chains(taxa)
    direct_counts = materialize(
        _join_record_counts(chains, taxa, occurrences).select("node", "link", "records")
    )

    def sum_by_node(df: DataFrame) -> DataFrame:
        measures = df.drop("node").columns
        return df.groupBy("node").agg(*(F.sum(name).alias(name) for name in measures))

    def select_measures(node_column: str, own_records_sql: str) -> DataFrame:
        return direct_counts.filter(f"{node_column} IS NOT NULL").selectExpr(
            f"{node_column} AS node",
            f"{own_records_sql} AS own_records",
            "records AS total_records",
            "1L AS recorded_taxa",
        )

    descendant_totals = chains.spread(
        select_measures("link", own_records_sql="0L"), sum_by_node
    )
    totals = sum_by_node(
        descendant_totals.unionByName(
            select_measures("node", own_records_sql="records")
        )
    )
    return taxa.select("taxon_id", "taxon_rank", "taxon_name").join(
        totals.withColumnRenamed("node", "taxon_id"), "taxon_id"
    )


def closest_relative_in_checklist(taxa: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Find the closest, most sighted relative of every sighted species in the full tree.

    The top two species under each taxon are propagated upwards. Taxa with only one species form
    a branch exclusive to it, and the first taxon above that branch is the lowest common ancestor
    of the species and its relative.
    """
    species_sql = (
        "if(taxon_rank = 'species', struct(taxon_id, taxon_name, parent_id), NULL)"
    )
    chains = _resolve_parent_chains(taxa, species=species_sql)
    species_counts = materialize(
        _join_record_counts(chains, taxa, occurrences)
        .filter("species IS NOT NULL")
        .select("species.*", "records")
        .groupBy("taxon_id", "taxon_name", "parent_id")
        .agg(expr("sum(records) AS sightings"))
    )

    def merge_top_two(df: DataFrame) -> DataFrame:
        entries = df.selectExpr("node", "explode(leaders) AS leader")
        return collect_top_n_per_group(entries, ["node"], "leader", 2, into="leaders")

    candidates = species_counts.filter("parent_id IS NOT NULL").selectExpr(
        "parent_id AS node",
        "array(struct(-sightings AS minus_sightings, taxon_name, taxon_id)) AS leaders",
    )
    nodes = chains.nodes.select("node", "link", "length", "taxon_rank")
    ancestors = LookupTable.of(
        chains.spread(candidates, merge_top_two).join(nodes, "node")
    )
    exclusive_branches = (
        ancestors.rows.filter("size(leaders) = 1")
        .groupBy(expr("leaders[0].taxon_id AS taxon_id"))
        .agg(expr("min(struct(length, link)) AS top"))
    )
    query_species = species_counts.join(
        exclusive_branches, "taxon_id", "left"
    ).withColumn("shared_id", expr("if(top IS NULL, parent_id, top.link)"))
    common_ancestors = ancestors.view(
        "node AS shared_id", "taxon_rank AS shared_rank", "leaders"
    )
    return (
        lookup(query_species, common_ancestors, ["shared_id"], costly=True)
        .withColumn(
            "other", expr("get(leaders, if(leaders[0].taxon_id = taxon_id, 1, 0))")
        )
        .selectExpr(
            "taxon_id",
            "taxon_name",
            "sightings",
            "shared_id",
            "shared_rank",
            "other.taxon_id AS relative_id",
            "coalesce(-other.minus_sightings, 0) AS relative_sightings",
        )
    )


def find_checklist_conflicts(taxa: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Find records whose ranks conflict with the checklist, and the highest conflicting rank.

    Records share few distinct classifications (a taxon id and seven names). Each is validated
    once, and records are joined to the conflicts on a hash key to avoid shuffling their names.
    """
    records = occurrences.filter("taxon_id IS NOT NULL")
    classifications = materialize(records.select("taxon_id", *PATH).distinct())
    # Hashing skips nulls, so include null flags to capture their positions.
    hash_key = digest("taxon_id", *PATH, *map(isnull, PATH)).alias("claim")
    used_taxa = filter_by_keys(
        resolve_accepted_names(taxa), classifications, ["taxon_id"]
    )
    used_taxa = materialize(
        used_taxa.selectExpr("taxon_id", "final_id AS accepted_taxon_id")
    )
    checklist_lineages = (
        flatten_lineages(taxa)
        .select(
            col("taxon_id").alias("accepted_taxon_id"),
            lineage_array(PATH).alias("listed"),
        )
        .join(
            used_taxa.select("accepted_taxon_id").distinct(),
            "accepted_taxon_id",
            "left_semi",
        )
    )
    expected = lookup(used_taxa, checklist_lineages, ["accepted_taxon_id"], "inner")
    rank_mismatches = (
        expr(f"{rank} != listed[{index}]") for index, rank in enumerate(PATH)
    )
    depth = col("depth")
    conflicts = (
        lookup(classifications, expected, ["taxon_id"], "inner")
        .withColumn("depth", first_matching_depth(rank_mismatches))
        .filter(depth.isNotNull())
        .select(
            hash_key,
            "accepted_taxon_id",
            rank_label(depth).alias("differing_rank"),
            get(lineage_array(PATH), depth - 1).alias("recorded_name"),
            get("listed", depth - 1).alias("checklist_name"),
        )
    )
    return lookup(
        records.select("record_id", hash_key), conflicts, ["claim"], "inner"
    ).drop("claim")


def _resolve_parent_chains(taxa: DataFrame, **inherited: str) -> Chains:
    """Follow ``parent_id``, inheriting the nearest non-null value of each SQL expression."""
    columns = [f"{expression} AS {name}" for name, expression in inherited.items()]
    nodes = taxa.selectExpr(
        "taxon_id AS node", "parent_id AS link", "taxon_rank", *columns
    )
    return follow_links(nodes, inherit=list(inherited))


def _count_records_per_taxon(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("taxon_id").agg(expr("count(*) AS records"))


def _join_record_counts(
    chains: Chains, taxa: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Inner join the rooted nodes to the number of ``records`` per accepted taxon."""
    accepted_counts = (
        resolve_accepted_names(taxa)
        .join(_count_records_per_taxon(occurrences), "taxon_id")
        .groupBy(col("final_id").alias("node"))
        .agg(expr("sum(records) AS records"))
    )
    return chains.nodes.filter("outcome = 'rooted'").join(accepted_counts, "node")
