"""Variants of the closest-relative search and analyses of its results.

Unless stated otherwise, ``counts`` has one row per path with its ``sightings``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    first,
    lag,
    lit,
    nth_value,
    struct,
    when,
    year,
)

from kinrank.functions.lineage import rank_depth
from kinrank.operators.joins import repartition_by_key_prefix, lookup
from kinrank.operators.relatives import (
    MATCH_COLUMNS,
    Rule,
    closest_relative,
    with_path_ids,
)
from kinrank.operators.sightings import is_complete, species_counts
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import NO_RANK, PATH, RANKS, TAXONOMY, Hierarchy

FAMILY = RANKS[:-1]

RARE_BELOW = 5
WELL_OBSERVED_FROM = 30

PART_CATALOGUE = Hierarchy(
    ("p_brand", "p_type", "p_size"), ("brand", "type", "size"), "p_partkey"
)


def expand_by_max_rank(relatives: DataFrame) -> DataFrame:
    """Derive the result for each ``max_rank`` above genus from a single unrestricted search.

    The closest relative is the same for every limit that includes its shared rank. Narrower
    limits produce no match.
    """
    is_within_limit = rank_depth("shared_rank") >= rank_depth("max_rank")
    return (
        relatives.withColumn("max_rank", explode(lit(list(TAXONOMY.labels[:-1]))))
        .select(
            *PATH,
            "max_rank",
            when(is_within_limit, struct(*MATCH_COLUMNS)).alias("answer"),
        )
        .select(*PATH, "max_rank", "answer.*")
        .fillna({"relative_sightings": 0})
    )


def closest_genus(occurrences: DataFrame) -> DataFrame:
    """Find the closest relative of each genus, including records identified only to genus."""
    genus_hierarchy = TAXONOMY.one_level_up()
    matches = closest_relative(
        species_counts(occurrences, hierarchy=genus_hierarchy), Rule(genus_hierarchy)
    )
    return matches.withColumnsRenamed(
        {"sightings": "records", "relative_sightings": "relative_records"}
    )


def closest_peer_parts(parts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Find each part's closest, most frequently ordered peer in a product catalogue."""
    line_counts = order_lines.groupBy(col("l_partkey").alias("p_partkey")).agg(
        expr("count(*) AS sightings")
    )
    catalogue = parts.select(PART_CATALOGUE.path).filter(
        is_complete(PART_CATALOGUE.path)
    )
    return closest_relative(
        catalogue.join(line_counts, "p_partkey"), Rule(PART_CATALOGUE)
    ).selectExpr(
        "p_partkey",
        "sightings AS line_count",
        "relative_p_partkey AS peer_partkey",
        "shared_rank AS shared_level",
        "relative_sightings AS peer_line_count",
    )


def find_surrogates(
    counts: DataFrame,
    rare_below: int = RARE_BELOW,
    well_observed_from: int = WELL_OBSERVED_FROM,
) -> DataFrame:
    """Find the closest well-observed species to use as a surrogate for each rare path."""
    counts = materialize(counts)
    matches = closest_relative(
        counts.filter(col("sightings") >= well_observed_from),
        Rule(candidates="all"),
        seekers=counts.filter(col("sightings") < rare_below),
    )
    return matches.withColumnsRenamed(
        {
            "relative_species": "surrogate_species",
            "relative_sightings": "surrogate_sightings",
        }
    )


def relatives_for_new_species(
    delivery_counts: DataFrame, known: DataFrame
) -> DataFrame:
    """Find the closest known relative of each delivered path that is absent from ``known``."""
    known = materialize(known)
    new_paths = delivery_counts.withColumnRenamed("sightings", "line_count").join(
        known, PATH, "left_anti"
    )
    return closest_relative(known, seekers=materialize(new_paths))


def with_relative(occurrences: DataFrame) -> DataFrame:
    """Enrich each record with its path's relative and an ``outcome`` giving the match status."""
    matches = closest_relative(species_counts(occurrences)).drop("sightings")
    records = occurrences.selectExpr(
        "record_id", *PATH, "year(published_at) AS published_year"
    )
    outcome = expr(
        """CASE WHEN relative_sightings IS NULL THEN 'incomplete'
                WHEN relative_species IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome"""
    )
    return (
        lookup(records, matches, PATH)
        .select("record_id", "species", "published_year", outcome, *MATCH_COLUMNS)
        .fillna({"relative_sightings": 0})
    )


def relative_history(occurrences: DataFrame) -> DataFrame:
    """Run the search on each year's cumulative snapshot and return new or changed matches.

    Records are counted once, then partitioned by family. Cumulative counts and within-genus
    matches are computed within each partition, so few snapshot rows are shuffled. The remaining
    paths are matched in a single search scoped by year. Families too large for one task are
    partitioned by genus, and oversized genera by path.
    """
    with_year = occurrences.withColumn("year", year("published_at"))
    # Sorting by path places repeated names together, which improves compression.
    yearly_counts = materialize(
        species_counts(with_year, scope=["year"]).sortWithinPartitions(PATH)
    )
    years = lit(yearly_counts.agg(collect_set("year")).first()[0]).cast("array<int>")
    cumulative_count = expr(
        "aggregate(yearly, 0L, (total, y) -> total + if(y.year <= snapshot_year, y.sightings, 0))"
    )
    snapshots = (
        repartition_by_key_prefix(yearly_counts, PATH, depth=len(FAMILY))
        .groupBy("part", "part_depth", *PATH)
        .agg(
            expr("collect_list(struct(year, sightings)) AS yearly"),
            expr("min(year) AS debut"),
        )
        .withColumn("snapshot_year", explode(years))
        .filter("snapshot_year >= debut")
        .select(
            "part",
            "part_depth",
            *PATH,
            "snapshot_year",
            cumulative_count.alias("sightings"),
        )
    )
    genus_matches = materialize(
        _match_within_genera(snapshots)
        .withColumn("is_change", _is_match_changed("part"))
        .filter("is_change OR is_contender OR relative_species IS NULL")
        .drop("part")
    )
    snapshot_cols = [*PATH, "snapshot_year", "sightings"]
    fallback_matches = closest_relative(
        genus_matches.filter("is_contender").select(snapshot_cols),
        Rule(scope=("snapshot_year",)),
        seekers=genus_matches.filter("relative_species IS NULL").select(snapshot_cols),
    )
    return (
        genus_matches.filter("relative_species IS NOT NULL")
        .drop("is_contender")
        .unionByName(fallback_matches.withColumn("is_change", _is_match_changed()))
        .filter("is_change")
        .select(*PATH, "snapshot_year", *MATCH_COLUMNS)
    )


def _match_within_genera(snapshots: DataFrame) -> DataFrame:
    """Match paths within their genus and flag fallback search candidates with ``is_contender``.

    ``relative_species`` is null if a path is the only one in its genus, or if the genus is split
    across partitions. The top two species of each genus are candidates, unless both are outranked
    by the top two of another genus in the family, one of which would always be a better match.
    """
    family_keys = ["part", "snapshot_year", *FAMILY]
    genus_window = (
        Window.partitionBy(*family_keys, "genus")
        .orderBy(desc("sightings"), "species")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Negate the count so the top-ranked species has the smallest sort key.
    sort_key = expr("struct(-sightings AS minus_sightings, species AS name)")
    leader = col("leader")
    runner_up = col("runner_up")
    best_runner_up = F.min(runner_up).over(Window.partitionBy(family_keys))
    is_genus_split = col("part_depth") > len(RANKS)
    sibling = when(
        ~is_genus_split, when(sort_key == leader, runner_up).otherwise(leader)
    )
    return snapshots.withColumns(
        {
            "leader": first(sort_key).over(genus_window),
            "runner_up": nth_value(sort_key, 2).over(genus_window),
        }
    ).select(
        *snapshots.drop("part_depth").columns,
        sibling["name"].alias("relative_species"),
        lit("genus").alias("shared_rank"),
        col("genus").alias("shared_taxon"),
        (-sibling["minus_sightings"]).alias("relative_sightings"),
        (is_genus_split | ((sort_key <= runner_up) & (leader <= best_runner_up))).alias(
            "is_contender"
        ),
    )


def _is_match_changed(*partition_cols: str) -> Column:
    """Check whether a path is new or its relative or shared rank changed since the prior year."""
    current_match = struct("relative_species", "shared_rank")
    # Put species before the higher ranks so sort comparisons short-circuit sooner.
    history_window = Window.partitionBy(*partition_cols, *reversed(PATH)).orderBy(
        "snapshot_year"
    )
    return ~current_match.eqNullSafe(lag(current_match).over(history_window))


def compare_candidate_rules(counts: DataFrame) -> DataFrame:
    """Return paths whose match changes when single-species genera are allowed as candidates.

    Both rules give the same result for paths matched within their genus, so only the remaining
    paths are searched again.
    """
    counts = materialize(counts)

    def alias_match_columns(prefix: str) -> list[str]:
        return [
            f"relative_species AS {prefix}_species",
            f"shared_rank AS {prefix}_rank",
            f"relative_sightings AS {prefix}_sightings",
        ]

    without_genus_match = closest_relative(counts).filter(
        "shared_rank IS DISTINCT FROM 'genus'"
    )
    without_genus_match = materialize(
        without_genus_match.selectExpr(*PATH, *alias_match_columns("siblings"))
    )
    return (
        closest_relative(counts, Rule(candidates="all"), seekers=without_genus_match)
        .selectExpr(*without_genus_match.columns, *alias_match_columns("all"))
        .filter("""NOT (siblings_species <=> all_species AND siblings_rank <=> all_rank
                    AND siblings_sightings = all_sightings)""")
    )


def count_relative_selections(counts: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Count how many paths select each relative, and flag mutual matches."""
    matches = materialize(closest_relative(with_path_ids(counts), rule))
    selection_counts = matches.groupBy(col("relative_id").alias("path_id")).agg(
        expr("count(*) AS chosen_by"),
        expr("count_if(shared_rank != 'genus') AS chosen_outside_genus"),
    )
    reverse_matches = matches.selectExpr(
        "relative_id AS path_id", "path_id AS relative_id", "true AS is_mutual"
    )
    return (
        matches.join(selection_counts, "path_id")
        .join(reverse_matches, ["path_id", "relative_id"], "left")
        .select(*PATH, "sightings", "chosen_by", "chosen_outside_genus", "is_mutual")
        .fillna({"is_mutual": False})
    )


def rank_counts_by_class(relatives: DataFrame) -> DataFrame:
    """Count paths per class and ``shared_rank``, and compute their share of the class."""
    class_cols = RANKS[:3]
    class_size = F.sum("species_count").over(Window.partitionBy(class_cols))
    return (
        relatives.fillna({"shared_rank": NO_RANK})
        .groupBy(*class_cols, "shared_rank")
        .agg(expr("count(*) AS species_count"), expr("sum(sightings) AS sightings"))
        .withColumn("species_share", col("species_count") / class_size)
    )


def unmatched_species(counts: DataFrame) -> DataFrame:
    """Return paths that have no relative, with a ``reason`` for each.

    No search is needed. A path is unmatched if and only if its kingdom has no genus with two or
    more species, since such a genus always contains a candidate with a different name.
    """
    counts = materialize(counts)
    unmatched_kingdoms = (
        counts.groupBy(RANKS)
        .agg(expr("count(*) AS genus_size"))
        .groupBy("kingdom")
        .agg(expr("max(genus_size) AS largest_genus"))
        .filter("largest_genus = 1")
    )
    unmatched = materialize(
        lookup(counts, unmatched_kingdoms, ["kingdom"], "left_semi")
    )
    other_name_counts = unmatched.groupBy("kingdom").agg(
        expr("count(DISTINCT species) - 1 AS other_names")
    )
    return lookup(unmatched, other_name_counts, ["kingdom"]).withColumn(
        "reason",
        expr("if(other_names = 0, 'alone_in_kingdom', 'only_single_species_genera')"),
    )
