"""The closest-relative search.

A species' relative is the candidate with a different name that shares the most leading ranks with
it. Ties are broken by sightings (descending), then by name (ascending).

Species are never compared pairwise. A species excludes only its own name, so the top two names of
a taxon (its ``leaders``) contain the match for every species in it. The search finds the top
candidates of each genus, rolls them up to the higher taxa, and joins each species to its
ancestors from the genus upward. The work is linear in the number of paths.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kinrank.functions.lineage import explode_ancestry, lineage_array, rank_label
from kinrank.operators.joins import get_broadcast_limit, estimate_row_bytes, salted_join
from kinrank.operators.ranking import collect_top_n_per_group
from kinrank.operators.sightings import COUNTS_SCHEMA
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import TAXONOMY, Hierarchy

MATCH_COLUMNS = [
    "relative_species",
    "shared_rank",
    "shared_taxon",
    "relative_sightings",
]
RELATIVES_SCHEMA = (
    f"{COUNTS_SCHEMA}, relative_species string, shared_rank string, shared_taxon string, "
    "relative_sightings bigint"
)


@dataclass(frozen=True)
class Rule:
    """Matching criteria for the closest-relative search.

    Attributes:
        hierarchy: The classification to search.
        candidates: ``with_siblings`` excludes any species that is the only one in its genus;
            ``all`` allows any species.
        max_rank: The label of the broadest rank at which to accept a match. Defaults to the
            top of the hierarchy. Matches never cross top-level taxa.
        scope: Columns, such as a country, that split the search into independent groups.
    """

    hierarchy: Hierarchy = TAXONOMY
    candidates: Literal["with_siblings", "all"] = "with_siblings"
    max_rank: str | None = None
    scope: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.candidates not in ("with_siblings", "all"):
            raise ValueError(
                f"candidates must be with_siblings or all, not {self.candidates!r}"
            )
        if self.max_rank not in (None, *self.hierarchy.labels):
            raise ValueError(
                f"max_rank must be one of {', '.join(self.hierarchy.labels)}"
            )

    @property
    def depths(self) -> range:
        """The depths at which a match is accepted, deepest first."""
        labels = self.hierarchy.labels
        return range(len(labels), labels.index(self.max_rank or labels[0]), -1)


def with_path_ids(counts: DataFrame) -> DataFrame:
    """Add ``path_id``, a compact surrogate join key for the path, valid within this run only."""
    return materialize(counts.withColumn("path_id", monotonically_increasing_id()))


def closest_relative(
    counts: DataFrame, rule: Rule = Rule(), seekers: DataFrame | None = None
) -> DataFrame:
    """Find the closest, most sighted relative of every path.

    Args:
        counts: The candidates: one row per path and scope, with its ``sightings``.
        rule: The matching criteria.
        seekers: The query paths to find relatives for. Defaults to the candidates themselves.
            They may be read twice, so materialize them if they are expensive to compute.

    Returns:
        The query paths with ``relative_<leaf>``, ``shared_rank``, ``shared_taxon`` and
        ``relative_sightings``; for unmatched paths these are null, null, null and 0. If
        ``counts`` comes from :func:`with_path_ids`, ``relative_id`` identifies the relative's
        path. Ties between homonyms resolve to the path that sorts first.
    """
    matches = find_relatives(counts, 1, rule, seekers)
    return _flatten_relative(
        matches.withColumn("relative", expr("get(relatives, 0)")), rule
    )


def top_relatives(
    counts: DataFrame,
    places: int,
    rule: Rule = Rule(),
    seekers: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`closest_relative`, but return a row for each of the top ``places`` relatives.

    Relatives are deduplicated by name, keeping the best ``place``. Unmatched paths are omitted.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    matches = find_relatives(counts, places, rule, seekers)
    ranked = matches.selectExpr("*", "posexplode(relatives) AS (place, relative)")
    return _flatten_relative(ranked.withColumn("place", expr("place + 1")), rule)


def find_relatives(
    counts: DataFrame,
    places: int,
    rule: Rule = Rule(),
    seekers: DataFrame | None = None,
) -> DataFrame:
    """Add ``relatives``, an array of each query path's top ``places`` relatives, best first.

    The top candidates of as many upper ranks as fit within the broadcast limit are broadcast once.
    Each deeper rank uses a salted shuffle join, which is skipped for paths that already have
    enough relatives.
    """
    if seekers is None:
        seekers = counts = materialize(counts)
    candidates = materialize(get_top_candidates_per_taxon(counts, places + 1, rule))
    broadcast_depth = _get_broadcast_depth(candidates, rule.depths)
    candidates = candidates.toDF("_taxon", "depth", "_leaders")
    upper_candidates = broadcast(
        candidates.filter(f"depth <= {broadcast_depth}").drop("depth")
    )

    # A full candidate list at one rank provides enough other names, regardless of earlier ranks.
    state_updates = {
        "_offers": expr("concat(_offers, coalesce(_leaders, array()))"),
        "_settled": expr(f"_settled OR coalesce(size(_leaders), 0) > {places}"),
    }
    empty_candidates = array().cast(candidates.schema["_leaders"].dataType)
    pending = seekers.withColumns({"_offers": empty_candidates, "_settled": lit(False)})
    resolved_dfs = []
    for depth in rule.depths:
        if broadcast_depth < depth < rule.depths[0]:
            pending = materialize(pending)
            resolved_dfs.append(pending.filter("_settled"))
            pending = pending.filter("NOT _settled")
        taxon = lineage_array([*rule.scope, *rule.hierarchy.levels[:depth]])
        pending = pending.withColumn("_taxon", when(expr("NOT _settled"), taxon))
        if depth <= broadcast_depth:
            pending = pending.join(upper_candidates, "_taxon", "left")
        else:
            rank_candidates = candidates.filter(f"depth = {depth}").drop("depth")
            pending = salted_join(pending, rank_candidates, ["_taxon"])
        pending = pending.withColumns(state_updates).drop("_taxon", "_leaders")

    distinct_relatives_sql = f"""filter(_offers, (offer, index) ->
        offer.name != `{rule.hierarchy.leaf}`
        AND array_position(_offers.name, offer.name) > index)"""
    return reduce(DataFrame.unionByName, resolved_dfs, pending).select(
        *seekers.columns,
        expr(f"slice({distinct_relatives_sql}, 1, {places}) AS relatives"),
    )


def get_top_candidates_per_taxon(
    counts: DataFrame, n: int, rule: Rule = Rule()
) -> DataFrame:
    """Return the top ``n`` candidates of every taxon, deduplicated by name.

    A null rank forms no taxon, so nothing is matched at a rank that the path lacks.

    Returns:
        ``taxon`` (the scope followed by the lineage), ``depth``, and ``leaders``: an array, best
        first, of structs with ``minus_sightings``, ``name`` and ``depth``. The count is negated
        so that the best struct sorts first. Counts with path ids add an ``origin`` field,
        which breaks ties between homonyms by lineage and holds the id.
    """
    candidates = counts.withColumns(
        {
            "taxon": lineage_array([*rule.scope, *rule.hierarchy.levels]),
            "minus_sightings": -col("sightings"),
            "name": col(rule.hierarchy.leaf),
        }
    )
    depth = expr(f"size(taxon) - {len(rule.scope)} AS depth")
    candidate_fields = ["minus_sightings", "name", depth]
    dedup_aggs = [expr("min(minus_sightings) AS minus_sightings")]
    if "path_id" in counts.columns:
        candidates = candidates.withColumn("origin", struct("taxon", "path_id"))
        candidate_fields.append("origin")
        dedup_aggs.append(expr("min(struct(minus_sightings, origin)).origin AS origin"))

    def collect_top_candidates(df: DataFrame) -> DataFrame:
        df = df.select("taxon", struct(*candidate_fields).alias("leader"))
        return collect_top_n_per_group(df, ["taxon"], "leader", n, into="leaders")

    top_candidates = collect_top_candidates(candidates)
    if rule.candidates == "with_siblings":
        top_candidates = top_candidates.filter("size(leaders) > 1")
    if upper_depths := [
        len(rule.scope) + upper_depth for upper_depth in rule.depths[1:]
    ]:
        upper_candidates = (
            top_candidates.selectExpr("taxon", "inline(leaders)")
            .withColumn("taxon", explode_ancestry("taxon", upper_depths))
            .filter("element_at(taxon, -1) IS NOT NULL")
            .groupBy("taxon", "name")
            .agg(*dedup_aggs)
        )
        top_candidates = top_candidates.unionByName(
            collect_top_candidates(upper_candidates)
        )
    return top_candidates.select("taxon", depth, "leaders")


def _get_broadcast_depth(candidates: DataFrame, depths: range) -> int:
    """Return the maximum depth through which all candidates fit in one broadcast, or 0 if none."""
    sizes = (
        candidates.groupBy("depth").agg(F.sum(estimate_row_bytes(candidates))).collect()
    )
    limit = get_broadcast_limit(candidates.sparkSession)
    for depth in depths:
        if sum(size for level, size in sizes if level <= depth) <= limit:
            return depth
    return 0


def _flatten_relative(matches: DataFrame, rule: Rule) -> DataFrame:
    """Flatten the ``relative`` struct into top-level columns."""
    hierarchy = rule.hierarchy
    depth = col("relative.depth")
    columns = {
        f"relative_{hierarchy.leaf}": col("relative.name"),
        "shared_rank": rank_label(depth, hierarchy.labels),
        "shared_taxon": get(lineage_array(hierarchy.levels), depth - 1),
        "relative_sightings": expr("coalesce(-relative.minus_sightings, 0)"),
    }
    if "origin" in matches.schema["relative"].dataType.fieldNames():
        columns["relative_id"] = col("relative.origin.path_id")
    return matches.withColumns(columns).drop("relatives", "relative")
