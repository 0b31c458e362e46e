"""Mix sources to target weights using balanced sampling.

A source's target determines the expected number of copies of each of its documents. The integer
part is always included, and the cube method (:mod:`kinrank.llm.cube`) rounds the fractional part
so that the source meets both its word and document targets. Tasks run the flight phase on groups
of bounded size. Undecided units are merged and reprocessed until each source has a single group,
which then goes through the landing phase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from kinrank.llm import cube
from kinrank.llm.documents import join_by_document_key, document_key
from kinrank.operators.joins import lookup, get_shuffle_partitions
from kinrank.operators.ranking import with_row_index
from kinrank.sources.scratch import keeps_only_result, materialize


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix.

    Attributes:
        total_share: Target word count of the mix, as a multiple of the corpus word count.
        max_copies: Maximum number of copies of a document.
        seed: Random seed. The same documents and seed give the same mix under any partitioning.
        group_units: Approximate number of documents per balancing group.
    """

    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    group_units: int = 256

    def __post_init__(self):
        if self.group_units < 4 or self.total_share < 0 or self.max_copies < 0:
            raise ValueError(
                "group_units must be at least 4, and no amount may be negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = documents.selectExpr("source", "source IS NULL AS is_null").distinct()
    weight = get(lit(list(map(float, cycle))), (col("place") % len(cycle)).cast("int"))
    indexed_sources = with_row_index(sources, ["is_null", "source"], into="place")
    return indexed_sources.select("source", weight.alias("weight"))


def compute_source_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add ``target`` by allocating ``total_share`` of the total ``source_size`` by ``weight``.

    Each target is capped at ``max_copies`` times its source's size. The excess is redistributed
    among the other sources until none exceeds its cap or all are capped.
    """
    sources = materialize(sources)
    cap = col("source_size") * float(mix.max_copies)
    words_per_weight, num_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_capped).alias("n_full"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("spent"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_full == num_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        remaining_budget = mix.total_share * totals.size - totals.spent
        words_per_weight = max(words_per_weight, remaining_budget / totals.open_weight)
        num_capped = totals.n_full


def plan_mix(
    documents: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    Documents must have a ``source`` column; null is treated as its own source. Null and empty
    texts have size 0, and a source with only such texts contributes nothing. Duplicate rows are
    each counted and get the same number of copies.

    Args:
        weights: ``source`` and ``weight`` columns. A source's positive weights are summed; a
            source with no positive weight contributes nothing.

    Returns:
        The documents with ``size`` in words, their ``source_size`` and ``target``, and ``copies``.
    """
    return join_by_document_key(
        documents, _build_plan(documents, weights, mix), "source"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Apply :func:`plan_mix`, returning one row per sampled copy with a 1-based ``copy`` index."""
    sampled = (
        _build_plan(documents, weights, mix)
        .filter("copies > 0")
        .selectExpr("key", "copies AS copy")
    )
    copy_index = expr("explode(sequence(1, copy))")
    return join_by_document_key(documents, sampled, "source", how="inner").withColumn(
        "copy", copy_index
    )


@keeps_only_result
def _build_plan(documents: DataFrame, weights: DataFrame, mix: MixConfig) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct("source").alias("stratum")
    grouped = documents.groupBy(
        document_key("source"), stratum, word_count().alias("size")
    )
    units = materialize(grouped.agg(count("*").alias("rows")))
    weights = (
        weights.filter("weight > 0")
        .groupBy(stratum)
        .agg(expr("double(sum(weight)) weight"))
    )
    sources = units.groupBy("stratum").agg(
        expr("sum(size * rows) AS source_size"),
        expr(f"ceil(count(*) / {mix.group_units}) AS groups"),
    )
    sources = compute_source_targets(
        sources.join(weights, "stratum", "left").fillna({"weight": 0}), mix
    )
    expected_copies = "coalesce(try_divide(target, source_size), 0)"
    units = lookup(units, sources, ["stratum"]).selectExpr(
        "*",
        f"{expected_copies} % 1 AS chance",
        f"xxhash64({mix.seed}, key) AS draw",
        f"pmod(xxhash64({mix.seed}, key), groups) AS group",
    )
    return _round_probabilities(
        units, mix.group_units // cube.NUM_BALANCING_CONSTRAINTS
    ).selectExpr(
        "key",
        "size",
        "source_size",
        "target",
        f"int(floor({expected_copies}) + chance) AS copies",
    )


def _round_probabilities(units: DataFrame, fan_in: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1, merging undecided units from ``fan_in`` groups per pass."""
    num_partitions = get_shuffle_partitions(units.sparkSession)
    regroup_exprs = {
        "group": expr(f"group div {fan_in}"),
        "groups": expr(f"ceil(groups / {fan_in})"),
    }
    decided = []
    while True:
        groups = units.repartition(num_partitions, "stratum", "group").groupBy(
            "stratum", "group"
        )
        balanced = materialize(
            groups.applyInArrow(_balance_group, units.schema.toNullable())
        )
        decided.append(balanced.filter("chance IN (0, 1)"))
        units = balanced.filter("chance NOT IN (0, 1)").withColumns(regroup_exprs)
        if units.isEmpty():
            return reduce(DataFrame.union, decided)


def _balance_group(units: pa.Table) -> pa.Table:
    """Run the flight phase on a group, then the landing phase if it is its source's only group."""
    units = units.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = units["size"].to_numpy()
    row_counts = units["rows"].to_numpy()
    num_groups = units["groups"][0].as_py()
    rng = np.random.default_rng(
        [num_groups, *units["draw"].to_numpy().view(np.uint64)[:4].tolist()]
    )
    probabilities = cube.run_flight_phase(
        units["chance"].to_numpy(), sizes, row_counts, rng
    )
    if num_groups == 1:
        probabilities = cube.run_landing_phase(probabilities, sizes, row_counts)
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )
