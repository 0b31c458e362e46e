"""Spatial search for each probe's best-scoring point in a group, at any point density.

A fixed-grid join compares every probe with every point in its cell, which is quadratic in dense
areas. Instead, this module sorts each group's points along a Hilbert curve and packs them into
a tree of blocks. Each probe is joined to its group's root block and descends only into blocks
that could still contain its best point (branch and bound).
The result is exact, and the number of joins is logarithmic in the size of the largest group.
"""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kinrank.functions.geo import hilbert_index
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.ranking import SlicedWindow
from kinrank.sources.scratch import materialize_partitioned

# Scanning this many members costs about as much as shuffling one row.
BLOCK_SIZE = 64


@dataclass(frozen=True)
class Criterion:
    """SQL expressions for scoring points and pruning blocks. Lower scores are better.

    The *members* of a block are points or child blocks. Both use the same summary columns,
    whose names must not collide with the probe columns.

    Attributes:
        summary: Maps each summary column to two expressions: one over a single point's columns,
            and one over a block's ``members`` array.
        reached: The score of a member's representative point for a probe; null if that point
            does not qualify.
        bound: A lower bound on the score of any point in the member; null if none can qualify.
        witnesses: The summary columns that ``reached`` reads, by default all. Only these are
            stored for individual points.
        derived: Columns derived from a probe's or point's own columns. They are computed on
            demand to keep them out of shuffles.
    """

    summary: dict[str, tuple[str, str]]
    reached: str
    bound: str
    witnesses: list[str] | None = None
    derived: dict[str, Column] = field(default_factory=dict)


def find_best_scores(
    probes: DataFrame,
    points: DataFrame,
    criterion: Criterion,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each probe's lowest score among the points in its ``group``.

    Args:
        probes: Distinct rows with a ``group``, the maximum acceptable score as ``best``, and
            any columns the criterion requires.
        points: Distinct rows with ``group``, ``latitude``, ``longitude``, and any columns the
            criterion requires.

    Returns:
        The probes that have an acceptable point, with its score as ``best``.
    """
    levels = _build_block_index(points, criterion, block_size)
    root_blocks = reduce(
        DataFrame.union,
        (
            level.rows.filter("is_top").selectExpr(
                "group", "block", f"{height} AS height"
            )
            for height, level in enumerate(levels)
        ),
    )
    probe_roots = lookup(probes, root_blocks, ["group"], "inner", costly=True)
    probe_roots = materialize_partitioned(
        probe_roots.withColumn("probe", monotonically_increasing_id()), "height"
    )

    def get_probe_roots(height: int) -> DataFrame:
        return probe_roots.filter(f"height = {height}").drop("height")

    frontier = get_probe_roots(len(levels) - 1)
    for height in range(len(levels) - 1, 0, -1):
        frontier = _descend_level(frontier, levels[height], criterion).unionByName(
            get_probe_roots(height - 1)
        )
    return (
        _explode_members(frontier.drop("probe"), levels[0], criterion)
        .filter(f"{criterion.reached} <= best")
        .groupBy(probes.drop("best").columns)
        .agg(expr(f"min({criterion.reached}) AS best"))
    )


def _explode_members(
    frontier: DataFrame, blocks: LookupTable, criterion: Criterion
) -> DataFrame:
    """Explode each probe-block pair into one row per member, whose ID replaces ``block``."""
    block_members = blocks.view("group", "block", "members")
    return (
        lookup(frontier, block_members, ["group", "block"], "inner", costly=True)
        .withColumns(criterion.derived)
        .selectExpr(
            *frontier.drop("block").columns, *criterion.derived, "inline(members)"
        )
    )


def _descend_level(
    frontier: DataFrame, blocks: LookupTable, criterion: Criterion
) -> DataFrame:
    """Replace each probe's blocks with the child blocks that could contain its best point.

    Members are scanned twice: first to tighten ``best``, then to prune against it. Both scans
    run in generated code, so pruned members are never materialized or shuffled.
    """
    if blocks.fits_broadcast:
        # Repartition up front so the aggregation and the window share one shuffle.
        frontier = frontier.repartition("probe")
    updated_frontier = (
        _explode_members(
            frontier.withColumn("visited", col("block")), blocks, criterion
        )
        .groupBy(*frontier.drop("best", "block").columns, col("visited").alias("block"))
        .agg(expr(f"min(least(best, {criterion.reached})) AS best"))
        .withColumn("best", F.min("best").over(Window.partitionBy("probe")))
    )
    members = _explode_members(updated_frontier, blocks, criterion)
    return members.filter(f"{criterion.bound} <= best").select(frontier.columns)


def _build_block_index(
    points: DataFrame, criterion: Criterion, block_size: int
) -> list[LookupTable]:
    """Build the index levels, leaves first, as rows of ``group``, ``block`` and ``members``.

    If a group's first block is not full, it is the group's only block at that level. It is marked
    as the root (``is_top``), and the group is excluded from higher levels.
    """
    summary_cols = list(criterion.summary)
    point_exprs = [
        expr(f"{point_sql} AS {name}")
        for name, (point_sql, _) in criterion.summary.items()
    ]
    block_exprs = [
        expr(f"{block_sql} AS {name}")
        for name, (_, block_sql) in criterion.summary.items()
    ]
    hilbert_window = SlicedWindow(["group"], ["curve", *points.drop("group").columns])
    sliced_points = hilbert_window.slice(points.withColumn("curve", hilbert_index()))
    members = (
        hilbert_window.with_running_sum(sliced_points, lit(1), "position")
        .withColumns(criterion.derived)
        .select(
            "group", expr("position - 1 AS block"), expr("1 AS points"), *point_exprs
        )
    )
    levels: list[LookupTable] = []
    while not levels or levels[-1].totals.below_top:
        capacity = block_size ** (len(levels) + 1)
        stored_cols = (
            ["block", *summary_cols] if levels else criterion.witnesses or summary_cols
        )
        fields = ", ".join(f"member.{name}" for name in stored_cols)
        blocks = (
            members.withColumn("member", struct("block", *summary_cols))
            .groupBy("group", expr(f"block DIV {block_size} AS block"))
            .agg(expr("collect_list(member) AS members"), expr("sum(points) AS points"))
            .withColumn("is_top", expr(f"block = 0 AND points < {capacity}"))
            .withColumn("summary", when(~col("is_top"), struct(*block_exprs)))
            .withColumn(
                "members", expr(f"transform(members, member -> struct({fields}))")
            )
        )
        levels.append(LookupTable.of(blocks, below_top=expr("count_if(NOT is_top)")))
        non_root_blocks = levels[-1].rows.filter("NOT is_top")
        members = non_root_blocks.select("group", "block", "points", "summary.*")
    return levels
