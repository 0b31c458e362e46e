"""Chain traversal and connected components in a logarithmic number of joins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr

from kinrank.operators.joins import LookupTable, lookup
from kinrank.sources.scratch import materialize

FURTHER_STEPS = 3


@dataclass(frozen=True)
class Chains:
    """The result of resolving each node's chain of links.

    Attributes:
        nodes: The input nodes with an ``outcome``: ``rooted`` if the chain ends at a null link,
            ``orphan`` if it reaches an unknown node, and ``loop`` if it enters a cycle. Rooted
            nodes have the chain's node count as ``length`` and the nearest non-null value of each
            inherited column; these columns are null for all other nodes.
        jumps: Jump tables mapping each link target to the ``next`` node 1, 2, 4, ... hops away.
    """

    nodes: DataFrame
    jumps: list[LookupTable]

    def spread(
        self, values: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Propagate each row of ``values`` from its ``node`` to all of that node's ancestors.

        Every distance has a unique binary representation, so taking or skipping each jump reaches
        every ancestor exactly once. ``combine`` aggregates rows per node after each jump, which
        keeps the row count linear even on very long chains. Input rows must start at nodes with
        an incoming link.
        """
        values = combine(values)
        for jump_table in self.jumps:
            joined = lookup(values, jump_table, ["node"], costly=True)
            propagated = joined.withColumn("node", explode(array("node", "next")))
            values = combine(propagated.filter("node IS NOT NULL").drop("next"))
        return values


def follow_links(nodes: DataFrame, inherit: Sequence[str] = ()) -> Chains:
    """Follow ``link`` from each ``node`` to the end of its chain. Node IDs must be unique.

    Uses pointer jumping: each iteration replaces a node's pointer with its successor's, doubling
    the distance covered. Only nodes with incoming links are iterated over; leaves, usually most of
    a tree, are resolved in one final join. Each iteration resolves at least one node while any
    terminating chain remains, so once progress stops, the remaining nodes are in or lead to a cycle.
    """
    state_cols = ["next", "length", "is_broken", *inherit]

    def advance_pointers(df: DataFrame, pointers: LookupTable) -> DataFrame:
        successors = pointers.view(
            "node AS next", f"struct({', '.join(state_cols)}) AS ahead"
        )
        updates = {
            "is_broken": expr(
                "if(next IS NULL, is_broken, coalesce(ahead.is_broken, true))"
            ),
            "length": expr("length + coalesce(ahead.length, 0)"),
            "next": col("ahead.next"),
            **{
                column: expr(f"coalesce({column}, ahead.{column})")
                for column in inherit
            },
        }
        return lookup(df, successors, ["next"]).withColumns(updates).drop("ahead")

    def build_pointer_table(df: DataFrame) -> LookupTable:
        return LookupTable.of(df, open=F.count("next"))

    def advance_unresolved(pointers: LookupTable) -> DataFrame:
        """Advance pointers, joining only unresolved nodes and targets if too large to broadcast."""
        if pointers.fits_broadcast:
            return advance_pointers(pointers.rows, pointers)
        unresolved = pointers.rows.filter("next IS NOT NULL")
        targets = unresolved.selectExpr("next AS node").distinct()
        successors = LookupTable.of(
            lookup(pointers.rows, targets, ["node"], "left_semi")
        )
        return advance_pointers(unresolved, successors).unionByName(
            pointers.rows.filter("next IS NULL")
        )

    initial_state = nodes.selectExpr(
        "*", "link AS next", "1L AS length", "false AS is_broken"
    )
    link_targets = nodes.selectExpr("link AS node").distinct()
    pointers = build_pointer_table(
        initial_state.join(link_targets, "node", "left_semi").select(
            "node", *state_cols
        )
    )
    jump_tables = []
    while pointers.totals.open:
        next_pointers = build_pointer_table(advance_unresolved(pointers))
        if next_pointers.totals.open == pointers.totals.open:
            break
        jump_tables.append(pointers.view("node", "next"))
        pointers = next_pointers

    outcome_expr = "CASE WHEN is_broken THEN 'orphan' WHEN next IS NULL THEN 'rooted' ELSE 'loop' END"
    rooted_only_cols = {
        column: expr(f"if(outcome = 'rooted', {column}, NULL)")
        for column in ["length", *inherit]
    }
    result = (
        advance_pointers(initial_state, pointers)
        .withColumn("outcome", expr(outcome_expr))
        .withColumns(rooted_only_cols)
    )
    return Chains(result.drop("next", "is_broken"), jump_tables)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with a representative node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into the node with the smallest hash among itself and its neighbours. This shrinks any
    graph by a constant factor on average, including long chains and large stars. Following the
    merge targets a few extra hops needs only node-level joins and saves passes over the edges.

    Args:
        edges: Distinct ``node`` and ``neighbour`` pairs, with each edge in both directions.
    """
    edges = materialize(edges)
    mappings: list[LookupTable] = []
    for seed in count():
        min_hash_expr = f"""least(min(struct(xxhash64({seed}, neighbour) AS hash, neighbour AS name)),
                             struct(xxhash64({seed}, node) AS hash, node AS name))"""
        representatives = LookupTable.of(
            edges.groupBy("node").agg(expr(f"{min_hash_expr}.name AS target"))
        )
        targets = representatives.rows
        for _ in range(FURTHER_STEPS):
            targets = _relabel_nodes(targets, "target", representatives).select(
                "node", "target"
            )
        mappings.append(LookupTable.of(targets))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "neighbour", mappings[-1]
        )
        contracted = contracted.filter("node != neighbour").select("node", "neighbour")
        edges = materialize(contracted.distinct())
        if edges.isEmpty():
            break
    labels = mappings[0].rows.withColumnRenamed("target", "component")
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, "component", mapping).select(
            "node", "component"
        )
    return labels


def _relabel_nodes(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    """Remap node IDs in ``column``, keeping the originals alongside so rows stay distinct."""
    old_column = f"old_{column}"
    targets = mapping.view(f"node AS {old_column}", f"target AS {column}")
    return lookup(
        df.withColumnRenamed(column, old_column), targets, [old_column], costly=True
    ).withColumn(column, coalesce(column, old_column))
