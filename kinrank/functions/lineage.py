"""Expressions for lineages: array columns holding the names from the root down to a taxon.

A single array column can serve as the key for taxa at any depth. Array comparison is null-safe, so
joins and groupings on a lineage need no special case for missing ranks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, expr, get, lit, when

from kinrank.taxonomy import RANK_LABELS


def lineage_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of strings."""
    elements = ", ".join(f"string(`{column}`)" for column in columns)
    return expr(f"array({elements})")


def explode_ancestry(lineage: str, depths: Iterable[int]) -> Column:
    """Explode a lineage into one row per depth, each holding the prefix of that length."""
    prefixes = ", ".join(f"slice({lineage}, 1, {depth})" for depth in depths)
    return expr(f"explode(array({prefixes}))")


def unpack_lineage(lineage: str, columns: Sequence[str]) -> list[Column]:
    """Unpack a lineage into named columns, padding with nulls if it is too short."""
    return [
        expr(f"get({lineage}, {index}) AS {name}") for index, name in enumerate(columns)
    ]


def rank_label(depth: Column, labels: Sequence[str] = RANK_LABELS) -> Column:
    """Return the rank label for a 1-based depth, or null if the depth is null."""
    return get(lit(list(labels)), depth - 1)


def rank_depth(label_col: str) -> Column:
    """Return the 1-based depth of the rank label in ``label_col``."""
    return array_position(lit(RANK_LABELS), col(label_col)).cast("int")


def first_matching_depth(conditions: Iterable[Column]) -> Column:
    """Return the 1-based index of the first true condition, or null if none is true."""
    return coalesce(
        *(when(cond, depth) for depth, cond in enumerate(conditions, start=1))
    )
