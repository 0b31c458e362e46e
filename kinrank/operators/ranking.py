"""Ranking and window functions for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from kinrank.sources.scratch import materialize


def collect_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    into: str,
    descending: bool = False,
) -> DataFrame:
    """Return one row per group, with its first ``n`` sorted values in the array column ``into``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so a task writes
    at most ``n`` rows per group, regardless of group size. Prepending a hash to the keys lets
    the sorts compare one number instead of names with long common prefixes.
    """
    group_keys = ["_group_hash", *keys]
    window = Window.partitionBy(group_keys).orderBy(
        desc(value_col) if descending else value_col
    )
    return (
        df.withColumn("_group_hash", xxhash64(*keys))
        .withColumn("_place", row_number().over(window))
        .filter(f"_place <= {n}")
        .groupBy(group_keys)
        .agg(sort_array(collect_list(value_col), asc=not descending).alias(into))
        .drop("_group_hash")
    )


class SlicedWindow:
    """Window functions over groups that are split into consecutive slices, one task per slice.

    :meth:`slice` range-partitions the rows by the key and order columns. The other methods take
    its result, or any subset of it. They evaluate a window within each slice and adjust it with a
    carry value from the group's other slices. Only a group that crosses a partition boundary needs
    a carry, so there are at most two per partition and they can safely be broadcast.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._slice_key = [*keys, "slice"]
        self._within_slice = Window.partitionBy(self._slice_key).orderBy(self.order)
        self._across_slices = Window.partitionBy(self.keys).orderBy("slice")

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the partition id as ``slice``. Materialized because range boundaries are sampled."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn("slice", spark_partition_id()))

    def with_previous(self, sliced: DataFrame, value_col: str, into: str) -> DataFrame:
        """Add the value from the group's previous row. ``value_col`` must never be null."""
        last = max_by(value_col, struct(*self.order))
        with_carry = self._with_carry(
            sliced, last, lag("_summary").over(self._across_slices)
        )
        previous_value = coalesce(lag(value_col).over(self._within_slice), "_carry")
        return with_carry.withColumn(into, previous_value).drop("_carry")

    def with_next(self, sliced: DataFrame, value_col: str, into: str) -> DataFrame:
        """Add the value from the group's next row. Only a group's first value may be null."""
        first = min_by(value_col, struct(*self.order))
        with_carry = self._with_carry(
            sliced, first, lead("_summary").over(self._across_slices)
        )
        next_value = coalesce(lead(value_col).over(self._within_slice), "_carry")
        return with_carry.withColumn(into, next_value).drop("_carry")

    def with_running_sum(
        self, sliced: DataFrame, value: Column, into: str
    ) -> DataFrame:
        """Add the running sum of ``value`` within each group, including the current row."""
        preceding = self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        cumulative = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_carry = self._with_carry(
            sliced, F.sum(value), F.sum("_summary").over(preceding)
        )
        running_sum = F.sum(value).over(cumulative) + expr("coalesce(_carry, 0)")
        return with_carry.withColumn(into, running_sum).drop("_carry")

    def _with_carry(
        self, sliced: DataFrame, summary: Column, carry: Column
    ) -> DataFrame:
        carry_values = (
            sliced.groupBy(self._slice_key)
            .agg(summary.alias("_summary"))
            .select(*self._slice_key, carry.alias("_carry"))
            .filter("_carry IS NOT NULL")
        )
        return sliced.join(broadcast(carry_values), self._slice_key, "left")


def with_row_index(df: DataFrame, order: Sequence[str], into: str) -> DataFrame:
    """Add a zero-based row index in the given order, without shuffling to a single partition."""
    window = SlicedWindow(["_all"], order)
    sliced = window.slice(df.withColumn("_all", lit(0)))
    numbered = window.with_running_sum(sliced, lit(1), into)
    return numbered.select(*df.columns, (col(into) - 1).alias(into))
