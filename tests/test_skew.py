"""Test that skew-handling operators match plain Spark results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id

from kinrank.operators.joins import DEFAULT_BROADCAST_BYTES, LookupTable, lookup
from kinrank.operators.ranking import SlicedWindow, collect_top_n_per_group
from tests.helpers import assert_same_rows, get_physical_plan


def skewed_df(spark):
    """Return a DataFrame where about 75% of rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 4 > 0 THEN 0 WHEN id % 5 > 0 THEN id % 7 END AS key"
    return spark.range(1200).selectExpr("id", key_expr)


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark_at_scale, how):
    df = skewed_df(spark_at_scale)
    lookup_df = spark_at_scale.range(6).selectExpr("id % 4 AS key", "id AS value")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, ["key"], how).collect(),
    )


def test_lookup_spreads_hot_key_across_partitions(spark_at_scale):
    df = skewed_df(spark_at_scale)
    lookup_df = spark_at_scale.range(7).selectExpr("id AS key")
    assert get_max_partition_share(df.join(lookup_df, "key", "left")) > 0.75
    assert get_max_partition_share(lookup(df, lookup_df, ["key"])) < 0.45


def test_precomputed_counts_spread_hot_key_without_second_scan(spark_at_scale):
    df = skewed_df(spark_at_scale)
    key_counts = df.groupBy("key").count()
    joined = lookup(df, key_counts, ["key"], counted_in="count")
    assert get_physical_plan(joined).count(") Range") == 1
    assert get_max_partition_share(joined) < 0.45
    assert_same_rows(joined.collect(), df.join(key_counts, "key", "left").collect())


def test_lookup_rejects_mismatched_join_key_types(spark_at_scale):
    lookup_df = spark_at_scale.range(7).selectExpr("int(id) AS key")
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed_df(spark_at_scale), lookup_df, ["key"])


def test_broadcast_threshold_uses_in_memory_size_not_disk_size(spark):
    compressible_expr = (
        f"array(repeat('x', {DEFAULT_BROADCAST_BYTES // 1000})) AS names"
    )
    names = spark.range(2000).selectExpr("id AS key", compressible_expr)
    assert not LookupTable.of(names).fits_broadcast
    assert LookupTable.of(names.select("key")).fits_broadcast
    assert "SortMergeJoin" in get_physical_plan(
        lookup(skewed_df(spark), names, ["key"])
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_ids = collect_top_n_per_group(
        skewed_df(spark), ["key"], "id", 2, into="ids", descending=True
    )
    assert dict(top_ids.collect())[0] == [1199, 1198]
    assert "row_number(), 2, Partial" in get_physical_plan(top_ids)


def test_sliced_window_matches_plain_window(spark_at_scale):
    window = SlicedWindow(["key"], ["id"])
    sliced = window.slice(skewed_df(spark_at_scale).dropna())
    assert sliced.filter("key = 0").select("slice").distinct().count() == 3
    plain = Window.partitionBy("key").orderBy("id")
    for df in (sliced, sliced.filter("slice != 1 AND id % 3 = 0")):
        actual = window.with_previous(df, "id", into="before")
        actual = window.with_next(actual, "id", into="after")
        actual = window.with_running_sum(actual, col("id"), into="total")
        expected = [
            lag("id").over(plain),
            lead("id").over(plain),
            F.sum("id").over(plain),
        ]
        assert_same_rows(
            actual.select("id", "before", "after", "total").collect(),
            df.select("id", *expected).collect(),
        )
