"""Approximate aggregations using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    xxhash64,
    year,
)

from kinrank.functions.geo import CELL_COLUMNS, grid_cell
from kinrank.operators.deliveries import validate_lines, with_ranks
from kinrank.operators.geography import filter_georeferenced_sightings
from kinrank.operators.sightings import drop_incomplete
from kinrank.taxonomy import PATH, RANKS

# 2^14 HyperLogLog buckets: a standard error of 0.8%, in at most 16 KB per sketch.
HLL_PRECISION = 14
RICHNESS_SCHEMA = "country_code string, event_year int, sightings bigint, paths binary"

# At this size, the frequent-items sketch's error on any count is under 0.03% of the total.
TRACKED_ITEMS = 10_000
SKETCH_SHARDS = 512

PERCENTILES = (25, 50, 75, 90, 99)


def build_richness_sketches(occurrences: DataFrame) -> DataFrame:
    """Count sightings and build an HLL sketch of distinct paths per country and event year."""
    return (
        drop_incomplete(occurrences)
        .groupBy("country_code", year("event_time").alias("event_year"))
        .agg(
            expr("count(*) AS sightings"),
            hll_sketch_agg(xxhash64(*PATH), HLL_PRECISION).alias("paths"),
        )
    )


def estimate_species_richness(sketches: DataFrame) -> DataFrame:
    """Estimate distinct path counts per country and year, per country, per year and overall.

    The input may contain multiple sketches per country and year, from different deliveries.
    """
    grain = get(
        lit(["country_year", "country", "year", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("country_code", "event_year")
        .agg(
            grain.alias("grain"),
            expr("sum(sightings) AS sightings"),
            expr("hll_sketch_estimate(hll_union_agg(paths)) AS species_estimate"),
        )
        .select("grain", "country_code", "event_year", "sightings", "species_estimate")
    )


def estimate_range_sizes(
    occurrences: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Estimate the number of occupied grid cells per taxon by merging species-level sketches."""
    depth_expr = " + ".join(f"(1 - grouping({rank}))" for rank in PATH)
    return (
        filter_georeferenced_sightings(occurrences)
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(PATH)
        .agg(
            expr("count(*) AS sightings"),
            hll_sketch_agg(xxhash64(*CELL_COLUMNS), HLL_PRECISION).alias("cells"),
        )
        .groupingSets([PATH[:length] for length in range(1, len(PATH) + 1)], *PATH)
        .agg(
            expr(f"{depth_expr} AS depth"),
            expr("sum(sightings) AS located_sightings"),
            expr("hll_sketch_estimate(hll_union_agg(cells)) AS cell_estimate"),
        )
    )


def find_frequent_species(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find paths on at least ``min_share`` of the valid lines, in one pass and fixed memory.

    The result may include paths up to ``tolerance`` below that share. Per-task sketches are merged
    in two stages so that no single task receives all of them.
    """
    threshold = min_share - tolerance / 2
    if threshold * TRACKED_ITEMS < 2 or tolerance * TRACKED_ITEMS < 5:
        raise ValueError("The sketch is too small for so fine a share or slack")
    valid_lines = validate_lines(lines).filter("problem IS NULL")
    merged_sketch = (
        valid_lines.groupBy((spark_partition_id() % SKETCH_SHARDS).alias("shard"))
        .agg(
            expr(f"approx_top_k_accumulate(line_text, {TRACKED_ITEMS}) AS sketch"),
            expr("count(*) AS total"),
        )
        # Group by a constant so empty partitions do not merge zero sketches, which Spark rejects.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch"),
            expr("sum(total) AS total_sightings"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))"
    return (
        merged_sketch.selectExpr(
            "total_sightings", f"{top_k_expr} AS (line_text, sightings_estimate)"
        )
        .filter(col("sightings_estimate") >= threshold * col("total_sightings"))
        .transform(with_ranks, col("line_text"))
        .select(*PATH, "sightings_estimate", "total_sightings")
    )


def estimate_sighting_quantiles(
    counts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of sightings per path for each class, with at most 0.1% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    class_cols = RANKS[:3]
    return (
        counts.groupBy(class_cols)
        .agg(
            expr("count(*) AS species_count"),
            percentile_approx("sightings", fractions, accuracy=1000).alias("estimates"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile"))
        .selectExpr(
            *class_cols,
            "percentile",
            "species_count",
            "estimates[index] AS sightings_estimate",
        )
    )
