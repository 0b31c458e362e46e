"""Filter occurrence records to sightings and aggregate them into counts per path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, expr, when

from kinrank.functions.lineage import explode_ancestry, lineage_array, rank_label
from kinrank.operators.joins import lookup, get_shuffle_partitions
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, PATH_SCHEMA, RANKS, TAXONOMY, Hierarchy

COUNTS_SCHEMA = f"{PATH_SCHEMA}, sightings bigint"
SAMPLE_SIZE = 1000


def select_taxonomy(occurrences: DataFrame) -> DataFrame:
    """Select the seven rank columns, kingdom to species."""
    return occurrences.select(PATH)


def is_complete(columns: Sequence[str] = PATH) -> Column:
    """Check that no column is null. Unlike ``na.drop``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def drop_incomplete(records: DataFrame, columns: Sequence[str] = PATH) -> DataFrame:
    """Filter to *sightings*: records with no null rank. Empty names and duplicates are kept."""
    return records.filter(is_complete(columns))


def head_sample(
    sightings: DataFrame,
    size: int = SAMPLE_SIZE,
    order_by: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Return the first ``size`` rows by ``order_by``, or arbitrary rows if it is empty."""
    return (sightings.orderBy(*order_by) if order_by else sightings).limit(size)


def species_counts(
    records: DataFrame, scope: Sequence[str] = (), hierarchy: Hierarchy = TAXONOMY
) -> DataFrame:
    """Count the ``sightings`` of every path, separately for each value of the scope columns.

    Records with a null in the path or the scope are excluded.
    """
    keys = [*scope, *hierarchy.path]
    return (
        drop_incomplete(records, keys).groupBy(keys).agg(expr("count(*) AS sightings"))
    )


def count_partial_paths(occurrences: DataFrame) -> DataFrame:
    """Count ``sightings`` per path, allowing nulls from phylum to family."""
    valid_records = drop_incomplete(occurrences, ["kingdom", "genus", "species"])
    return valid_records.groupBy(PATH).agg(expr("count(*) AS sightings"))


def count_encounters(occurrences: DataFrame) -> DataFrame:
    """Count ``sightings`` per path, deduplicating records by date and coordinates.

    Absence records are excluded. A record with a missing date or coordinate cannot be identified
    as a duplicate, so it counts as a separate encounter.
    """
    presences = drop_incomplete(occurrences).filter(
        "occurrence_status IS DISTINCT FROM 'ABSENT'"
    )
    encounter_key = when(
        is_complete(["event_time", "latitude", "longitude"]),
        expr("struct(date(event_time) AS day, latitude, longitude)"),
    )
    return (
        presences.groupBy(*PATH, encounter_key.alias("encounter"))
        .agg(expr("count(*) AS records"))
        .groupBy(PATH)
        .agg(expr("sum(if(encounter IS NULL, records, 1)) AS sightings"))
    )


def explode_ancestors(counts: DataFrame) -> DataFrame:
    """Explode every path into one row for each of its six ancestors, without a shuffle."""
    depth = F.size("lineage")
    return (
        counts.withColumn("lineage", lineage_array(RANKS))
        .withColumn("lineage", explode_ancestry("lineage", range(1, len(RANKS) + 1)))
        .select(
            *counts.columns,
            depth.alias("depth"),
            rank_label(depth).alias("ancestor_rank"),
            element_at("lineage", -1).alias("ancestor_name"),
            "lineage",
        )
    )


def build_genus_pairs(counts: DataFrame, block_size: int = 1000) -> DataFrame:
    """Pair every species with each species of its genus, including itself.

    A genus of k species produces k * k rows by design; no other operator depends on this one.
    To avoid skew, a large genus is hashed into blocks of about ``block_size`` species, and each
    pair of blocks gets its own join key, which spreads the output evenly across tasks.
    """
    counts = materialize(counts)
    large_genera = (
        counts.groupBy(RANKS)
        .agg(expr(f"ceil(count(*) / {block_size}) AS blocks"))
        .filter("blocks > 1")
    )
    members = lookup(counts, large_genera, RANKS).fillna({"blocks": 1})
    block_id = "pmod(xxhash64(species), blocks)"
    all_block_ids = "explode(sequence(0, blocks - 1))"
    left = members.selectExpr(
        *PATH, f"{block_id} AS left_block", f"{all_block_ids} AS right_block"
    )
    right = members.selectExpr(
        *RANKS,
        "species AS relative_species",
        "sightings AS relative_sightings",
        f"{all_block_ids} AS left_block",
        f"{block_id} AS right_block",
    )
    # The join's input is far smaller than its output, so Spark must not broadcast or coalesce it.
    join_keys = [*RANKS, "left_block", "right_block"]
    partitions = get_shuffle_partitions(counts.sparkSession)
    pairs = left.repartition(partitions, *join_keys).join(
        right.repartition(partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.select(*PATH, "relative_species", "relative_sightings")
