"""Predict the geographic ranges of rarely observed species.

A few sightings are too sparse to define a range, so the model combines two distributions over
one-degree cells: a taxonomic path's own sightings, spatially smoothed, and the weighted average
range of its *panel*, the closest well-observed relatives (*donors*). The panel's weight is tuned
by predicting one past year from the preceding years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from kinrank.functions.geo import CELL_COLUMNS, grid_cell, has_valid_coordinates
from kinrank.functions.keys import digest
from kinrank.models.split import HOLD_OUT_YEAR, published_before
from kinrank.operators.joins import LookupTable, lookup, get_shuffle_partitions
from kinrank.operators.matches import RARE_BELOW, WELL_OBSERVED_FROM
from kinrank.operators.relatives import Rule, top_relatives, with_path_ids
from kinrank.operators.sightings import drop_incomplete
from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.taxonomy import PATH

# Candidate panel weights, as pseudo-counts of sightings. The smallest only breaks ties and fills
# any remaining ranks.
BORROWING_WEIGHTS = [0.001, 0.03, 0.1, 0.3, 1.0, 3.0]

# Fraction of a sighting's weight reserved for its own cell. The rest is distributed over nearby
# cells, weighted by distance (a Gaussian kernel with this spread) and by sampling effort.
OWN_CELL_SHARE = 0.2
REACH_DEGREES = 5
SPREAD_DEGREES = 4

# Fallback panel ID for paths without donors. Its range is the distribution of all sightings.
EVERYONE = -1

# A panel's paths are scored together in shards, with the panel's range replicated to each shard.
SHARD = ["panel", "shard"]
PATHS_PER_SHARD = 1000
# Each path has a few hundred candidate cells. At this many paths, a task can sort them in memory.
PATHS_PER_TASK = 4000


def predict_ranges(
    occurrences: DataFrame,
    cells: int = 20,
    donors: int = 3,
    borrowing: float | None = None,
) -> DataFrame:
    """Predict the most likely one-degree cells per rare path, if any sighting is georeferenced.

    Args:
        cells: Number of cells to return per path.
        donors: Number of relatives per panel. The n-th closest has a relative weight of 1/n.
        borrowing: The donors' combined weight, as a pseudo-count of sightings. By default it is
            tuned on the last year before the hold-out year.

    Returns:
        The path, its ``sightings``, and for each rank (``place``): the cell, its ``score`` from
        0 to 1, and the fraction of that score contributed by donors (``borrowed_share``).
    """
    if borrowing is None:
        hits = hits_by_borrowing(occurrences, HOLD_OUT_YEAR - 1, cells, donors)
        borrowing = max(hits, key=hits.get)
    paths, cell_counts = _build_path_and_cell_tables(
        _count_sightings_by_cell(occurrences)
    )
    rare_paths = paths.filter(col("sightings") < RARE_BELOW)
    return (
        _build_candidate_cells(rare_paths, paths, cell_counts, cells, donors)
        .withColumn("place", _place(borrowing))
        .filter(f"place <= {cells}")
        .join(rare_paths, "path_id")
        .selectExpr(
            *PATH,
            "sightings",
            "place",
            *CELL_COLUMNS,
            f"try_divide(own + {borrowing}D * lent, located + {borrowing}D) AS score",
            f"try_divide({borrowing}D * lent, own + {borrowing}D * lent) AS borrowed_share",
        )
    )


@scratch_scope()
def hits_by_borrowing(
    occurrences: DataFrame, year: int, cells: int = 20, donors: int = 3
) -> dict[float, int]:
    """Backtest each weight: count the sightings in ``year`` within cells predicted before it."""
    is_training = published_before(year)
    paths, cell_counts = _build_path_and_cell_tables(
        _count_sightings_by_cell(occurrences.filter(is_training))
    )
    rare_paths = paths.filter(col("sightings") < RARE_BELOW)
    validation = _count_sightings_by_cell(
        occurrences.filter(~is_training & published_before(year + 1))
    )
    validation = materialize(
        lookup(validation, rare_paths, PATH, "inner").select(
            "path_id", *CELL_COLUMNS, "seen"
        )
    )
    validation_paths = materialize(
        rare_paths.join(validation.select("path_id").distinct(), "path_id", "left_semi")
    )
    ranked_cells = (
        _build_candidate_cells(validation_paths, paths, cell_counts, cells, donors)
        .select(
            "path_id",
            *CELL_COLUMNS,
            array(*map(_place, BORROWING_WEIGHTS)).alias("places"),
        )
        .filter(f"array_min(places) <= {cells}")
        .join(validation, ["path_id", *CELL_COLUMNS])
    )
    hit_exprs = (
        f"sum(if(places[{n}] <= {cells}, seen, 0))"
        for n in range(len(BORROWING_WEIGHTS))
    )
    return dict(
        zip(
            BORROWING_WEIGHTS,
            (n or 0 for n in ranked_cells.selectExpr(*hit_exprs).first()),
        )
    )


def _place(borrowing: float) -> Column:
    weight = col("own") + borrowing * col("lent")
    return row_number().over(
        Window.partitionBy(*SHARD, "path_id").orderBy(weight.desc(), *CELL_COLUMNS)
    )


def _count_sightings_by_cell(occurrences: DataFrame) -> DataFrame:
    """Count sightings per path and cell as ``seen``. The cell is null without valid coordinates."""
    cell_exprs = {
        name: when(has_valid_coordinates(), value)
        for name, value in grid_cell().items()
    }
    return materialize(
        drop_incomplete(occurrences)
        .withColumns(cell_exprs)
        .withColumn("cell_longitude", _wrap_longitude(col("cell_longitude")))
        .groupBy(*PATH, *CELL_COLUMNS)
        .agg(expr("count(*) AS seen"))
    )


def _build_path_and_cell_tables(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all paths with their totals, and georeferenced cell counts keyed by ``path_id``."""
    paths = with_path_ids(
        counts.groupBy(PATH).agg(
            expr("sum(seen) AS sightings"),
            expr("sum(if(cell_latitude IS NULL, 0, seen)) AS located"),
        )
    )
    join_key = digest(*PATH).alias("path")
    georeferenced = drop_incomplete(counts, CELL_COLUMNS).select(
        join_key, *CELL_COLUMNS, "seen"
    )
    totals = paths.select(join_key, "path_id", "sightings", "located")
    return paths, materialize(lookup(georeferenced, totals, ["path"]).drop("path"))


def _build_candidate_cells(
    rare_paths: DataFrame,
    paths: DataFrame,
    cell_counts: DataFrame,
    cells: int,
    donors: int,
) -> DataFrame:
    """Return each rare path's candidate cells with their ``own`` and panel (``lent``) weights.

    Cells far from a path's own sightings are scored by its panel alone, so only the panel's top
    cells can qualify there. This bounds the rows per path, however wide its donors' ranges are.

    Candidates far outnumber sightings, so they are exploded only after sightings and ranges are
    repartitioned by ``SHARD``. Aggregations and windows within a shard then need no shuffle.
    """
    path_panels, panel_ranges = _build_donor_panels(
        rare_paths, paths, cell_counts, donors
    )
    shards = path_panels.groupBy("panel").agg(
        expr("count(*) AS paths"), expr(f"ceil(count(*) / {PATHS_PER_SHARD}) AS shards")
    )
    shards = LookupTable.of(shards, paths=expr("coalesce(sum(paths), 0)")).view(
        "panel", "shards"
    )
    path_panels = lookup(path_panels, shards, ["panel"]).selectExpr(
        "path_id", "panel", "pmod(xxhash64(path_id), shards) AS shard"
    )
    origins = (
        cell_counts.filter(col("sightings") < RARE_BELOW)
        .join(path_panels, "path_id")
        .select(*SHARD, "path_id", "seen", struct(*CELL_COLUMNS).alias("origin"))
    )
    top_panel_cells = panel_ranges.withColumn("cells", F.slice("cells", 1, cells))
    panel_candidates = lookup(
        path_panels, top_panel_cells, ["panel"], "inner"
    ).withColumn("seen", lit(0))
    replicated_ranges = lookup(panel_ranges, shards, ["panel"], "inner").selectExpr(
        "panel", "explode(sequence(0, shards - 1)) AS shard", "cells", "1 AS seen"
    )
    sources = origins.unionByName(
        panel_candidates, allowMissingColumns=True
    ).unionByName(replicated_ranges, allowMissingColumns=True)

    n_partitions = max(
        get_shuffle_partitions(cell_counts.sparkSession),
        shards.totals.paths // PATHS_PER_TASK,
    )
    neighbours = LookupTable.of(_expand_to_neighbour_cells(cell_counts))
    if neighbours.fits_broadcast:
        partitioned = lookup(
            sources.repartition(n_partitions, *SHARD), neighbours, ["origin"]
        )
    else:
        partitioned = lookup(sources, neighbours, ["origin"], costly=True).repartition(
            n_partitions, *SHARD
        )
    # Rows with a null path_id hold the panel's range.
    panel_share = expr("max(if(path_id IS NULL, own, 0))").over(
        Window.partitionBy(*CELL_COLUMNS, *SHARD)
    )
    return (
        partitioned.selectExpr(
            *SHARD, "path_id", "seen", "inline(coalesce(around, cells))"
        )
        .groupBy(*SHARD, "path_id", *CELL_COLUMNS)
        .agg(expr("sum(seen * share) AS own"))
        .withColumn("lent", panel_share)
        .filter("path_id IS NOT NULL")
    )


def _build_donor_panels(
    rare_paths: DataFrame, paths: DataFrame, cell_counts: DataFrame, donors: int
) -> tuple[DataFrame, DataFrame]:
    """Return each rare path's ``panel``, and each panel's ``cells`` by descending ``share``."""
    eligible_donors = paths.filter(col("located") >= WELL_OBSERVED_FROM)
    path_donors = materialize(
        top_relatives(
            eligible_donors, donors, Rule(candidates="all"), seekers=rare_paths
        )
        .groupBy("path_id")
        .agg(expr("sort_array(collect_list((place, relative_id))) AS donors"))
    )
    panels = LookupTable.of(
        path_donors.groupBy("donors").agg(expr("min(path_id) AS panel"))
    )
    path_panels = rare_paths.select("path_id").join(
        lookup(path_donors, panels, ["donors"]), "path_id", "left"
    )

    cell_shares = collect_list(struct(*CELL_COLUMNS, expr("seen / located AS share")))
    donor_ranges = cell_counts.filter(col("located") >= WELL_OBSERVED_FROM).groupBy(
        "path_id"
    )
    donor_ranges = donor_ranges.agg(cell_shares.alias("cells")).withColumnRenamed(
        "path_id", "relative_id"
    )
    total_weight_expr = (
        "aggregate(donors, 0D, (say, donor) -> say + 1 / donor.place) AS all_say"
    )
    panel_donors = panels.rows.selectExpr("panel", total_weight_expr, "inline(donors)")
    panel_ranges = (
        lookup(panel_donors, donor_ranges, ["relative_id"])
        .repartition("panel")
        .selectExpr("panel", "place", "all_say", "inline(cells)")
        .groupBy("panel", *CELL_COLUMNS)
        .agg(expr("sum(share / place / all_say) AS lent"))
    )
    global_share = F.sum("seen") / lit(cell_counts.agg(F.sum("seen")).first()[0])
    global_range = cell_counts.groupBy(
        lit(EVERYONE).cast("long").alias("panel"), *CELL_COLUMNS
    )
    global_range = global_range.agg(global_share.alias("lent"))
    path_panels = path_panels.select("path_id", "panel").fillna({"panel": EVERYONE})
    return materialize(path_panels), materialize(
        _collect_ranked_cells(panel_ranges).union(_collect_ranked_cells(global_range))
    )


def _collect_ranked_cells(panel_ranges: DataFrame) -> DataFrame:
    """Collect each panel's cells into a ranked array, bounded in length by the global grid."""
    ranked_expr = "sort_array(collect_list(struct(-lent AS minus_lent, cell_latitude, cell_longitude)))"
    cell_expr = "struct(it.cell_latitude, it.cell_longitude, -it.minus_lent AS share)"
    return panel_ranges.groupBy("panel").agg(
        expr(f"transform({ranked_expr}, it -> {cell_expr}) AS cells")
    )


def _expand_to_neighbour_cells(cell_counts: DataFrame) -> DataFrame:
    """Return the cells ``around`` each observed ``origin``, with smoothing weights as ``share``."""
    offsets = explode(sequence(lit(-REACH_DEGREES), lit(REACH_DEGREES)))
    origin = struct(
        expr("cell_latitude + north AS cell_latitude"),
        _wrap_longitude(expr("cell_longitude + east")).alias("cell_longitude"),
    )
    weight = expr(
        f"effort * exp(-(north * north + east * east) / {2 * SPREAD_DEGREES**2})"
    )
    own_share = expr(f"if(north = 0 AND east = 0, {OWN_CELL_SHARE}D, 0)")
    smoothed_share = (
        (1 - OWN_CELL_SHARE) * weight / F.sum(weight).over(Window.partitionBy("origin"))
    )
    return (
        cell_counts.groupBy(CELL_COLUMNS)
        .agg(expr("sum(seen) AS effort"))
        .withColumn("north", offsets)
        .withColumn("east", offsets)
        .withColumn("origin", origin)
        .withColumn("share", own_share + smoothed_share)
        .groupBy("origin")
        .agg(
            collect_list(struct(*CELL_COLUMNS, "share")).alias("around"),
            expr("any(north = 0 AND east = 0) AS has_sightings"),
        )
        .filter("has_sightings")
        .drop("has_sightings")
    )


def _wrap_longitude(longitude: Column) -> Column:
    return pmod(longitude + 180, 360) - 180
