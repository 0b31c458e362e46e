"""Predict the species of records identified only to genus, from their location and season.

This is a back-off model. For each genus it learns the most likely species in a series of
*contexts*, from country and season down to a global fallback. Each record gets the prediction of
the most specific context with enough training rows. Every species in the genus is a candidate,
but scoring a record takes a fixed number of lookups regardless of genus size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, quarter, when

from kinrank.functions.geo import has_valid_coordinates
from kinrank.models.split import HOLD_OUT_YEAR, published_before
from kinrank.operators.joins import LookupTable, lookup
from kinrank.operators.sightings import drop_incomplete
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import RANKS

AREA_DEGREES = 15
CONTEXTS = [
    ["country_code", "season"],
    ["country_code"],
    ["area", "season"],
    ["area"],
    ["season"],
    [],
]
GLOBAL_CONTEXT_LEVEL = len(CONTEXTS) - 1

# Contexts with fewer training rows than this back off to a broader context.
MIN_CONTEXT_ROWS = 2

# Pseudo-count of the genus-wide prior added to every context, to smooth small-sample estimates.
PRIOR_ROWS = 2


def predict_missing_species(
    occurrences: DataFrame, hold_out_year: int = HOLD_OUT_YEAR
) -> DataFrame:
    """Train on labelled records published before ``hold_out_year`` and predict all others.

    Returns:
        One row per non-training record whose genus was seen in training: ``record_id``,
        ``held_out`` (the species is known, so the record can be used for evaluation),
        ``predicted_species`` and ``confidence``.
    """
    area = expr(
        f"concat_ws('/', floor(latitude / {AREA_DEGREES}), floor(longitude / {AREA_DEGREES}))"
    )
    records = drop_incomplete(occurrences, RANKS).select(
        "record_id",
        *RANKS,
        "species",
        "published_at",
        "country_code",
        quarter("event_time").alias("season"),
        when(has_valid_coordinates(), area).alias("area"),
    )
    is_training = col("species").isNotNull() & published_before(hold_out_year)
    training = materialize(
        records.filter(is_training)
        .groupBy(*RANKS, "species", "country_code", "season", "area")
        .agg(expr("count(*) AS sightings"))
    )
    genera = training.select(RANKS).distinct()
    genera = LookupTable.of(
        genera.withColumn("genus_id", monotonically_increasing_id())
    )
    model = _fit(lookup(training, genera, RANKS).drop(*RANKS))
    targets = lookup(records.filter(~is_training), genera, RANKS, "inner").selectExpr(
        "record_id",
        "species IS NOT NULL AS held_out",
        "genus_id",
        "country_code",
        "season",
        "area",
    )
    return (
        lookup(
            _explode_contexts(targets),
            model,
            ["genus_id", "level", "context"],
            "inner",
            costly=True,
        )
        .groupBy("record_id", "held_out")
        .agg(expr("min(struct(level, predicted_species, confidence)) AS answer"))
        .select(
            "record_id", "held_out", "answer.predicted_species", "answer.confidence"
        )
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per context ``level`` whose features are all non-null."""
    key_exprs = (
        "concat('', {})".format(", '|', ".join(features or ["''"]))
        for features in CONTEXTS
    )
    explode_expr = f"posexplode(array({', '.join(key_exprs)})) AS (level, context)"
    return df.selectExpr("*", explode_expr).filter("context IS NOT NULL")


def _fit(training: DataFrame) -> DataFrame:
    """Return the top species per context, with its smoothed probability as ``confidence``."""
    context_cols = ["genus_id", "level", "context"]
    counts = materialize(
        _explode_contexts(training)
        .groupBy(*context_cols, "species")
        .agg(expr("sum(sightings) AS seen"))
    )
    global_counts = counts.filter(f"level = {GLOBAL_CONTEXT_LEVEL}")
    genus_totals = global_counts.groupBy("genus_id").agg(expr("sum(seen) AS total"))
    priors = lookup(global_counts, genus_totals, ["genus_id"]).selectExpr(
        "genus_id", "species", f"{PRIOR_ROWS} * seen / total AS prior"
    )
    return (
        lookup(counts, priors, ["genus_id", "species"])
        .groupBy(context_cols)
        .agg(
            expr("sum(seen) AS total"),
            expr("min(struct(-(seen + prior) AS minus_weight, species)) AS best"),
        )
        .filter(f"total >= {MIN_CONTEXT_ROWS} OR level = {GLOBAL_CONTEXT_LEVEL}")
        .selectExpr(
            *context_cols,
            "best.species AS predicted_species",
            f"-best.minus_weight / (total + {PRIOR_ROWS}) AS confidence",
        )
    )
