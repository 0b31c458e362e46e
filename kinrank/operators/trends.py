"""Detect trends in how often a species is sighted over the years.

Recording effort grows at a rate that differs by class and country. A species is therefore
compared with its *stratum*, all sightings of its class in the same country. Under the null
hypothesis of no trend, its sighting years are a random sample of the stratum's.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from kinrank.operators.joins import lookup
from kinrank.operators.sightings import drop_incomplete
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH, RANKS

MIN_SIGHTINGS = 30
SIGNIFICANT_SCORE = 1.96
NEGLIGIBLE_SCORE = 1e-6


def species_trends(occurrences: DataFrame) -> DataFrame:
    """Compute each path's ``sightings``, ``trend_score`` (a z-score) and ``trend`` label.

    Absence records and records dated after their publication are excluded. The score is null when
    the variance is zero, for example when a path is the only one in its strata. Sums of years use
    exact decimal arithmetic, so that this case is detected without rounding error.
    """
    year = "decimal(year(event_time))"
    moments = materialize(
        drop_incomplete(occurrences)
        .filter(
            "event_time <= published_at AND occurrence_status IS DISTINCT FROM 'ABSENT'"
        )
        .groupBy(*PATH, "country_code")
        .agg(
            *map(
                expr,
                ["count(*) n", f"sum({year}) years", f"sum({year} * {year}) squares"],
            )
        )
        .withColumn("stratum", array(*RANKS[:3], "country_code"))
    )
    strata = moments.groupBy("stratum").agg(
        expr("sum(n) AS all_n"),
        expr("sum(years) AS all_years"),
        expr(
            "double(sum(n) * sum(squares) - sum(years) * sum(years)) / pow(sum(n), 2) variance"
        ),
    )
    deviation = "sum(double(years * all_n - n * all_years) / all_n)"
    stddev = "sqrt(sum(n * variance * (all_n - n) / all_n))"
    trend = f"""CASE WHEN trend_score IS NULL OR sightings < {MIN_SIGHTINGS} THEN 'unknown'
                     WHEN trend_score > {SIGNIFICANT_SCORE} THEN 'rising'
                     WHEN trend_score < -{SIGNIFICANT_SCORE} THEN 'falling' ELSE 'unclear' END"""
    return (
        lookup(moments, strata, ["stratum"])
        .groupBy(PATH)
        .agg(
            expr("sum(n) AS sightings"),
            expr(f"try_divide({deviation}, {stddev}) AS score"),
        )
        .withColumn(
            "trend_score", expr(f"if(abs(score) < {NEGLIGIBLE_SCORE}, 0, score)")
        )
        .select(*PATH, "sightings", "trend_score", expr(trend).alias("trend"))
    )
