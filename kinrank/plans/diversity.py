"""Queries for taxon rollups, per-country diversity metrics and species isolation."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import diversity, sightings, trends
from kinrank.plans import sql
from kinrank.plans.sightings import species_counts
from kinrank.plans.sql import PATH_COLUMNS, RANK_COLUMNS
from kinrank.sources.tables import load_occurrences

_TAXON_COLUMNS = sql.format_per_column("lineage[{depth}] AS {column}", RANK_COLUMNS)


def taxon_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sighting and species counts for every taxon from genus to kingdom."""
    return diversity.taxon_rollup(species_counts(spark, data_dir))


TAXON_ROLLUP_SQL = f"""
WITH {sql.COUNTS},
totals AS (
    SELECT lineage, depth, sum(sightings)::BIGINT AS sightings, count(*) AS species_count,
           count(DISTINCT [{PATH_COLUMNS}][depth + 1]) AS child_count
    FROM {sql.explode_depths("counts", 1, 6)} GROUP BY lineage, depth)
SELECT {_TAXON_COLUMNS}, depth, sightings, species_count, child_count,
       sightings / sum(sightings) OVER (PARTITION BY lineage[:depth - 1]) AS parent_share
FROM totals"""


def top_species_per_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three species by sighting count for each taxon at every rank."""
    return diversity.top_species_per_taxon(species_counts(spark, data_dir))


TOP_SPECIES_PER_TAXON_SQL = f"""
WITH {sql.COUNTS}
SELECT {_TAXON_COLUMNS}, depth,
       row_number() OVER (PARTITION BY lineage ORDER BY sightings DESC, species)::INTEGER AS place,
       species, sightings, sightings / sum(sightings) OVER (PARTITION BY lineage) AS taxon_share
FROM {sql.explode_depths("counts", 1, 6)} QUALIFY place <= 3"""


def species_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' isolation score and the highest rank where it is the only species."""
    return diversity.species_isolation(species_counts(spark, data_dir))


SPECIES_ISOLATION_SQL = f"""
WITH {sql.COUNTS},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY lineage) AS paths FROM {sql.explode_depths("counts", 1, 6)})
SELECT {PATH_COLUMNS}, sightings, {sql.RANK_NAMES}[min(depth) FILTER (paths = 1)] AS alone_up_to,
       1 + sum(1 / paths) AS isolation
FROM sized GROUP BY ALL"""


def taxonomic_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pairwise taxonomic distance between species in each country."""
    return diversity.taxonomic_distinctness(
        _load_country_counts(spark, data_dir), by="country_code"
    )


TAXONOMIC_DISTINCTNESS_SQL = f"""
WITH {sql.COUNTRY_COUNTS},
pairs AS (
    SELECT country_code, 7 - {sql.shared_depth("a", "b")} AS distance,
           a.sightings * b.sightings AS weight
    FROM counts a JOIN counts b USING (country_code)
    WHERE [{sql.format_per_column("a.{column}")}] < [{sql.format_per_column("b.{column}")}])
SELECT * FROM (
    SELECT country_code, sum(sightings)::BIGINT AS sightings, count(*) AS species_count
    FROM counts GROUP BY ALL
) LEFT JOIN (
    SELECT country_code, avg(distance) AS mean_distance,
           sum(distance * weight) / sum(weight) AS weighted_distance
    FROM pairs GROUP BY ALL
) USING (country_code)"""


def rarefied_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's expected species count for samples of 10 to 10,000 sightings."""
    return diversity.rarefied_richness(
        _load_country_counts(spark, data_dir), by="country_code"
    )


RAREFIED_RICHNESS_SQL = f"""
WITH {sql.COUNTRY_COUNTS},
shares AS (
    SELECT *, sightings / sum(sightings) OVER (PARTITION BY country_code) AS share FROM counts)
SELECT country_code, sample_size, sum(sightings)::BIGINT AS sightings, count(*) AS species_count,
       sum(1 - pow(1 - share, sample_size)) AS expected_species
FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS sample_size FROM shares) GROUP BY ALL"""


def _load_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.species_counts(
        load_occurrences(spark, data_dir), scope=["country_code"]
    )


def species_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' yearly sighting trend against its class, stratified by country."""
    return trends.species_trends(load_occurrences(spark, data_dir))


SPECIES_TRENDS_SQL = f"""
WITH {sql.SIGHTINGS},
compared AS (
    SELECT {PATH_COLUMNS}, year(event_time) - avg(year(event_time)) OVER stratum AS excess,
           var_pop(year(event_time)) OVER stratum AS variance,
           count(*) OVER (PARTITION BY {PATH_COLUMNS}, country_code) / count(*) OVER stratum AS own
    FROM sighted WHERE event_time <= published_at AND occurrence_status IS DISTINCT FROM 'ABSENT'
    WINDOW stratum AS (PARTITION BY kingdom, phylum, tax_class, country_code)),
scored AS (
    SELECT {PATH_COLUMNS}, count(*) AS sightings,
           sum(excess) / nullif(sqrt(sum(variance * (1 - own))), 0) AS score
    FROM compared GROUP BY ALL)
SELECT * EXCLUDE (score), if(abs(score) < 0.000001, 0, score) AS trend_score,
       CASE WHEN score IS NULL OR sightings < 30 THEN 'unknown' WHEN score > 1.96 THEN 'rising'
            WHEN score < -1.96 THEN 'falling' ELSE 'unclear' END AS trend
FROM scored"""
