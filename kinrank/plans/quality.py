"""Data quality queries for ingestion loss and for names and records that distort the counts."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.jobs.ingest import publish_screened_records
from kinrank.operators import consensus, geography, quality
from kinrank.plans import sql
from kinrank.plans.sightings import species_counts
from kinrank.plans.sql import PATH_COLUMNS
from kinrank.sources.scratch import scratch_path
from kinrank.sources.tables import load_occurrences, load_table


def ingest_loss_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records and entire species ingestion drops as incomplete, per dataset."""
    return quality.ingest_loss_by_dataset(
        load_occurrences(spark, data_dir), load_table(spark, data_dir, "datasets")
    )


INGEST_LOSS_BY_DATASET_SQL = f"""
WITH {sql.SIGHTINGS}
SELECT dataset_id, title, publisher, count(*) AS records,
       count(*) FILTER ({sql.IS_COMPLETE}) AS kept, kept / records AS kept_share,
       count(DISTINCT species) FILTER (species NOT IN (SELECT species FROM sighted)) AS lost_species
FROM occurrences LEFT JOIN datasets USING (dataset_id)
GROUP BY dataset_id, title, publisher"""


def missing_rank_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by their pattern of null or empty rank columns."""
    return quality.missing_rank_patterns(load_occurrences(spark, data_dir))


_LETTER = "CASE WHEN {column} IS NULL THEN 'N' WHEN {column} = '' THEN 'E' ELSE 'X' END"

MISSING_RANK_PATTERNS_SQL = f"""
SELECT concat({sql.format_per_column(_LETTER)}) AS rank_pattern, count(*) AS records,
       count(DISTINCT species) AS species_names, count(DISTINCT dataset_id) AS dataset_count,
       bool_and({sql.IS_COMPLETE}) AS is_kept
FROM occurrences GROUP BY ALL"""


def repair_missing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing higher ranks from other records of the same species."""
    return quality.repair_missing_ranks(load_occurrences(spark, data_dir))


REPAIR_MISSING_RANKS_SQL = f"""
WITH {sql.COUNTS}
SELECT record_id,
       {sql.format_per_column("if(count(c.species) = 1, min(c.{column}), min(o.{column})) AS {column}")},
       count(c.species) AS fitting_paths
FROM occurrences o LEFT JOIN counts c
  ON o.species = c.species
 AND {sql.format_per_column("(o.{column} IS NULL OR o.{column} = c.{column})", sql.RANK_COLUMNS, " AND ")}
WHERE o.species IS NOT NULL AND ({sql.format_per_column("o.{column} IS NULL", joined_by=" OR ")})
GROUP BY record_id"""


def homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple classifications, which split counts and repeat in results."""
    return quality.find_homonyms(species_counts(spark, data_dir))


HOMONYMS_SQL = f"""
WITH {sql.COUNTS},
lineages AS (
    SELECT lineage, depth, lineage[depth] AS taxon_name, sum(sightings)::BIGINT AS sightings
    FROM {sql.explode_depths("counts", 2, 7)} GROUP BY lineage, depth)
SELECT {sql.format_per_column("lineage[{depth}] AS {column}")}, depth, taxon_name, sightings,
       count(*) OVER namesakes AS lineage_count,
       row_number() OVER (namesakes ORDER BY sightings DESC, lineage) = 1 AS is_main
FROM lineages WINDOW namesakes AS (PARTITION BY depth, taxon_name) QUALIFY lineage_count > 1"""


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species names that differ only in case, whitespace or Unicode normalization form."""
    return quality.name_variants(load_occurrences(spark, data_dir))


NAME_VARIANTS_SQL = r"""
WITH spelled AS (
    SELECT species, count(*) AS records,
           lower(trim(regexp_replace(nfc_normalize(species), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' '))
               AS normal_form
    FROM occurrences WHERE species IS NOT NULL GROUP BY species)
SELECT species, records, count(*) OVER variants AS spellings,
       first_value(species) OVER (variants ORDER BY records DESC, species) AS preferred
FROM spelled WINDOW variants AS (PARTITION BY normal_form) QUALIFY spellings > 1"""


def likely_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare species names at edit distance 1 from a far more common name in the same genus."""
    return quality.find_likely_misspellings(species_counts(spark, data_dir))


# DuckDB's levenshtein counts bytes, so check each edit explicitly on code points instead.
LIKELY_MISSPELLINGS_SQL = f"""
WITH {sql.COUNTS},
pairs AS (
    SELECT a.*, b.species AS suggested_species, b.sightings AS suggested_sightings,
           unnest(generate_series(1, length(a.species) + 1)) AS spot
    FROM counts a JOIN counts b USING ({sql.RANK_COLUMNS}) WHERE b.sightings >= 10 * a.sightings)
SELECT * EXCLUDE (spot) FROM pairs
WHERE left(species, spot - 1) = left(suggested_species, spot - 1)
  AND (substr(species, spot + 1) IN (substr(suggested_species, spot),
                                     substr(suggested_species, spot + 1))
       OR substr(species, spot) = substr(suggested_species, spot + 1))
QUALIFY row_number() OVER (PARTITION BY {PATH_COLUMNS}
                           ORDER BY suggested_sightings DESC, suggested_species) = 1"""


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sightings first published by another dataset, which inflate the counts."""
    return geography.find_duplicate_records(load_occurrences(spark, data_dir))


DUPLICATE_RECORDS_SQL = f"""
WITH {sql.SIGHTINGS}, located AS (SELECT * FROM sighted WHERE {sql.IS_LOCATED})
SELECT a.record_id, a.dataset_id, min(b.record_id) AS first_record_id,
       arg_min(b.dataset_id, b.record_id) AS first_dataset_id
FROM located a JOIN located b USING ({PATH_COLUMNS}, event_time)
WHERE b.record_id < a.record_id AND a.dataset_id <> b.dataset_id
  AND abs(a.latitude - b.latitude) < 0.001::DOUBLE
  AND abs(a.longitude - b.longitude) < 0.001::DOUBLE
GROUP BY ALL"""


def screen_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair swapped and mirrored coordinates, and quarantine invalid values and outliers."""
    location_columns = ["record_id", "country_code", "latitude", "longitude"]
    records = load_occurrences(spark, data_dir).select(location_columns)
    screened = publish_screened_records(
        records, f"{scratch_path(spark, 'screening')}/records"
    )
    return screened.select("record_id", "verdict", "clean_latitude", "clean_longitude")


_FITS = """abs({0}) <= 90 AND abs({1}) <= 180 AND EXISTS (
    SELECT 1 FROM core WHERE core.country_code = o.country_code
    AND abs(floor({0} / 5) - north) <= 1 AND abs(floor({1} / 5) - east) IN (0, 1, 71, 72))"""

SCREEN_COORDINATES_SQL = f"""
WITH cells AS (
    SELECT country_code, floor(latitude / 5) AS north,
           floor(if(longitude = 180, -180, longitude) / 5) AS east, count(*) AS points
    FROM occurrences WHERE {sql.IS_LOCATED} AND country_code <> 'ZZ' GROUP BY ALL),
core AS (SELECT * FROM cells QUALIFY 100 * points >= sum(points) OVER (PARTITION BY country_code))
SELECT record_id, verdict,
       CASE WHEN verdict IN ('ok', 'unchecked') THEN latitude
            WHEN verdict = 'swapped' THEN longitude
            WHEN verdict = 'mirrored' THEN -latitude END AS clean_latitude,
       CASE WHEN verdict IN ('ok', 'unchecked', 'mirrored') THEN longitude
            WHEN verdict = 'swapped' THEN latitude END AS clean_longitude
FROM (SELECT *, CASE
          WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'missing'
          WHEN latitude = 0 AND longitude = 0 THEN 'zero'
          WHEN {sql.IS_LOCATED} AND coalesce(country_code, 'ZZ') = 'ZZ' THEN 'unchecked'
          WHEN {_FITS.format("latitude", "longitude")} THEN 'ok'
          WHEN {_FITS.format("longitude", "latitude")} THEN 'swapped'
          WHEN {_FITS.format("-latitude", "longitude")} THEN 'mirrored'
          WHEN {sql.IS_LOCATED} THEN 'outlier' ELSE 'out_of_range' END AS verdict
      FROM occurrences o)"""


def consensus_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relatives using one consensus path per species from the snapshot and delivered files."""
    raw_path_counts = consensus.count_raw_paths(
        load_occurrences(spark, data_dir), load_table(spark, data_dir, "sighting_lines")
    )
    return consensus.find_consensus_relatives(
        raw_path_counts, load_table(spark, data_dir, "taxa")
    )
