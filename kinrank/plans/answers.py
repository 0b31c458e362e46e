"""Queries that analyze closest-relative results and join them back to occurrence records."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.jobs.search import publish_records_with_relative
from kinrank.operators import contests, geography, matches, results
from kinrank.plans import sql
from kinrank.plans.relatives import closest_relative
from kinrank.plans.sightings import species_counts
from kinrank.plans.sql import PATH_COLUMNS
from kinrank.sources.scratch import scratch_path
from kinrank.sources.tables import load_occurrences


def rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species by the rank they share with their closest relative."""
    return results.rank_counts(closest_relative(spark, data_dir))


RANK_COUNTS_SQL = f"""
WITH {sql.ANSWERS}
SELECT coalesce(shared_rank, 'None') AS shared_rank, count(*) AS species_count
FROM answers GROUP BY ALL"""


def rank_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species by class and shared rank to show which groups have only distant relatives."""
    return matches.rank_counts_by_class(closest_relative(spark, data_dir))


RANK_COUNTS_BY_CLASS_SQL = f"""
WITH {sql.ANSWERS}
SELECT kingdom, phylum, tax_class, coalesce(shared_rank, 'None') AS shared_rank,
       count(*) AS species_count, sum(sightings)::BIGINT AS sightings,
       count(*) / sum(count(*)) OVER (PARTITION BY kingdom, phylum, tax_class) AS species_share
FROM answers GROUP BY kingdom, phylum, tax_class, answers.shared_rank"""


def unmatched_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species with no relative, with their classification and the reason."""
    return matches.unmatched_species(species_counts(spark, data_dir))


UNMATCHED_SPECIES_SQL = f"""
WITH {sql.ANSWERS},
unmatched AS (
    SELECT {PATH_COLUMNS}, sightings,
           (SELECT count(DISTINCT c.species) FROM counts c
            WHERE c.kingdom = a.kingdom AND c.species <> a.species) AS other_names
    FROM answers a WHERE relative_species IS NULL)
SELECT *, if(other_names = 0, 'alone_in_kingdom', 'only_single_species_genera') AS reason
FROM unmatched"""


def tied_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species whose relative is chosen by the name tiebreaker, and count the tied names."""
    return contests.tied_relatives(species_counts(spark, data_dir))


TIED_RELATIVES_SQL = f"""
WITH {sql.ANSWERS}
SELECT {PATH_COLUMNS}, shared_rank, relative_sightings,
       count(DISTINCT relative_species) AS tied_names,
       min(relative_species) AS first_name, max(relative_species) AS last_name
FROM answers_pairs SEMI JOIN answers USING ({PATH_COLUMNS}, shared_rank, relative_sightings)
GROUP BY ALL HAVING tied_names > 1"""


def relative_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species whose relative changes when candidates include single-species genera."""
    return matches.compare_candidate_rules(species_counts(spark, data_dir))


RELATIVE_RULE_DIFFERENCES_SQL = f"""
WITH {sql.ANSWERS}, {sql.search("unrestricted", allowed="true")}
SELECT {PATH_COLUMNS},
       a.relative_species AS siblings_species, a.shared_rank AS siblings_rank,
       a.relative_sightings AS siblings_sightings,
       u.relative_species AS all_species, u.shared_rank AS all_rank,
       u.relative_sightings AS all_sightings
FROM answers a JOIN unrestricted u USING ({PATH_COLUMNS})
WHERE siblings_species IS DISTINCT FROM all_species OR siblings_rank IS DISTINCT FROM all_rank
   OR siblings_sightings <> all_sightings"""


def most_chosen_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species selected as a closest relative, with its selection count."""
    return matches.count_relative_selections(species_counts(spark, data_dir))


MOST_CHOSEN_RELATIVES_SQL = f"""
WITH {sql.ANSWERS}, choices AS (SELECT *, [{PATH_COLUMNS}] AS path FROM answers)
SELECT {sql.format_per_column("chosen.{column}")}, chosen.sightings, count(*) AS chosen_by,
       count(*) FILTER (chooser.path[:6] <> chosen.path[:6]) AS chosen_outside_genus,
       bool_or(chooser.path = chosen.relative_path) AS is_mutual
FROM choices chosen JOIN choices chooser ON chooser.relative_path = chosen.path
GROUP BY ALL"""


def sightings_with_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record with its species' relative, as a table partitioned by year."""
    occurrences = load_occurrences(spark, data_dir)
    return publish_records_with_relative(
        occurrences, f"{scratch_path(spark, 'export')}/records"
    )


SIGHTINGS_WITH_RELATIVE_SQL = f"""
WITH {sql.ANSWERS}
SELECT record_id, species, year(published_at)::INTEGER AS published_year,
       CASE WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete'
            WHEN relative_species IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome,
       relative_species, shared_rank, shared_taxon,
       coalesce(relative_sightings, 0) AS relative_sightings
FROM occurrences LEFT JOIN answers USING ({PATH_COLUMNS})"""


def relative_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard range overlap of each species and its relative on a one-degree grid."""
    return geography.relative_range_overlap(load_occurrences(spark, data_dir))


RELATIVE_RANGE_OVERLAP_SQL = f"""
WITH {sql.ANSWERS},
ranges AS (
    SELECT [{PATH_COLUMNS}] AS path,
           list(DISTINCT floor(latitude)::INTEGER * 1000 + floor(longitude)::INTEGER) AS cells
    FROM sighted WHERE {sql.IS_LOCATED} GROUP BY ALL)
SELECT {PATH_COLUMNS}, relative_species,
       coalesce(len(own.cells), 0) AS own_cells, coalesce(len(other.cells), 0) AS relative_cells,
       coalesce(len(list_intersect(own.cells, other.cells)), 0) AS shared_cells,
       shared_cells / nullif(own_cells + relative_cells - shared_cells, 0) AS overlap
FROM answers
LEFT JOIN ranges own ON own.path = [{PATH_COLUMNS}]
LEFT JOIN ranges other ON other.path = relative_path
WHERE relative_species IS NOT NULL"""


def nearest_relative_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geolocated sighting's distance to its relative's nearest sighting within 25 km."""
    return geography.find_nearest_relative_sighting(load_occurrences(spark, data_dir))


NEAREST_RELATIVE_SIGHTING_SQL = f"""
WITH {sql.ANSWERS},
located AS (
    SELECT record_id, [{PATH_COLUMNS}] AS path, relative_path, relative_species,
           radians(latitude) AS phi, radians(longitude) AS theta
    FROM sighted JOIN answers USING ({PATH_COLUMNS}) WHERE {sql.IS_LOCATED}),
nearest AS (
    SELECT a.record_id, a.relative_species,
           min(pow(sin((a.phi - b.phi) / 2), 2)
               + cos(a.phi) * cos(b.phi) * pow(sin((a.theta - b.theta) / 2), 2)) AS haversine
    FROM located a LEFT JOIN located b ON b.path = a.relative_path
    WHERE a.relative_species IS NOT NULL GROUP BY ALL)
SELECT record_id, relative_species,
       CASE WHEN haversine <= pow(sin(25 / 6371 / 2), 2)
            THEN 2 * 6371 * asin(sqrt(haversine)) END AS distance_km
FROM nearest"""
