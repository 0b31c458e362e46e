"""Backfills that replay a full stored table through a streaming job and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinrank.plans import sql
from kinrank.plans.relatives import CLOSEST_RELATIVE_SQL
from kinrank.plans.sql import PATH_COLUMNS, RANK_COLUMNS
from kinrank.sources.scratch import scratch_path
from kinrank.sources.tables import OCCURRENCE_SCHEMA, load_occurrences, load_table
from kinrank.streaming.feed import Feed, backfill_lines, backfill_records
from kinrank.streaming.monitors import (
    FirstRecordStream,
    TopSpeciesPerGenusStream,
    ReidentificationStream,
)
from kinrank.streaming.sightings import (
    ClosestRelativeStream,
    IngestStream,
    SpeciesCountStream,
)

BATCHES = 3


def stream_ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete records from incoming files to a table with exactly-once semantics."""
    stream = IngestStream(spark, scratch_path(spark, "sightings"))
    return stream.run(_create_occurrence_feed(spark, data_dir))


STREAM_INGEST_SIGHTINGS_SQL = f"""
WITH {sql.SIGHTINGS}
SELECT record_id, {PATH_COLUMNS}, published_at::DATE AS published_date FROM sighted"""


def stream_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts per species as sighting files arrive."""
    lines_df = load_table(spark, data_dir, "sighting_lines")
    feed = backfill_lines(lines_df, scratch_path(spark, "landing"), BATCHES)
    return SpeciesCountStream(spark, scratch_path(spark, "counts")).run(feed)


STREAM_SPECIES_COUNTS_SQL = f"WITH {sql.DELIVERED_COUNTS} SELECT * FROM delivered"


def stream_closest_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the closest relative of each species as records arrive."""
    stream = ClosestRelativeStream(spark, scratch_path(spark, "relatives"))
    return stream.run(_create_occurrence_feed(spark, data_dir))


STREAM_CLOSEST_RELATIVE_SQL = CLOSEST_RELATIVE_SQL


def stream_monthly_genus_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most sighted species per genus and month, including all late-arriving records."""
    stream = TopSpeciesPerGenusStream(spark, scratch_path(spark, "leaders"))
    return stream.run(_create_occurrence_feed(spark, data_dir))


STREAM_MONTHLY_GENUS_LEADERS_SQL = f"""
WITH {sql.SIGHTINGS},
monthly AS (
    SELECT {PATH_COLUMNS}, date_trunc('month', event_time)::DATE AS event_month, count(*) AS seen,
           count(*) FILTER (published_at > event_time + INTERVAL 720 HOUR) AS late
    FROM sighted WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT {RANK_COLUMNS}, event_month, sum(seen)::BIGINT AS sightings,
       first(species ORDER BY seen DESC, species) AS top_species, max(seen) AS top_sightings,
       sum(late)::BIGINT AS late_sightings
FROM monthly GROUP BY ALL"""


def stream_first_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the first record per species and country, with the highest rank new to that country."""
    stream = FirstRecordStream(spark, scratch_path(spark, "first_records"))
    return stream.run(_create_occurrence_feed(spark, data_dir))


STREAM_FIRST_COUNTRY_RECORDS_SQL = f"""
WITH {sql.SIGHTINGS},
firsts AS (
    SELECT country_code, {PATH_COLUMNS}, record_id, published_at, depth
    FROM {sql.explode_depths("sighted", 1, 7)} WHERE country_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_code, lineage
                               ORDER BY published_at, record_id) = 1)
SELECT * EXCLUDE (depth), {sql.RANK_NAMES}[min(depth)] AS new_rank FROM firsts GROUP BY ALL"""


def stream_reidentifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classification changes against the snapshot, by day and highest changed rank."""
    changes_df = load_table(spark, data_dir, "occurrence_changes")
    feed = backfill_records(changes_df, scratch_path(spark, "landing"), BATCHES)
    snapshot_df = load_occurrences(spark, data_dir)
    return ReidentificationStream(
        spark, scratch_path(spark, "effects"), snapshot_df
    ).run(feed)


_RANK_IF_DIFFERENT = (
    "WHEN c.{column} IS DISTINCT FROM o.{column} THEN " + sql.RANK_NAMES + "[{depth}]"
)

STREAM_REIDENTIFICATIONS_SQL = f"""
SELECT changed_at::DATE AS change_date,
       CASE WHEN change_type = 'delete' THEN 'deleted' WHEN o.record_id IS NULL THEN 'new_record'
            {sql.format_per_column(_RANK_IF_DIFFERENT, joined_by=" ")} ELSE 'unchanged' END AS effect,
       count(DISTINCT change_id) AS change_count, count(DISTINCT c.record_id) AS record_count
FROM occurrence_changes c LEFT JOIN occurrences o ON c.record_id = o.record_id
GROUP BY ALL"""


def _create_occurrence_feed(spark: SparkSession, data_dir: str) -> Feed:
    columns = StructType.fromDDL(OCCURRENCE_SCHEMA).fieldNames()
    occurrences_df = load_occurrences(spark, data_dir).select(columns)
    return backfill_records(occurrences_df, scratch_path(spark, "landing"), BATCHES)
