"""Queries that incrementally update tables from the change feed and analyze its changes."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.jobs.incremental import (
    CountStore,
    RecordStore,
    RelativeStore,
    publish_history,
)
from kinrank.jobs.ingest import publish_release
from kinrank.operators import changes
from kinrank.operators.deliveries import count_delivered_sightings
from kinrank.plans import sql
from kinrank.plans.sql import PATH_COLUMNS
from kinrank.sources.scratch import materialize, scratch_path
from kinrank.sources.tables import load_occurrences, load_table, table_path
from kinrank.sources.textfiles import read_lines

BATCHES = 3


def merge_occurrence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot, merge the changes into it batch by batch, and return the final table."""
    store = RecordStore(spark, scratch_path(spark, "records"))
    store.catch_up(*_load_snapshot_and_changes(spark, data_dir), batches=BATCHES)
    return store.records()


MERGE_OCCURRENCE_CHANGES_SQL = f"""
WITH winners AS (
    SELECT * FROM occurrence_changes
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT record_id, {PATH_COLUMNS}, change_id AS last_change_id
FROM winners WHERE change_type <> 'delete'
UNION ALL
SELECT record_id, {PATH_COLUMNS}, NULL FROM occurrences ANTI JOIN winners USING (record_id)"""


def publish_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot, then its update, to one path and count the sightings after each."""
    output_path = f"{scratch_path(spark, 'releases')}/sightings"
    release_counts = []
    for release_no, changes_path in enumerate(
        [None, table_path(data_dir, "occurrence_changes")], start=1
    ):
        publish_release(
            spark, table_path(data_dir, "occurrences"), output_path, changes_path
        )
        counts = count_delivered_sightings(read_lines(spark, output_path))
        release_counts.append(
            materialize(counts.selectExpr(f"{release_no} AS release_no", "*"))
        )
    return release_counts[0].union(release_counts[1])


PUBLISH_RELEASES_SQL = f"""
SELECT release_no, {sql.format_per_column(sql.QUOTED + " AS {column}")}, sightings
FROM (SELECT *, count(*) AS sightings
      FROM (SELECT 1 AS release_no, {PATH_COLUMNS} FROM occurrences
            UNION ALL SELECT 2, {PATH_COLUMNS} FROM ({MERGE_OCCURRENCE_CHANGES_SQL}))
      WHERE {sql.IS_COMPLETE} AND {sql.IS_ONE_LINE} GROUP BY ALL)"""


def update_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each day's changes to the stored species counts and return the count change log."""
    store = CountStore(spark, scratch_path(spark, "counts"))
    store.catch_up(*_load_snapshot_and_changes(spark, data_dir), batches=BATCHES)
    return store.moved_counts()


UPDATE_SPECIES_COUNTS_SQL = f"""
WITH moments AS (
    SELECT DISTINCT received_at::DATE AS received_date, unnest([0, 1]) AS days_back
    FROM occurrence_changes),
events AS (
    SELECT record_id, {PATH_COLUMNS}, change_type, changed_at, change_id,
           received_at::DATE AS known_from
    FROM occurrence_changes
    UNION ALL
    SELECT record_id, {PATH_COLUMNS}, 'snapshot', NULL, NULL, DATE '-infinity' FROM occurrences),
states AS (
    SELECT * FROM moments JOIN events ON known_from <= received_date - days_back
    QUALIFY row_number() OVER (PARTITION BY received_date, days_back, record_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
SELECT received_date, {PATH_COLUMNS}, count(*) FILTER (days_back = 1) AS sightings_before,
       count(*) FILTER (days_back = 0) AS sightings_after
FROM states WHERE change_type <> 'delete' AND {sql.IS_COMPLETE}
GROUP BY ALL HAVING sightings_before <> sightings_after"""


def refresh_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored relatives from the change feed and return the matches that changed."""
    store = RelativeStore(spark, scratch_path(spark, "relatives"))
    snapshot, change_feed = _load_snapshot_and_changes(spark, data_dir)
    store.load(snapshot)
    store.merge(change_feed)
    return store.revisions().drop("version")


REFRESH_RELATIVES_SQL = f"""
WITH {sql.ANSWERS},
new_counts AS (
    SELECT {PATH_COLUMNS}, count(*) AS sightings FROM ({MERGE_OCCURRENCE_CHANGES_SQL})
    WHERE {sql.IS_COMPLETE} GROUP BY ALL),
{sql.search("refreshed", counts="new_counts")}
SELECT {PATH_COLUMNS},
       CASE WHEN a.sightings IS NULL THEN 'added' WHEN r.sightings IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       a.relative_species AS old_relative, a.shared_rank AS old_rank,
       a.relative_sightings AS old_relative_sightings,
       r.relative_species AS new_relative, r.shared_rank AS new_rank,
       r.relative_sightings AS new_relative_sightings
FROM answers a FULL JOIN refreshed r USING ({PATH_COLUMNS})
WHERE old_relative IS DISTINCT FROM new_relative OR old_rank IS DISTINCT FROM new_rank
   OR old_relative_sightings IS DISTINCT FROM new_relative_sightings"""


def identification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record's classification history as an SCD Type 2 table and return it."""
    return publish_history(
        *_load_snapshot_and_changes(spark, data_dir), scratch_path(spark, "history")
    )


IDENTIFICATION_HISTORY_SQL = f"""
WITH events AS (
    SELECT DISTINCT record_id, changed_at, change_id,
           CASE WHEN change_type <> 'delete' THEN [{PATH_COLUMNS}] END AS path
    FROM occurrence_changes
    UNION ALL SELECT record_id, NULL, NULL, [{PATH_COLUMNS}] FROM occurrences),
turns AS (
    SELECT * FROM events
    QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY record_id
                                                  ORDER BY changed_at NULLS FIRST, change_id))
SELECT record_id, (count(path) OVER in_time)::INTEGER AS version_no,
       {sql.format_per_column("path[{depth}] AS {column}")},
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY record_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY path IS NOT NULL"""


def confusion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of species linked by misidentifications."""
    return changes.confusion_groups(*_load_snapshot_and_changes(spark, data_dir))


CONFUSION_GROUPS_SQL = """
WITH RECURSIVE mistakes AS (
    SELECT o.species AS original, c.species AS revised
    FROM occurrence_changes c JOIN occurrences o USING (record_id)
    WHERE change_type <> 'delete' AND o.species <> c.species),
links AS (
    SELECT original AS species, revised AS other FROM mistakes
    UNION SELECT revised, original FROM mistakes),
reach AS (
    SELECT species, species AS origin FROM links GROUP BY species HAVING species < min(other)
    UNION SELECT other, origin FROM reach JOIN links USING (species) WHERE origin < other)
SELECT species, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, linked_names
FROM (SELECT species, min(origin) AS group_name FROM reach GROUP BY ALL)
JOIN (SELECT species, count(*) AS linked_names FROM links GROUP BY ALL) USING (species)"""


def _load_snapshot_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_occurrences(spark, data_dir), load_table(
        spark, data_dir, "occurrence_changes"
    )
