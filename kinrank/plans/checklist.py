"""Queries on the checklist, a taxonomy tree of arbitrary depth, and the records joined to it."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import checklist
from kinrank.plans import sql
from kinrank.sources.tables import load_occurrences, load_table

# Traverse parent and synonym chains backward from their terminal nodes to avoid entering cycles.
_CHAINS = """
chains AS (
    SELECT taxon_id, if(parent_id IS NULL, 'rooted', 'orphan') AS outcome, [taxon_id] AS ids
    FROM taxa WHERE parent_id IS NULL OR parent_id NOT IN (SELECT taxon_id FROM taxa)
    UNION ALL
    SELECT t.taxon_id, outcome, list_prepend(t.taxon_id, ids)
    FROM chains c JOIN taxa t ON t.parent_id = c.taxon_id),
above AS (
    SELECT c.taxon_id, step, ancestor_id, taxon_rank, taxon_name
    FROM (SELECT taxon_id, unnest(ids) AS ancestor_id, unnest(range(len(ids))) AS step
          FROM chains WHERE outcome = 'rooted') c
    JOIN taxa t ON t.taxon_id = ancestor_id)"""

_ACCEPTED = """
accepted AS (
    SELECT taxon_id, if(accepted_id IS NULL, taxon_id, NULL) AS final_id,
           if(accepted_id IS NULL, taxon_name, NULL) AS final_name,
           if(accepted_id IS NULL, 0, NULL) AS hops
    FROM taxa WHERE accepted_id IS NULL OR accepted_id NOT IN (SELECT taxon_id FROM taxa)
    UNION ALL
    SELECT t.taxon_id, final_id, final_name, hops + 1
    FROM accepted a JOIN taxa t ON t.accepted_id = a.taxon_id)"""

_NEAREST_NAMES = sql.format_per_column(
    f"arg_min(taxon_name, step) FILTER (taxon_rank = {sql.RANK_NAMES}[{{depth}}]) AS {{column}}"
)


def checklist_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the checklist into the seven rank columns required by the search."""
    return checklist.flatten_lineages(load_table(spark, data_dir, "taxa"))


CHECKLIST_LINEAGES_SQL = f"""
WITH RECURSIVE {_CHAINS}
SELECT taxon_id, coalesce(outcome, 'loop') AS outcome, depth, {sql.PATH_COLUMNS}
FROM taxa LEFT JOIN chains USING (taxon_id) LEFT JOIN (
    SELECT taxon_id, count(*)::INTEGER AS depth, {_NEAREST_NAMES} FROM above GROUP BY ALL
) USING (taxon_id)"""


def resolve_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each synonym to its accepted name and count the records still using the synonym."""
    return checklist.resolve_synonyms(*_load_checklist_and_snapshot(spark, data_dir))


RESOLVE_SYNONYMS_SQL = f"""
WITH RECURSIVE {_ACCEPTED}
SELECT t.taxon_id,
       CASE WHEN a.taxon_id IS NULL THEN 'loop' WHEN final_id IS NULL THEN 'dangling'
            ELSE 'resolved' END AS outcome,
       final_id, final_name, hops,
       (SELECT count(*) FROM occurrences o WHERE o.taxon_id = t.taxon_id) AS records
FROM taxa t LEFT JOIN accepted a ON a.taxon_id = t.taxon_id WHERE accepted_id IS NOT NULL"""


def checklist_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record counts over the full tree, including synonyms and intermediate ranks."""
    return checklist.roll_up_record_counts(
        *_load_checklist_and_snapshot(spark, data_dir)
    )


CHECKLIST_RECORD_TOTALS_SQL = f"""
WITH RECURSIVE {_CHAINS}, {_ACCEPTED}
SELECT ancestor_id AS taxon_id, above.taxon_rank, taxon_name,
       count(*) FILTER (step = 0) AS own_records, count(*) AS total_records,
       count(DISTINCT final_id) AS recorded_taxa
FROM occurrences JOIN accepted USING (taxon_id) JOIN above ON above.taxon_id = final_id
GROUP BY ALL"""


def closest_relative_in_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closest relatives using the full tree, including subgenera, tribes and clades."""
    return checklist.closest_relative_in_checklist(
        *_load_checklist_and_snapshot(spark, data_dir)
    )


CLOSEST_RELATIVE_IN_CHECKLIST_SQL = f"""
WITH RECURSIVE {_CHAINS}, {_ACCEPTED},
species_of AS (
    SELECT * FROM above WHERE taxon_rank = 'species'
    QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY step) = 1),
sighted AS (
    SELECT ancestor_id AS taxon_id, taxon_name, count(*) AS sightings
    FROM occurrences JOIN accepted USING (taxon_id) JOIN species_of s ON s.taxon_id = final_id
    GROUP BY ALL),
below AS (
    SELECT sighted.*, ancestor_id, taxon_rank, step
    FROM sighted JOIN above USING (taxon_id) WHERE step > 0),
best AS (
    SELECT a.taxon_id, ancestor_id AS shared_id, a.taxon_rank AS shared_rank,
           b.taxon_id AS relative_id, b.sightings AS seen
    FROM below a JOIN below b USING (ancestor_id) WHERE a.taxon_id <> b.taxon_id
    QUALIFY row_number() OVER (PARTITION BY a.taxon_id
                               ORDER BY a.step, b.sightings DESC, b.taxon_name, b.taxon_id) = 1)
SELECT * EXCLUDE (seen), coalesce(seen, 0) AS relative_sightings
FROM sighted LEFT JOIN best USING (taxon_id)"""


def checklist_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that conflict with the checklist, with the first mismatched rank."""
    return checklist.find_checklist_conflicts(
        *_load_checklist_and_snapshot(spark, data_dir)
    )


CHECKLIST_DISAGREEMENTS_SQL = f"""
WITH RECURSIVE {_CHAINS}, {_ACCEPTED},
listed AS (
    SELECT taxon_id AS final_id, taxon_rank AS differing_rank, taxon_name AS checklist_name,
           list_position({sql.RANK_NAMES}, taxon_rank) AS depth
    FROM above QUALIFY row_number() OVER (PARTITION BY taxon_id, taxon_rank ORDER BY step) = 1)
SELECT record_id, final_id AS accepted_taxon_id, differing_rank,
       [{sql.PATH_COLUMNS}][depth] AS recorded_name, checklist_name
FROM occurrences JOIN accepted USING (taxon_id) JOIN listed USING (final_id)
WHERE recorded_name <> checklist_name
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY depth) = 1"""


def _load_checklist_and_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "taxa"), load_occurrences(spark, data_dir)
