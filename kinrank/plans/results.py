"""File-to-file jobs and queries over the archived results of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinrank.functions import lines
from kinrank.jobs import end_to_end
from kinrank.jobs.export import export_relatives, export_unmatched
from kinrank.jobs.report import report_runs
from kinrank.jobs.search import search_files
from kinrank.operators import results
from kinrank.operators.relatives import MATCH_COLUMNS
from kinrank.plans import sql
from kinrank.plans.relatives import closest_relative
from kinrank.plans.sql import PATH_COLUMNS
from kinrank.sources import textfiles
from kinrank.sources.scratch import scratch_path
from kinrank.sources.tables import load_table, table_path
from kinrank.taxonomy import NO_RANK, PATH

_WRITABLE_ANSWERS = f"""{sql.COUNTS}, {sql.search("found")},
answers AS (
    SELECT * FROM found
    WHERE NOT regexp_matches(concat(species, relative_species, shared_taxon), '[\\t\\r\\n]'))"""
_RANK_COUNT_LINES = """
    SELECT format('({},{})', coalesce(shared_rank, 'None'), count(*)) AS line_text
    FROM answers GROUP BY shared_rank"""
_UNMATCHED_LINES = """
    SELECT 'List(' || species || ', , , 0)' AS line_text
    FROM answers WHERE relative_species IS NULL"""


def closest_relative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search job on the delivered sighting files and return the output lines."""
    scratch_dir = scratch_path(spark, "search")
    textfiles.restore_files(
        load_table(spark, data_dir, "sighting_lines"), f"{scratch_dir}/sightings"
    )
    search_files(spark, f"{scratch_dir}/sightings", f"{scratch_dir}/relatives")
    return _read_line_text(spark, f"{scratch_dir}/relatives")


CLOSEST_RELATIVE_JOB_SQL = f"""
WITH {sql.DELIVERED_COUNTS}, {sql.search(counts="delivered")}
SELECT {sql.RESULT_LINE} AS line_text FROM answers"""


def relatives_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rank-count and unmatched reports for each archived run and return their lines."""
    scratch_dir = scratch_path(spark, "report")
    archive_df = load_table(spark, data_dir, "archive_lines")
    textfiles.restore_files(archive_df, f"{scratch_dir}/runs", "run_no")
    return report_runs(spark, f"{scratch_dir}/runs", f"{scratch_dir}/reports")


RELATIVES_REPORT_JOB_SQL = f"""
WITH {sql.SAVED_RESULTS}
SELECT run_no, 'rank_counts' AS report, '(' || shared_rank || ',' || count(*) || ')' AS line_text
FROM (SELECT run_no, coalesce(shared_rank, 'None') AS shared_rank FROM saved)
GROUP BY run_no, shared_rank
UNION ALL
SELECT run_no, 'unmatched', 'List(' || species || ', ' || relative || ', , ' || count_text || ')'
FROM saved WHERE label = ''"""


def snapshot_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (ingest, search, report) and return the lines of both reports."""
    source_path = table_path(data_dir, "occurrences")
    outputs = end_to_end.run_pipeline(spark, source_path, scratch_path(spark, "run"))
    report_dirs = {"rank_counts": outputs.rank_counts, "unmatched": outputs.unmatched}
    rank_counts_df, unmatched_df = (
        _read_line_text(spark, report_dir).select(
            lit(report_name).alias("report"), "line_text"
        )
        for report_name, report_dir in report_dirs.items()
    )
    return rank_counts_df.unionByName(unmatched_df)


SNAPSHOT_TO_REPORTS_SQL = f"""
WITH {sql.SIGHTINGS},
carried AS (SELECT {sql.format_per_column(sql.QUOTED + " AS {column}")} FROM sighted WHERE {sql.IS_ONE_LINE}),
counts AS (SELECT *, count(*) AS sightings FROM carried GROUP BY ALL),
{sql.search()}
SELECT 'rank_counts' AS report, line_text FROM ({_RANK_COUNT_LINES})
UNION ALL SELECT 'unmatched', line_text FROM ({_UNMATCHED_LINES})"""


def format_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species with its match label, such as ``genus - Larus``."""
    return closest_relative(spark, data_dir).select(
        *PATH, lines.format_level().alias("level")
    )


FORMAT_LEVEL_SQL = f"""
WITH {sql.ANSWERS}
SELECT {PATH_COLUMNS}, coalesce(shared_rank || ' - ' || shared_taxon, '') AS level FROM answers"""


def write_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot's closest relatives, quarantining rows that break the line format."""
    output_dir = f"{scratch_path(spark, 'export')}/relatives"
    export_relatives(closest_relative(spark, data_dir), output_dir)
    return _read_line_text(spark, output_dir)


WRITE_RELATIVES_SQL = (
    f"WITH {_WRITABLE_ANSWERS} SELECT {sql.RESULT_LINE} AS line_text FROM answers"
)


def write_rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rank-count report directly from the snapshot and return its lines."""
    output_dir = scratch_path(spark, "rank_counts")
    textfiles.write_rank_counts(
        results.format_result_fields(closest_relative(spark, data_dir)), output_dir
    )
    return _read_line_text(spark, output_dir)


WRITE_RANK_COUNTS_SQL = f"WITH {sql.ANSWERS} {_RANK_COUNT_LINES}"


def write_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot's unmatched species, quarantining rows that break the line format."""
    output_dir = f"{scratch_path(spark, 'export')}/unmatched"
    export_unmatched(closest_relative(spark, data_dir), output_dir)
    return _read_line_text(spark, output_dir)


WRITE_UNMATCHED_SQL = f"WITH {_WRITABLE_ANSWERS} {_UNMATCHED_LINES}"


def read_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived result lines into typed columns, flagging invalid lines."""
    parsed_df = results.parse_results(load_table(spark, data_dir, "archive_lines"))
    return results.cast_result_fields(parsed_df).select(
        "line_id", "run_no", "is_valid", "species", *MATCH_COLUMNS
    )


READ_RELATIVES_SQL = f"""
WITH {sql.SAVED_RESULTS}
SELECT line_id, run_no, is_valid, species, nullif(relative, '') AS relative_species,
       shared_rank, shared_taxon,
       CASE WHEN regexp_full_match(count_text, '-?[0-9]{{1,18}}')
            THEN try_cast(count_text AS BIGINT) END AS relative_sightings
FROM saved_lines LEFT JOIN saved USING (line_id, run_no)"""


def parse_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid archived line's label into rank and taxon, using ``"None"`` if empty."""
    labels_df = _load_archived_results(spark, data_dir).select("line_id", "label")
    return labels_df.withColumns(lines.parse_level(missing=NO_RANK))


PARSE_LEVEL_SQL = f"""
WITH {sql.SAVED_RESULTS}
SELECT line_id, label, coalesce(shared_rank, 'None') AS shared_rank,
       coalesce(shared_taxon, 'None') AS shared_taxon
FROM saved"""


def matches_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and the most frequent relative per archived run and shared taxon."""
    return results.matches_by_taxon(_load_archived_results(spark, data_dir))


MATCHES_BY_TAXON_SQL = f"""
WITH {sql.SAVED_RESULTS},
named AS (
    SELECT * REPLACE (coalesce(shared_rank, 'None') AS shared_rank,
                      coalesce(shared_taxon, 'None') AS shared_taxon)
    FROM saved),
voted AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, shared_rank, shared_taxon, relative) AS votes
    FROM named)
SELECT run_no, shared_rank, shared_taxon, count(*) AS line_count,
       count(DISTINCT species) AS species_names,
       first(relative ORDER BY votes DESC, relative) FILTER (relative <> '') AS top_relative
FROM voted GROUP BY ALL"""


def run_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species added, removed or matched differently between consecutive runs."""
    return results.run_differences(_load_archived_results(spark, data_dir))


RUN_DIFFERENCES_SQL = f"""
WITH {sql.SAVED_RESULTS},
runs AS (
    SELECT run_no, lag(run_no) OVER (ORDER BY run_no) AS previous
    FROM (SELECT DISTINCT run_no FROM saved) QUALIFY previous IS NOT NULL),
answered AS (
    SELECT run_no, species, list(DISTINCT relative || {sql.TAB} || label) AS answers
    FROM saved GROUP BY ALL),
later AS (SELECT run_no, species, answers FROM answered JOIN runs USING (run_no)),
earlier AS (
    SELECT runs.run_no, species, answers FROM answered JOIN runs ON answered.run_no = previous),
compared AS (
    SELECT run_no, species, coalesce(later.answers, []) AS now, coalesce(earlier.answers, []) AS was
    FROM later FULL JOIN earlier USING (run_no, species))
SELECT run_no, species,
       CASE WHEN len(was) = 0 THEN 'added' WHEN len(now) = 0 THEN 'removed'
            ELSE 'changed' END AS difference,
       len(now) - len(list_intersect(now, was)) AS answers_gained,
       len(was) - len(list_intersect(now, was)) AS answers_lost
FROM compared WHERE answers_gained + answers_lost > 0"""


def _load_archived_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.parse_results(load_table(spark, data_dir, "archive_lines")).filter(
        "is_valid"
    )


def _read_line_text(spark: SparkSession, folder: str) -> DataFrame:
    return textfiles.read_lines(spark, folder).select("line_text")
