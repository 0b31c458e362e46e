"""Queries that extract and count sightings from the snapshot and delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kinrank.functions.lines import format_sighting_record
from kinrank.jobs.ingest import ingest, load_delivery
from kinrank.operators import sightings
from kinrank.plans import sql
from kinrank.plans.sql import PATH_COLUMNS
from kinrank.sources import textfiles
from kinrank.sources.scratch import scratch_path
from kinrank.sources.tables import load_occurrences, load_table, table_path
from kinrank.taxonomy import PATH


def scan_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshot schema and return each record's ID, dataset and classification."""
    return load_occurrences(spark, data_dir).select("record_id", "dataset_id", *PATH)


SCAN_OCCURRENCES_SQL = f"SELECT record_id, dataset_id, {PATH_COLUMNS} FROM occurrences"


def select_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven rank columns from the snapshot."""
    return sightings.select_taxonomy(load_occurrences(spark, data_dir))


SELECT_TAXONOMY_SQL = f"SELECT {PATH_COLUMNS} FROM occurrences"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven rank columns and drop records with a null in any of them."""
    return sightings.drop_incomplete(select_taxonomy(spark, data_dir))


DROP_INCOMPLETE_SQL = f"{SELECT_TAXONOMY_SQL} WHERE {sql.IS_COMPLETE}"


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 complete records by ``record_id``."""
    complete_df = sightings.drop_incomplete(load_occurrences(spark, data_dir))
    return sightings.head_sample(complete_df).select("record_id", *PATH)


HEAD_SAMPLE_SQL = f"""
WITH {sql.SIGHTINGS} SELECT record_id, {PATH_COLUMNS} FROM sighted ORDER BY record_id LIMIT 1000"""


def write_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sightings as TSV files and read the rank columns back."""
    output_dir = f"{scratch_path(spark, 'export')}/sightings"
    textfiles.write_sightings(drop_incomplete(spark, data_dir), output_dir)
    return textfiles.read_quoted_sightings(spark, output_dir)


WRITE_SIGHTINGS_SQL = DROP_INCOMPLETE_SQL


def ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and count rows per distinct record in the full and sample outputs."""
    output_dir = scratch_path(spark, "ingest")
    ingest(
        spark,
        table_path(data_dir, "occurrences"),
        f"{output_dir}/full",
        f"{output_dir}/sample",
    )
    full_df, sample_df = (
        textfiles.read_quoted_sightings(spark, f"{output_dir}/{name}")
        .groupBy(PATH)
        .agg(expr("count(*) AS copies"))
        .select(
            lit(name).alias("output_name"),
            format_sighting_record().alias("record_text"),
            "copies",
        )
        for name in ("full", "sample")
    )
    return full_df.unionByName(sample_df)


INGEST_SIGHTINGS_SQL = f"""
SELECT output_name, concat_ws({sql.TAB}, {sql.format_per_column(sql.QUOTED)}) AS record_text, count(*) AS copies
FROM (SELECT 'full' AS output_name, * FROM ({DROP_INCOMPLETE_SQL})
      UNION ALL SELECT 'sample', {PATH_COLUMNS} FROM ({HEAD_SAMPLE_SQL}))
GROUP BY ALL"""


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered lines into rank columns, quarantining malformed lines with a reason."""
    lines_df = load_table(spark, data_dir, "sighting_lines")
    delivery_df = load_delivery(lines_df, scratch_path(spark, "delivery"))
    return delivery_df.select("line_id", "file_name", "field_count", "problem", *PATH)


READ_SIGHTINGS_SQL = f"""
WITH {sql.SPLIT_LINES}
SELECT line_id, file_name, len(fields)::INTEGER AS field_count,
       CASE WHEN field_count = 0 THEN 'blank' WHEN field_count < 7 THEN 'too_few'
            WHEN field_count > 7 THEN 'too_many' END AS problem,
       {sql.format_per_column("CASE WHEN field_count = 7 THEN fields[{depth}] END AS {column}")}
FROM split_lines"""


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings per species, grouped by full classification."""
    return sightings.species_counts(load_occurrences(spark, data_dir))


SPECIES_COUNTS_SQL = f"WITH {sql.COUNTS} SELECT * FROM counts"


def ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each species into six ancestor rows, for joining and grouping at any rank."""
    return sightings.explode_ancestors(species_counts(spark, data_dir))


ANCESTORS_SQL = f"""
WITH {sql.COUNTS}
SELECT {PATH_COLUMNS}, sightings, depth, {sql.RANK_NAMES}[depth] AS ancestor_rank,
       lineage[depth] AS ancestor_name, lineage
FROM {sql.explode_depths("counts", 1, 6)}"""


def genus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all species pairs within each genus, with the relative's sighting count."""
    return sightings.build_genus_pairs(species_counts(spark, data_dir))


GENUS_PAIRS_SQL = f"""
WITH {sql.COUNTS}
SELECT {sql.format_per_column("a.{column}")}, b.species AS relative_species, b.sightings AS relative_sightings
FROM counts a JOIN counts b USING ({sql.RANK_COLUMNS})"""
