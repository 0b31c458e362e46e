"""Ingest sightings from a Parquet snapshot into text files, or from text files into a table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinrank.functions.lines import fits_one_line, format_sighting_record
from kinrank.operators.changes import apply_changes
from kinrank.operators.deliveries import parse_sightings
from kinrank.operators.screening import screen_coordinates
from kinrank.operators.sightings import SAMPLE_SIZE, drop_incomplete, head_sample
from kinrank.sources.publishing import publishing
from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.sources.tables import scan_occurrences
from kinrank.sources.textfiles import write_lines, write_sightings
from kinrank.taxonomy import PATH

FILE_ORDER = ["_metadata.file_path", "_metadata.row_index"]


def ingest(
    spark: SparkSession,
    source: str,
    full_out: str,
    sample_out: str,
    sample_size: int = SAMPLE_SIZE,
    set_aside_out: str | None = None,
) -> None:
    """Write the complete records of a snapshot as sighting files, and the first few as a sample.

    A rerun replaces both outputs once both are written (see :mod:`kinrank.sources.publishing`).

    Args:
        source: A Parquet file, directory or glob pattern.
        sample_size: Number of records in the sample. Takes those with the lowest ``record_id``,
            or the first in file order if the snapshot has no such column.
        set_aside_out: Optional quarantine directory. Records that would not round-trip as one
            tab-separated line are written here as Parquet (id and ranks) instead of as text.
    """
    if full_out.rstrip("/") == sample_out.rstrip("/"):
        raise ValueError("The full data and the sample need different output folders")
    sightings = drop_incomplete(scan_occurrences(spark, source))
    if set_aside_out:
        sightings = _set_aside_unwritable(sightings, set_aside_out)
    record = format_sighting_record().alias("record")
    with publishing(spark, full_out) as full_dir, publishing(
        spark, sample_out
    ) as sample_dir:
        write_lines(sightings.select(record), full_dir)
        write_lines(
            _sample_lowest_ids(sightings, sample_size).select(record), sample_dir
        )


@scratch_scope()
def publish_release(
    spark: SparkSession, source: str, output: str, changes: str | None = None
) -> None:
    """Overwrite ``output`` with a snapshot's sightings, one per line.

    Records that cannot be serialized as one line are quarantined as Parquet in
    ``<output>.set_aside``. Both outputs come from a single scan of the snapshot.

    Args:
        changes: Path to a Parquet change feed to apply to the snapshot first.
    """
    records = scan_occurrences(spark, source)
    if changes:
        records = apply_changes(records, spark.read.parquet(changes))
    quarantine_fn = partial(
        _set_aside_unwritable, output=f"{output.rstrip('/')}.set_aside"
    )
    write_sightings(
        _select_id_and_ranks(drop_incomplete(records)), output, sift=quarantine_fn
    )


def _select_id_and_ranks(sightings: DataFrame) -> DataFrame:
    return sightings.select(
        [name for name in ["record_id", *PATH] if name in sightings.columns]
    )


def _set_aside_unwritable(sightings: DataFrame, output: str) -> DataFrame:
    """Quarantine the id and ranks of records that don't fit the line format; return the rest."""
    with publishing(sightings.sparkSession, output) as staging_dir:
        _select_id_and_ranks(sightings.filter(~fits_one_line())).write.parquet(
            staging_dir
        )
    return sightings.filter(fits_one_line())


def _sample_lowest_ids(sightings: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` lowest-id records, avoiding a second full scan where possible.

    The maximum id of any ``size`` sightings is an upper bound on the ids in the sample. When files
    are roughly sorted by id, filtering on it lets Parquet statistics skip nearly all of them.
    Falls back to file order if there is no ``record_id`` column.
    """
    if "record_id" not in sightings.columns:
        return head_sample(sightings, size, FILE_ORDER)
    max_id = max(
        (row.record_id for row in sightings.select("record_id").take(size)), default=0
    )
    return head_sample(sightings.filter(col("record_id") <= max_id), size)


def load_delivery(lines: DataFrame, output: str) -> DataFrame:
    """Parse delivered lines into a Parquet table and return the written table.

    In a single pass, valid lines are written to the ``status=valid`` partition as seven rank
    columns, and malformed lines to ``status=quarantined`` with their raw text and error code.
    """
    parsed_df = parse_sightings(lines).selectExpr(
        "* EXCEPT (line_text)",
        "if(problem IS NULL, NULL, line_text) AS line_text",
        "if(problem IS NULL, 'valid', 'quarantined') AS status",
    )
    parsed_df.write.partitionBy("status").parquet(output)
    return lines.sparkSession.read.schema(parsed_df.schema).parquet(output)


@scratch_scope()
def publish_screened_records(occurrences: DataFrame, output: str) -> DataFrame:
    """Publish the records with their coordinate validation results and return the written table.

    In a single pass, records with clean coordinates are written to the ``status=usable`` partition
    and the rest to ``status=quarantined``. Both keep the original coordinates.
    """
    spark = occurrences.sparkSession
    status = expr("if(clean_latitude IS NULL, 'quarantined', 'usable')")
    screened_df = screen_coordinates(occurrences).withColumn("status", status)
    with publishing(spark, output) as staging_dir:
        screened_df.write.partitionBy("status").parquet(staging_dir)
    return spark.read.schema(screened_df.schema).parquet(output)
