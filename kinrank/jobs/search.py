"""Closest-relative search jobs: sighting files to result files, and records to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators.deliveries import (
    get_valid_counts,
    get_malformed_lines,
    count_lines,
)
from kinrank.operators.matches import with_relative
from kinrank.operators.relatives import Rule, closest_relative
from kinrank.sources.filesystem import require_absent
from kinrank.sources.publishing import publishing
from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.sources.textfiles import read_lines, write_relatives


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a sighting."""


@scratch_scope()
def search_files(
    spark: SparkSession,
    sightings: str,
    output: str,
    rule: Rule = Rule(),
    strict: bool = False,
    malformed_out: str | None = None,
) -> int:
    """Read sighting files once, and write every species' closest relative as part files.

    Args:
        sightings: Input file, directory or glob pattern, or the output of the ingest job.
        output: Output directory, which must not already exist.
        strict: Fail without writing anything if a line is malformed.
        malformed_out: Path where malformed lines are quarantined as Parquet, with their file
            name. Defaults to ``<output>.malformed``. Only created if there are malformed lines.

    Returns:
        The number of malformed lines.
    """
    malformed_out = malformed_out or f"{output.rstrip('/')}.malformed"
    require_absent(spark, output, malformed_out)
    line_counts = materialize(count_lines(read_lines(spark, sightings)))
    malformed_lines = get_malformed_lines(line_counts)
    if malformed_count := malformed_lines.agg(F.sum("copies")).first()[0] or 0:
        if strict:
            example = malformed_lines.first()
            raise MalformedLineError(
                f"{malformed_count} malformed line(s), such as {example.line_text!r} "
                f"in {example.file_name} ({example.problem})"
            )
        malformed_lines.write.parquet(malformed_out)
    valid_counts = get_valid_counts(line_counts)
    write_relatives(closest_relative(valid_counts, rule, seekers=valid_counts), output)
    return malformed_count


@scratch_scope()
def publish_records_with_relative(occurrences: DataFrame, output: str) -> DataFrame:
    """Publish every record with its species' relative, partitioned by ``published_year``.

    A rerun overwrites the table at ``output``. Returns the published table.
    """
    spark = occurrences.sparkSession
    enriched = with_relative(occurrences)
    with publishing(spark, output) as write_dir:
        enriched.write.partitionBy("published_year").parquet(write_dir)
    return spark.read.schema(enriched.schema).parquet(output).select(enriched.columns)
