"""Parse and validate delivered sighting files, given as rows of ``file_name`` and ``line_text``.

Each line is split on tabs and trailing empty fields are dropped; a valid sighting has exactly seven
fields. Fields are not unquoted or trimmed, and header lines get no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, split

from kinrank.functions.lineage import unpack_lineage
from kinrank.functions.lines import FIELD_SEPARATOR, field_count, line_validation_error
from kinrank.taxonomy import PATH

MALFORMED_SCHEMA = "file_name string, line_text string, problem string, copies bigint"


def parse_sightings(lines: DataFrame) -> DataFrame:
    """Add ``field_count``, ``problem`` and the seven ranks, which are null for malformed lines."""
    return (
        lines.withColumn("field_count", field_count("line_text"))
        .withColumn("problem", line_validation_error(col("field_count")))
        .transform(with_ranks, expr("if(problem IS NULL, line_text, NULL)"))
    )


def with_ranks(lines: DataFrame, line: Column) -> DataFrame:
    """Add the first seven fields of a line, exactly as written, as the rank columns."""
    split_lines = lines.withColumn("fields", split(line, FIELD_SEPARATOR))
    return split_lines.select(*lines.columns, *unpack_lineage("fields", PATH))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``problem`` and normalize valid lines so that those with the same path are identical.

    Valid lines have trailing tabs stripped and ``file_name`` set to null; malformed lines keep both.
    """
    return lines.withColumn(
        "problem", line_validation_error(field_count("line_text"))
    ).selectExpr(
        "if(problem IS NULL, NULL, file_name) AS file_name",
        rf"if(problem IS NULL, substring_index(line_text, '\t', {len(PATH)}), line_text) line_text",
        "problem",
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count the ``copies`` of each line in one pass over a batch or a stream.

    Sightings are heavily duplicated, so aggregating whole lines first leaves few to parse.
    """
    validated = validate_lines(lines)
    return validated.groupBy(validated.columns).agg(expr("count(*) AS copies"))


def get_valid_counts(line_counts: DataFrame) -> DataFrame:
    """Parse the valid lines in ``line_counts`` into one row per path with its ``sightings``."""
    valid_lines = with_ranks(line_counts.filter("problem IS NULL"), col("line_text"))
    return valid_lines.selectExpr(*PATH, "copies AS sightings")


def get_malformed_lines(line_counts: DataFrame) -> DataFrame:
    """Return the malformed lines in ``line_counts``, with their file name and validation error."""
    return line_counts.filter("problem IS NOT NULL")


def count_delivered_sightings(lines: DataFrame) -> DataFrame:
    """Count the ``sightings`` of every delivered path, skipping malformed lines."""
    return get_valid_counts(count_lines(lines))
