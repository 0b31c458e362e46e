"""Read and write headerless UTF-8 text files with LF-terminated records.

Readers treat a leading U+FEFF as a byte-order mark (BOM) and strip it. If the first record of a
file starts with that character, an extra BOM is prepended on write to preserve it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from kinrank.functions.lines import (
    FIELD_SEPARATOR,
    fits_one_line,
    format_sighting_record,
)
from kinrank.operators import results
from kinrank.operators.deliveries import parse_sightings
from kinrank.sources import filesystem
from kinrank.sources.publishing import publishing
from kinrank.sources.routing import create_partitioned_writer
from kinrank.taxonomy import PATH_SCHEMA

BYTE_ORDER_MARK = "\ufeff"

# Files with quoted line breaks are not splittable, so this bounds the size of a read task.
RECORDS_PER_FILE = 500_000

# Prefix for partition values, so that Spark doesn't infer a numeric type for a name like 007.
PIECES_PREFIX = "of-"
MARKED_PIECE_LINES = 10_000


def with_file_name(text: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan into rows of ``file_name`` and ``line_text``.

    A large file may be delivered as part files in a partition folder named ``pieces=of-<name>``.
    In both layouts, filtering on the file name lets Spark prune the other files.
    """
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    if "pieces" in text.columns:
        file_name_expr = f"substring(pieces, {len(PIECES_PREFIX) + 1})"
    return text.selectExpr(f"{file_name_expr} AS file_name", "value AS line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a file, folder or glob pattern.

    The CSV reader is unsuitable: it skips blank lines, and pads or truncates lines with the wrong
    number of fields.
    """
    return with_file_name(spark.read.text(path))


def write_lines(records: DataFrame, folder: str, by: str | None = None) -> None:
    """Write the first column of ``records`` to a new folder, limiting the records per file.

    Args:
        by: A low-cardinality column to partition the output by. When set, the first record of each
            file is not known in advance, so no record may start with a BOM.
    """
    partition_cols = [by] if by else []
    # Without the explode, Spark would assign a local relation's row ids before partitioning it.
    numbered = records.select(
        explode(array(records[0])).alias("record"), *partition_cols
    )
    numbered = numbered.withColumn("row_in_task", monotonically_increasing_id() % 2**33)
    record = col("record")
    is_first = col("row_in_task") % RECORDS_PER_FILE == 0
    record_with_bom = concat(lit(BYTE_ORDER_MARK), record)
    line = when(
        is_first & record.startswith(BYTE_ORDER_MARK), record_with_bom
    ).otherwise(record)
    lines = numbered.select(line.alias("line"), *partition_cols)
    writer = create_partitioned_writer(lines, by) if by else lines.write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def restore_files(
    lines: DataFrame, folder: str, *parent_partition_cols: str, max_piece_lines: int = 0
) -> None:
    """Write lines back to text files, partitioned by source file name.

    Each task writes its own part file, which avoids a shuffle regardless of file size.
    Only lines that start with a BOM are shuffled, into part files prefixed with an extra BOM.

    Args:
        parent_partition_cols: Columns to partition by above the file name.
        max_piece_lines: If positive, start a new part file after this many lines.
    """
    partition_cols = [*parent_partition_cols, "pieces"]
    lines = lines.withColumn("pieces", concat(lit(PIECES_PREFIX), "file_name"))
    needs_bom = col("line_text").startswith(BYTE_ORDER_MARK)
    plain_writer = (
        lines.filter(~needs_bom)
        .select(*partition_cols, "line_text")
        .write.partitionBy(partition_cols)
    )
    plain_writer.option("maxRecordsPerFile", max_piece_lines).text(folder)
    if not lines.filter(needs_bom).isEmpty():
        content = concat(
            lit(BYTE_ORDER_MARK), array_join(collect_list("line_text"), "\n")
        )
        chunk_id = expr(f"monotonically_increasing_id() DIV {MARKED_PIECE_LINES}")
        chunks = (
            lines.filter(needs_bom)
            .withColumn("piece", chunk_id)
            .groupBy(*partition_cols, "piece")
        )
        bom_writer = (
            chunks.agg(content.alias("content"))
            .drop("piece")
            .write.partitionBy(partition_cols)
        )
        bom_writer.option("maxRecordsPerFile", 1).mode("append").text(folder)


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    """Parse sighting files into the seven rank columns, with an error for each malformed line."""
    return parse_sightings(read_lines(spark, path))


def write_sightings(
    sightings: DataFrame,
    path: str,
    sift: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Publish taxonomy paths as tab-separated records, quoting only the values that need it.

    A rerun overwrites the previous output (see :mod:`kinrank.sources.publishing`).

    Args:
        sift: A filter that receives the sightings that don't fit on one line or start with a BOM,
            and returns those that should be published. ``sightings`` is still scanned only once.
    """
    spark = sightings.sparkSession
    with publishing(spark, path) as folder:
        plain_files = []
        if sift:
            plain_files, special_cases = _split_sightings(sightings, f"{folder}-routed")
            sightings = sift(special_cases)
        write_lines(sightings.select(format_sighting_record().alias("record")), folder)
        for file in plain_files:
            filesystem.rename(spark, file, f"{folder}/{file.rpartition('/')[2]}")


def _split_sightings(sightings: DataFrame, folder: str) -> tuple[list[str], DataFrame]:
    """Split sightings in one pass into output files of plain records and the special-case rows.

    A write supports only one format, so special-case rows are staged as JSON lines. Their strings
    are cast to binary because JSON serialization would corrupt invalid UTF-8.
    """
    spark = sightings.sparkSession
    staging_schema = ", ".join(
        f"`{name}` {'binary' if dtype == 'string' else dtype}"
        for name, dtype in sightings.dtypes
    )
    as_json = to_json(struct(*sightings.columns).cast(f"struct<{staging_schema}>"))
    is_plain = fits_one_line() & ~col("kingdom").startswith(BYTE_ORDER_MARK)
    line = when(col("is_plain"), format_sighting_record()).otherwise(as_json)
    flagged = sightings.withColumn("is_plain", is_plain.eqNullSafe(True))
    write_lines(flagged.select(line.alias("record"), "is_plain"), folder, by="is_plain")

    plain_files, special_case_dirs = (
        list(filesystem.glob_descending(spark, folder, pattern))
        for pattern in ("is_plain=true/part-*", "is_plain=false")
    )
    staged = spark.read.json(
        list(map(filesystem.as_pattern, special_case_dirs)),
        staging_schema,
        mode="FAILFAST",
    )
    return plain_files, staged.select(
        [staged[name].cast(dtype) for name, dtype in sightings.dtypes]
    )


def read_quoted_sightings(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_sightings` losslessly, including quoted multiline names."""
    records = spark.read.csv(
        path,
        schema=PATH_SCHEMA,
        sep=FIELD_SEPARATOR,
        escape='"',
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
    )
    return records.fillna("")


def read_relatives(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved search results into typed columns, with an ``is_valid`` flag per line."""
    return results.cast_result_fields(results.parse_results(read_lines(spark, folder)))


def write_relatives(relatives: DataFrame, folder: str) -> None:
    """Write search results as tab-separated part files."""
    write_lines(
        results.format_result_lines(results.format_result_fields(relatives)), folder
    )


def write_rank_counts(result_fields: DataFrame, folder: str) -> None:
    """Write the number of matches at each rank to a single text file."""
    results.format_rank_count_report(result_fields).repartition(1).write.text(folder)


def write_unmatched(result_fields: DataFrame, folder: str, files: int = 0) -> None:
    """Write the results that have no relative, repartitioning into ``files`` files if it is set.

    ``repartition`` shuffles only the formatted lines; ``coalesce`` would reduce scan parallelism.
    """
    lines = results.format_unmatched_report(result_fields)
    (lines.repartition(files) if files else lines).write.text(folder)
