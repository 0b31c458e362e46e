"""Generate reports from saved search results."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinrank.operators.results import parse_results
from kinrank.sources.filesystem import glob_descending, require_absent
from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.sources.tables import create_empty_df
from kinrank.sources.textfiles import read_lines, write_rank_counts, write_unmatched

# Each report ends in single-task stages, leaving cores free to process other runs concurrently.
PARALLEL_RUNS = 4


@scratch_scope()
def report(
    spark: SparkSession,
    results: str,
    counts_out: str,
    unmatched_out: str,
    malformed_out: str | None = None,
    unmatched_files: int = 1,
) -> int:
    """Write the number of species matched at each rank and the list of unmatched species.

    Args:
        results: A search result directory. Only its part files are read.
        counts_out: A new directory for the rank counts, written as a single text file.
        unmatched_out: A new directory for the unmatched species.
        malformed_out: Directory where malformed lines are quarantined as Parquet, with their file
            name. Defaults to ``<counts_out>.malformed`` and is only created if there are any.
        unmatched_files: Number of output files for unmatched species, or 0 for one per task.

    Returns:
        The number of malformed lines.
    """
    malformed_out = malformed_out or f"{counts_out.rstrip('/')}.malformed"
    require_absent(spark, counts_out, unmatched_out, malformed_out)
    parsed_df = parse_results(read_lines(spark, results))
    parsed_df = materialize(
        parsed_df.withColumn("line_text", expr("if(is_valid, NULL, line_text)"))
    )
    malformed_df = parsed_df.filter("NOT is_valid").select("file_name", "line_text")
    if malformed_count := malformed_df.count():
        malformed_df.write.parquet(malformed_out)
    valid_df = parsed_df.filter("is_valid")
    write_rank_counts(valid_df, counts_out)
    write_unmatched(valid_df, unmatched_out, unmatched_files)
    return malformed_count


def report_runs(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Generate reports for each ``<archive>/run_no=<n>`` directory and return the written lines.

    The reports go to ``<output>/run_no=<n>/report=<name>`` and malformed lines to
    ``<output>/_malformed/run_no=<n>``, so that each can be read as one partitioned table.
    """
    require_absent(spark, output)
    run_dirs = list(glob_descending(spark, archive, "run_no=*"))
    if not run_dirs:
        return create_empty_df(spark, "run_no int, report string, line_text string")

    @inheritable_thread_target(spark)
    def report_run(results: str) -> None:
        run_partition = results.rpartition("/")[2]
        report(
            spark,
            results,
            counts_out=f"{output}/{run_partition}/report=rank_counts",
            unmatched_out=f"{output}/{run_partition}/report=unmatched",
            malformed_out=f"{output}/_malformed/{run_partition}",
        )

    with ThreadPoolExecutor(PARALLEL_RUNS) as pool:
        list(pool.map(report_run, run_dirs))
    return spark.read.text(output).selectExpr(
        "int(run_no)", "report", "value AS line_text"
    )
