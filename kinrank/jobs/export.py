"""Text export of search results computed from Parquet, where names may contain any character."""

from pyspark.sql import DataFrame

from kinrank.functions.lines import RESULT_FIELDS, contains_separator
from kinrank.operators.results import format_result_fields, format_result_lines
from kinrank.sources.filesystem import require_absent
from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.sources.textfiles import write_lines, write_unmatched


@scratch_scope()
def export_relatives(relatives: DataFrame, folder: str) -> int:
    """Write one result line per taxonomic path and return the number of quarantined rows.

    The format does not support quoting, so rows with a tab or line break in a field are written
    as Parquet to ``<folder>.set_aside``, which is only created if there are any.
    """
    valid_df, quarantined_count = _set_aside_unwritable(
        format_result_fields(relatives), folder
    )
    write_lines(format_result_lines(valid_df), folder)
    return quarantined_count


@scratch_scope()
def export_unmatched(relatives: DataFrame, folder: str) -> int:
    """Like :func:`export_relatives`, but write the report of paths without a relative."""
    unmatched_df = format_result_fields(relatives.filter("relative_species IS NULL"))
    valid_df, quarantined_count = _set_aside_unwritable(unmatched_df, folder)
    write_unmatched(valid_df, folder)
    return quarantined_count


def _set_aside_unwritable(results: DataFrame, folder: str) -> tuple[DataFrame, int]:
    quarantine_dir = f"{folder.rstrip('/')}.set_aside"
    require_absent(results.sparkSession, folder, quarantine_dir)
    results = materialize(results)
    invalid_df = results.filter(contains_separator(RESULT_FIELDS))
    if quarantined_count := invalid_df.count():
        invalid_df.write.parquet(quarantine_dir)
    return results.filter(~contains_separator(RESULT_FIELDS)), quarantined_count
