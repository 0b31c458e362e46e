"""Format and parse saved search results, and build reports from them.

*Results* are rows of the text fields ``species``, ``relative``, ``label`` and ``count``. They
come either from a search (:func:`format_result_fields`) or from files (:func:`parse_results`).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    raise_error,
    split,
    when,
)

from kinrank.functions.lines import (
    FIELD_SEPARATOR,
    LABEL_SEPARATOR,
    RANK_COUNT_FORMAT,
    RESULT_FIELDS,
    UNMATCHED_FORMAT,
    format_level,
    contains_separator,
    parse_count,
    parse_level,
)
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import NO_RANK

# Result directories also hold logs, marker files and stray copies; only part files contain results.
PART_FILE_PREFIX = "part-"


def format_result_fields(relatives: DataFrame) -> DataFrame:
    """Format search output as text fields. ``relative`` and ``label`` are empty if unmatched."""
    return relatives.select(
        "species",
        expr("coalesce(relative_species, '') AS relative"),
        format_level().alias("label"),
        expr("string(relative_sightings) AS count"),
    )


def format_result_lines(results: DataFrame) -> DataFrame:
    """The lines of a result file. The format has no quoting, so a tab or line break is an error."""
    line = concat_ws(FIELD_SEPARATOR, *RESULT_FIELDS)
    separator_error = raise_error(
        concat(lit("A name holds a tab or line break: "), line)
    )
    validated_line = when(contains_separator(RESULT_FIELDS), separator_error).otherwise(
        line
    )
    return results.select(validated_line.alias("line_text"))


def parse_results(lines: DataFrame) -> DataFrame:
    """Keep the lines of part files, adding ``is_valid`` and the four fields (null if invalid).

    A valid line has exactly four fields and a label that is empty or contains the separator.
    """
    label = f"get(fields, {RESULT_FIELDS.index('label')})"
    is_valid = expr(f"""size(fields) = {len(RESULT_FIELDS)}
            AND ({label} = '' OR contains({label}, '{LABEL_SEPARATOR}'))""")
    fields = {
        name: expr(f"if(is_valid, get(fields, {index}), NULL)")
        for index, name in enumerate(RESULT_FIELDS)
    }
    return (
        lines.filter(col("file_name").startswith(PART_FILE_PREFIX))
        .withColumn("fields", split("line_text", FIELD_SEPARATOR))
        .withColumn("is_valid", is_valid)
        .withColumns(fields)
        .drop("fields")
    )


def cast_result_fields(results: DataFrame) -> DataFrame:
    """Convert the text fields back to the typed columns of the search output."""
    return results.withColumns(
        {
            "relative_species": expr("nullif(relative, '')"),
            **parse_level(),
            "relative_sightings": parse_count("count"),
        }
    ).drop("relative", "label", "count")


def rank_counts(relatives: DataFrame) -> DataFrame:
    """Count rows by ``shared_rank``, grouping unmatched rows under ``None``."""
    filled = relatives.fillna({"shared_rank": NO_RANK})
    return filled.groupBy("shared_rank").agg(expr("count(*) AS species_count"))


def format_rank_count_report(results: DataFrame) -> DataFrame:
    """Format a report of the number of species matched at each rank."""
    line = format_string(RANK_COUNT_FORMAT, "shared_rank", "species_count")
    return rank_counts(cast_result_fields(results)).select(line.alias("line_text"))


def format_unmatched_report(results: DataFrame) -> DataFrame:
    """Format a report of the unmatched species, copying their fields unchanged."""
    line = format_string(UNMATCHED_FORMAT, *RESULT_FIELDS)
    return results.filter("label = ''").select(line.alias("line_text"))


def matches_by_taxon(results: DataFrame) -> DataFrame:
    """Return the line count, species count and most frequent relative per ``run_no`` and taxon.

    Each line is unpivoted into a species row and a relative row, so that both can be aggregated
    in a single scan.
    """
    taxon_keys = ["run_no", "shared_rank", "shared_taxon"]
    return (
        results.withColumns(parse_level(missing=NO_RANK))
        .selectExpr(
            *taxon_keys,
            "stack(2, true, species, false, relative) AS (is_species, name)",
        )
        .groupBy(*taxon_keys, "is_species", "name")
        .agg(expr("count(*) AS lines"))
        .groupBy(taxon_keys)
        .agg(
            expr("sum(lines) FILTER (WHERE is_species) AS line_count"),
            expr("count_if(is_species) AS species_names"),
            expr("""min_by(name, struct(-lines, name))
                   FILTER (WHERE NOT is_species AND name != '') AS top_relative"""),
        )
    )


def run_differences(results: DataFrame) -> DataFrame:
    """Find the species whose matches in each ``run_no`` differ from those in the previous run.

    A match is a distinct pair of relative and label. Each is emitted for its own run and again
    as the baseline for the next run, so the comparison is an aggregation instead of a join.
    """
    match_keys = ["species", "relative", "label"]
    matches = materialize(results.select("run_no", *match_keys).distinct())
    run_numbers = matches.agg(collect_set("run_no")).first()[0]
    runs = lit(sorted(run_numbers)).cast("array<int>")
    next_run = get(runs, array_position(runs, col("run_no")).cast("int"))
    match_presence = (
        matches.withColumn("next_run", next_run)
        .selectExpr(
            *match_keys, "stack(2, run_no, true, next_run, false) AS (run_no, is_later)"
        )
        .filter(col("run_no") > array_min(runs))
        .groupBy("run_no", *match_keys)
        .agg(expr("any(is_later) AS in_later"), expr("any(NOT is_later) AS in_earlier"))
    )
    return (
        match_presence.groupBy("run_no", "species")
        .agg(
            expr("""CASE WHEN NOT any(in_earlier) THEN 'added'
                        WHEN NOT any(in_later) THEN 'removed'
                        ELSE 'changed' END AS difference"""),
            expr("count_if(NOT in_earlier) AS answers_gained"),
            expr("count_if(NOT in_later) AS answers_lost"),
        )
        .filter("answers_gained + answers_lost > 0")
    )
