"""Expressions for formatting and parsing the lines of the text files.

==========  ====================================================================
sighting    the seven ranks, tab-separated
result      species, relative, ``<rank> - <taxon>`` and count, tab-separated
rank count  ``(<rank>,<count>)``
unmatched   ``List(<species>, <relative>, <label>, <count>)``
==========  ====================================================================
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    least,
    lit,
    nullif,
    split,
    when,
)

from kinrank.taxonomy import PATH

# Downstream consumers depend on these separators, formats and field order.
FIELD_SEPARATOR = "\t"
SEPARATORS = "\t\r\n"
CHARS_REQUIRING_QUOTES = '\t\r\n"'
LABEL_SEPARATOR = " - "
RANK_COUNT_FORMAT = "(%s,%d)"
UNMATCHED_FORMAT = "List(%s, %s, %s, %s)"
RESULT_FIELDS = ["species", "relative", "label", "count"]


def _contains_any(text: Column, characters: str) -> Column:
    """Check for any of the characters. A byte search per character is faster than a regex."""
    return reduce(operator.or_, map(text.contains, characters))


def quoted(column: str) -> Column:
    """Quote a value that contains a tab, quote or line break, doubling any embedded quotes."""
    quoted_value = expr(f"""concat('"', replace({column}, '"', '""'), '"')""")
    return when(
        col(column).rlike(f"[{CHARS_REQUIRING_QUOTES}]"), quoted_value
    ).otherwise(col(column))


def unquote_field(column: str) -> Column:
    """Strip enclosing quotes and unescape embedded ones. Inverse of :func:`quoted`."""
    inner = f"substring({column}, 2, length({column}) - 2)"
    return expr(f"""if({column} LIKE '"%"', replace({inner}, '""', '"'), {column})""")


def format_sighting_record() -> Column:
    """Format a row's taxonomic path as a tab-separated record, quoting fields as needed."""
    return when(
        _contains_any(concat(*PATH), CHARS_REQUIRING_QUOTES),
        concat_ws(FIELD_SEPARATOR, *map(quoted, PATH)),
    ).otherwise(concat_ws(FIELD_SEPARATOR, *PATH))


def contains_separator(columns: list[str]) -> Column:
    """Check whether any of the columns contains a tab or a line break."""
    return _contains_any(concat(*columns), SEPARATORS)


def fits_one_line() -> Column:
    """Check whether the path serializes to a single line that splits on tabs into seven fields."""
    return ~contains_separator(PATH) & (col("species") != "")


def field_count(line: str) -> Column:
    """Count a line's fields without splitting it, ignoring trailing empty fields."""
    trimmed = rf"if(endswith({line}, '\t'), trim(TRAILING '\t' FROM {line}), {line})"
    tab_count = rf"octet_length({trimmed}) - octet_length(replace({trimmed}, '\t'))"
    return expr(f"if({trimmed} = '', 0, {tab_count} + 1)")


def line_validation_error(num_fields: Column) -> Column:
    """Return the error code for a sighting line's field count, or null if the count is valid."""
    error_codes = ["blank", *["too_few"] * (len(PATH) - 1), None, "too_many"]
    return get(lit(error_codes), least(num_fields, lit(len(PATH) + 1)))


def format_level(rank: str = "shared_rank", taxon: str = "shared_taxon") -> Column:
    """Return the label ``<rank> - <taxon>``, or an empty string for an unmatched species."""
    return coalesce(concat(rank, lit(LABEL_SEPARATOR), taxon), lit(""))


def parse_level(label: str = "label", missing: str | None = None) -> dict[str, Column]:
    """Split a label at its first separator into ``shared_rank`` and ``shared_taxon``.

    The taxon is preserved even if it contains spaces or the separator. An empty label yields
    ``missing`` for both.
    """
    parts = split(nullif(label, lit("")), LABEL_SEPARATOR, 2)
    return {
        name: coalesce(get(parts, index), lit(missing))
        for index, name in enumerate(["shared_rank", "shared_taxon"])
    }


def parse_count(column: str) -> Column:
    """Parse up to 18 ASCII digits with an optional minus sign as a bigint, or return null."""
    return when(col(column).rlike(r"\A-?[0-9]{1,18}\z"), col(column).try_cast("bigint"))
