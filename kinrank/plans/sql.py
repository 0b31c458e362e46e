"""SQL fragments shared across queries."""

RANK_COLUMNS = "kingdom, phylum, tax_class, tax_order, family, genus"
PATH_COLUMNS = f"{RANK_COLUMNS}, species"
RANK_NAMES = "['kingdom', 'phylum', 'class', 'order', 'family', 'genus', 'species']"
ANSWER_COLUMNS = "relative_species, shared_rank, shared_taxon, relative_sightings"
TAB = "chr(9)"


def format_per_column(
    template: str, columns: str = PATH_COLUMNS, joined_by: str = ", "
) -> str:
    """Format the template with each ``{column}`` and its 1-based ``{depth}``; join the results."""
    return joined_by.join(
        template.format(column=column, depth=depth)
        for depth, column in enumerate(columns.split(", "), start=1)
    )


IS_COMPLETE = format_per_column("{column} IS NOT NULL", joined_by=" AND ")
IS_LOCATED = """latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)"""
IS_ONE_LINE = (
    f"NOT regexp_matches(concat({PATH_COLUMNS}), '[\\t\\r\\n]') AND species <> ''"
)
QUOTED = """CASE WHEN regexp_matches({column}, '[\\t"\\r\\n]')
    THEN '"' || replace({column}, '"', '""') || '"' ELSE {column} END"""

SIGHTINGS = f"sighted AS (SELECT * FROM occurrences WHERE {IS_COMPLETE})"
COUNTS = f"""{SIGHTINGS},
counts AS (SELECT {PATH_COLUMNS}, count(*) AS sightings FROM sighted GROUP BY ALL)"""
COUNTRY_COUNTS = f"""{SIGHTINGS},
counts AS (
    SELECT country_code, {PATH_COLUMNS}, count(*) AS sightings
    FROM sighted WHERE country_code IS NOT NULL GROUP BY ALL)"""

SPLIT_LINES = f"""split_lines AS (
    SELECT *, CASE WHEN rtrim(line_text, {TAB}) = '' THEN []
                   ELSE string_split(rtrim(line_text, {TAB}), {TAB}) END AS fields
    FROM sighting_lines)"""
DELIVERED_COUNTS = f"""{SPLIT_LINES},
delivered AS (
    SELECT {format_per_column("fields[{depth}] AS {column}")}, count(*) AS sightings
    FROM split_lines WHERE len(fields) = 7 GROUP BY ALL)"""

SAVED_RESULTS = f"""saved_lines AS (
    SELECT *, string_split(line_text, {TAB}) AS fields,
           len(fields) = 4 AND (fields[3] = '' OR contains(fields[3], ' - ')) AS is_valid
    FROM archive_lines WHERE starts_with(file_name, 'part-')),
saved AS (
    SELECT line_id, run_no, fields[1] AS species, fields[2] AS relative, fields[3] AS label,
           fields[4] AS count_text,
           CASE WHEN label <> '' THEN left(label, strpos(label, ' - ') - 1) END AS shared_rank,
           CASE WHEN label <> '' THEN substr(label, strpos(label, ' - ') + 3) END AS shared_taxon
    FROM saved_lines WHERE is_valid)"""


def shared_depth(left: str, right: str) -> str:
    """Build a CASE expression counting the leading ranks (kingdom to genus) two rows share."""
    cases = format_per_column(
        f"WHEN {left}.{{column}} <> {right}.{{column}} THEN {{depth}} - 1",
        RANK_COLUMNS,
        " ",
    )
    return f"CASE {cases} ELSE 6 END"


def search(
    name: str = "answers",
    counts: str = "counts",
    seekers: str | None = None,
    allowed: str = "b.genus_size > 1",
    scope: str | None = None,
    depth: str = shared_depth("a", "b"),
) -> str:
    """Build the closest-relative search as an all-pairs join of species ``a`` to candidates ``b``.

    Defines two CTEs: ``<name>_pairs`` (all eligible pairs) and ``<name>`` (best match per species).
    """
    partition_prefix = f"{scope}, " if scope else ""
    scope_condition = f"AND a.{scope} = b.{scope}" if scope else ""
    return f"""{name}_pairs AS (
    SELECT a.*, b.species AS relative_species,
           CASE WHEN b.species IS NOT NULL THEN {depth} END AS shared_depth,
           {RANK_NAMES}[shared_depth] AS shared_rank,
           [{format_per_column("a.{column}")}][shared_depth] AS shared_taxon,
           coalesce(b.sightings, 0) AS relative_sightings, b.path AS relative_path
    FROM {seekers or counts} a LEFT JOIN (
        SELECT *, [{PATH_COLUMNS}] AS path,
               count(*) OVER (PARTITION BY {partition_prefix}{RANK_COLUMNS}) AS genus_size
        FROM {counts}
    ) b ON a.kingdom = b.kingdom {scope_condition} AND a.species <> b.species AND {allowed}),
{name} AS (
    SELECT * FROM {name}_pairs
    QUALIFY row_number() OVER (
        PARTITION BY {partition_prefix}{PATH_COLUMNS}
        ORDER BY shared_depth DESC, relative_sightings DESC, relative_species, relative_path
    ) = 1)"""


ANSWERS = f"{COUNTS}, {search()}"
RESULT_LINE = f"""concat_ws({TAB}, species, coalesce(relative_species, ''),
    coalesce(shared_rank || ' - ' || shared_taxon, ''), relative_sightings)"""


def explode_depths(table: str, min_depth: int, max_depth: int) -> str:
    """Build a subquery that explodes each row by ``depth``, with its ``lineage`` to that depth."""
    return f"""(SELECT * EXCLUDE (step), step::INTEGER AS depth, [{PATH_COLUMNS}][:step] AS lineage
        FROM (SELECT *, unnest(generate_series({min_depth}, {max_depth})) AS step FROM {table}))"""
