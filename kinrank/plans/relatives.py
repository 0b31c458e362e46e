"""The closest-relative search under different rules, scopes and inputs."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators import matches, relatives, sightings
from kinrank.operators.deliveries import count_delivered_sightings
from kinrank.operators.relatives import MATCH_COLUMNS, Rule
from kinrank.plans import sql
from kinrank.plans.sightings import species_counts
from kinrank.plans.sql import ANSWER_COLUMNS, PATH_COLUMNS, RANK_COLUMNS
from kinrank.sources.tables import load_occurrences, load_table
from kinrank.taxonomy import PATH

_SELECT_ANSWERS = f"SELECT {PATH_COLUMNS}, sightings, {ANSWER_COLUMNS} FROM answers"


def closest_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' closest relative, breaking ties by highest sighting count."""
    return relatives.closest_relative(species_counts(spark, data_dir))


CLOSEST_RELATIVE_SQL = f"WITH {sql.ANSWERS} {_SELECT_ANSWERS}"


def closest_relative_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closest relatives, including candidates from single-species genera."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(candidates="all")
    )


CLOSEST_RELATIVE_ALL_SQL = (
    f"WITH {sql.COUNTS}, {sql.search(allowed='true')} {_SELECT_ANSWERS}"
)


def relative_in_genus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' most sighted relative within its genus."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(max_rank="genus")
    )


def relative_up_to_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' closest relative within its family."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(max_rank="family")
    )


def relative_up_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' closest relative within its order."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(max_rank="order")
    )


def relative_up_to_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' closest relative within its class."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(max_rank="class")
    )


def relative_up_to_phylum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' closest relative within its phylum."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(max_rank="phylum")
    )


def relative_up_to_kingdom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each species' closest relative within its kingdom, the highest rank searched."""
    return relatives.closest_relative(
        species_counts(spark, data_dir), Rule(max_rank="kingdom")
    )


def _build_rank_limited_sql(min_depth: int) -> str:
    predicate = f"b.genus_size > 1 AND {sql.shared_depth('a', 'b')} >= {min_depth}"
    return f"WITH {sql.COUNTS}, {sql.search(allowed=predicate)} {_SELECT_ANSWERS}"


RELATIVE_IN_GENUS_SQL = _build_rank_limited_sql(6)
RELATIVE_UP_TO_FAMILY_SQL = _build_rank_limited_sql(5)
RELATIVE_UP_TO_ORDER_SQL = _build_rank_limited_sql(4)
RELATIVE_UP_TO_CLASS_SQL = _build_rank_limited_sql(3)
RELATIVE_UP_TO_PHYLUM_SQL = _build_rank_limited_sql(2)
RELATIVE_UP_TO_KINGDOM_SQL = _build_rank_limited_sql(1)


def relative_up_to_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' closest relative for every maximum rank from family to kingdom."""
    return matches.expand_by_max_rank(closest_relative(spark, data_dir))


RELATIVE_UP_TO_RANK_SQL = " UNION ALL ".join(
    f"""SELECT {PATH_COLUMNS}, {sql.RANK_NAMES}[{min_depth}] AS max_rank, {ANSWER_COLUMNS}
        FROM ({_build_rank_limited_sql(min_depth)})"""
    for min_depth in range(1, 6)
)


def top_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' top five relatives, ranked by closeness and then sighting count."""
    ranked = relatives.top_relatives(species_counts(spark, data_dir), places=5)
    return ranked.select(*PATH, "place", *MATCH_COLUMNS)


TOP_RELATIVES_SQL = f"""
WITH {sql.ANSWERS},
names AS (
    SELECT * FROM answers_pairs WHERE relative_species IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {PATH_COLUMNS}, relative_species
                               ORDER BY shared_depth DESC, relative_sightings DESC) = 1)
SELECT {PATH_COLUMNS},
       row_number() OVER (
           PARTITION BY {PATH_COLUMNS}
           ORDER BY shared_depth DESC, relative_sightings DESC, relative_species)::INTEGER AS place,
       {ANSWER_COLUMNS}
FROM names QUALIFY place <= 5"""


def closest_genus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genus's closest, most recorded relative, including records with no species."""
    return matches.closest_genus(load_occurrences(spark, data_dir))


CLOSEST_GENUS_SQL = f"""
WITH genera AS (
    SELECT {RANK_COLUMNS}, count(*) AS records,
           count(*) OVER (PARTITION BY kingdom, phylum, tax_class, tax_order, family) AS family_size
    FROM occurrences WHERE {sql.format_per_column("{column} IS NOT NULL", RANK_COLUMNS, " AND ")}
    GROUP BY {RANK_COLUMNS}),
pairs AS (
    SELECT a.*, b.genus AS relative_genus, coalesce(b.records, 0) AS relative_records,
           CASE WHEN b.genus IS NOT NULL THEN {sql.shared_depth("a", "b")} END AS depth
    FROM genera a LEFT JOIN genera b
      ON a.kingdom = b.kingdom AND a.genus <> b.genus AND b.family_size > 1)
SELECT {RANK_COLUMNS}, records, relative_genus, {sql.RANK_NAMES}[depth] AS shared_rank,
       [{RANK_COLUMNS}][depth] AS shared_taxon, relative_records
FROM pairs
QUALIFY row_number() OVER (PARTITION BY {RANK_COLUMNS}
                           ORDER BY depth DESC, relative_records DESC, relative_genus) = 1"""


def closest_relative_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closest relatives per country, using only that country's sightings."""
    rule = Rule(scope=("country_code",))
    counts = sightings.species_counts(load_occurrences(spark, data_dir), rule.scope)
    return relatives.closest_relative(counts, rule)


CLOSEST_RELATIVE_BY_COUNTRY_SQL = f"""
WITH {sql.COUNTRY_COUNTS}, {sql.search(scope="country_code")}
SELECT country_code, {PATH_COLUMNS}, sightings, {ANSWER_COLUMNS} FROM answers"""


def closest_relative_partial_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closest relatives, including species missing a rank between kingdom and genus."""
    counts = sightings.count_partial_paths(load_occurrences(spark, data_dir))
    return relatives.closest_relative(counts)


_DEEPEST_NAMED_SHARED_RANK = f"""list_max([
    depth FOR depth IN generate_series(1, 6)
    IF [{sql.format_per_column("a.{column}")}][depth] IS NOT NULL
       AND [{sql.format_per_column("a.{column}")}][:depth] IS NOT DISTINCT FROM
           [{sql.format_per_column("b.{column}")}][:depth]])"""

CLOSEST_RELATIVE_PARTIAL_PATHS_SQL = f"""
WITH counts AS (
    SELECT {PATH_COLUMNS}, count(*) AS sightings FROM occurrences
    WHERE kingdom IS NOT NULL AND genus IS NOT NULL AND species IS NOT NULL GROUP BY ALL),
{sql.search(depth=_DEEPEST_NAMED_SHARED_RANK)}
{_SELECT_ANSWERS}"""


def closest_relative_by_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closest relatives by distinct encounters, excluding absences and republished records."""
    return relatives.closest_relative(
        sightings.count_encounters(load_occurrences(spark, data_dir))
    )


CLOSEST_RELATIVE_BY_ENCOUNTERS_SQL = f"""
WITH {sql.SIGHTINGS},
encounters AS (
    SELECT DISTINCT {PATH_COLUMNS}, event_time::DATE AS event_date, latitude, longitude,
           CASE WHEN event_time IS NULL OR latitude IS NULL OR longitude IS NULL
                THEN record_id END AS alone
    FROM sighted WHERE occurrence_status IS DISTINCT FROM 'ABSENT'),
counts AS (SELECT {PATH_COLUMNS}, count(*) AS sightings FROM encounters GROUP BY ALL),
{sql.search()}
{_SELECT_ANSWERS}"""


def surrogates_for_rare_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each species with fewer than 5 sightings to its closest relative with at least 30."""
    return matches.find_surrogates(species_counts(spark, data_dir))


SURROGATES_FOR_RARE_SPECIES_SQL = f"""
WITH {sql.COUNTS}, {sql.search(allowed="b.sightings >= 30")}
SELECT {PATH_COLUMNS}, sightings, relative_species AS surrogate_species, shared_rank, shared_taxon,
       relative_sightings AS surrogate_sightings
FROM answers WHERE sightings < 5"""


def relatives_for_new_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest relative in the snapshot for each delivered species missing from it."""
    delivered_counts = count_delivered_sightings(
        load_table(spark, data_dir, "sighting_lines")
    )
    return matches.relatives_for_new_species(
        delivered_counts, known=species_counts(spark, data_dir)
    )


RELATIVES_FOR_NEW_SPECIES_SQL = f"""
WITH {sql.COUNTS}, {sql.DELIVERED_COUNTS},
newcomers AS (SELECT * FROM delivered ANTI JOIN counts USING ({PATH_COLUMNS})),
{sql.search(seekers="newcomers")}
SELECT {PATH_COLUMNS}, sightings AS line_count, {ANSWER_COLUMNS} FROM answers"""


def closest_peer_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each part's closest, most ordered peer in the brand, type and size hierarchy."""
    return matches.closest_peer_parts(
        load_table(spark, data_dir, "part"), load_table(spark, data_dir, "lineitem")
    )


CLOSEST_PEER_PARTS_SQL = """
WITH parts AS (
    SELECT p_partkey, p_brand, p_type, p_size, count(*) AS line_count,
           count(*) OVER (PARTITION BY p_brand, p_type, p_size) AS group_size
    FROM part JOIN lineitem ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL AND p_type IS NOT NULL AND p_size IS NOT NULL
    GROUP BY p_partkey, p_brand, p_type, p_size),
pairs AS (
    SELECT a.p_partkey, a.line_count, b.p_partkey AS peer_partkey,
           coalesce(b.line_count, 0) AS peer_line_count,
           CASE WHEN a.p_type <> b.p_type THEN 1 WHEN a.p_size <> b.p_size THEN 2
                WHEN a.p_size = b.p_size THEN 3 END AS depth
    FROM parts a LEFT JOIN parts b
      ON a.p_brand = b.p_brand AND a.p_partkey <> b.p_partkey AND b.group_size > 1)
SELECT p_partkey, line_count, peer_partkey, ['brand', 'type', 'size'][depth] AS shared_level,
       peer_line_count
FROM pairs
QUALIFY row_number() OVER (PARTITION BY p_partkey
                           ORDER BY depth DESC, peer_line_count DESC, peer_partkey) = 1"""


def relative_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years each species first appeared or changed relative, using cumulative counts."""
    return matches.relative_history(load_occurrences(spark, data_dir))


RELATIVE_HISTORY_SQL = f"""
WITH {sql.SIGHTINGS},
years AS (SELECT DISTINCT year(published_at)::INTEGER AS snapshot_year FROM sighted),
counts AS (
    SELECT snapshot_year, {PATH_COLUMNS}, count(*) AS sightings
    FROM sighted JOIN years ON year(published_at) <= snapshot_year GROUP BY ALL),
{sql.search(scope="snapshot_year")}
SELECT {PATH_COLUMNS}, snapshot_year, {ANSWER_COLUMNS} FROM answers
WINDOW by_year AS (PARTITION BY {PATH_COLUMNS} ORDER BY snapshot_year)
QUALIFY row_number() OVER by_year = 1
     OR relative_species IS DISTINCT FROM lag(relative_species) OVER by_year
     OR shared_rank IS DISTINCT FROM lag(shared_rank) OVER by_year"""
