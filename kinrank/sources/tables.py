"""Schemas and readers for Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.taxonomy import PATH, PATH_SCHEMA, RANK_LABELS

# Read schemas for the streaming jobs. Other columns in incoming files are ignored.
OCCURRENCE_SCHEMA = (
    f"record_id bigint, {PATH_SCHEMA}, country_code string, "
    "event_time timestamp_ntz, published_at timestamp_ntz"
)
CHANGE_SCHEMA = (
    f"change_id bigint, record_id bigint, change_type string, {PATH_SCHEMA}, "
    "changed_at timestamp_ntz, received_at timestamp_ntz"
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def scan_occurrences(spark: SparkSession, source_path: str) -> DataFrame:
    """Read an occurrence snapshot from a Parquet file, directory or glob pattern.

    The ``class`` and ``order`` columns of published snapshots are renamed to
    ``tax_class`` and ``tax_order``, which need no quoting in SQL.

    Raises:
        SchemaError: If a rank column is missing or is not of string type.
    """
    snapshot_df = spark.read.parquet(source_path)
    for column, label in zip(PATH, RANK_LABELS):
        if column not in snapshot_df.columns:
            snapshot_df = snapshot_df.withColumnRenamed(label, column)
    dtypes = dict(snapshot_df.dtypes)
    if missing_columns := [column for column in PATH if column not in dtypes]:
        raise SchemaError(
            f"{source_path} lacks the rank column(s) {', '.join(missing_columns)}"
        )
    if non_string_columns := [column for column in PATH if dtypes[column] != "string"]:
        raise SchemaError(
            f"In {source_path}, the rank column(s) {', '.join(non_string_columns)} are not text"
        )
    return snapshot_df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.read.schema(schema).parquet()


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_occurrences(spark, table_path(data_dir, "occurrences"))
