"""Shared helpers for document operators.

A document table has ``doc_id`` and ``text`` columns. Unless documented otherwise, operators read
only these. Other columns are passed through, or overwritten if a result column has the same name.

Results are joined back on a composite ``key`` of the id and a hash of the text. This matches the
correct rows even when ids are null or duplicated. Rows with the same id and text get the same
results.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, struct, xxhash64


def document_key(*extra_columns: str) -> Column:
    """Build the join key. ``extra_columns`` are additional columns that the results depend on."""
    content_hash = xxhash64("text", *extra_columns, *map(isnull, extra_columns))
    return struct("doc_id", content_hash.alias("text_hash")).alias("key")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary").alias(column)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(document_key(), text_bytes())


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def join_by_document_key(
    documents: DataFrame, results: DataFrame, *extra_columns: str, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have at most one row per ``key``; unmatched rows get nulls.

    Results grow with the corpus, so they are never broadcast. They are still much smaller than
    the texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    join_key = temp_column_name()
    result_columns = [column for column in results.columns if column != "key"]
    keyed_documents = documents.withColumn(join_key, document_key(*extra_columns)).drop(
        *result_columns
    )
    results = results.withColumnRenamed("key", join_key).hint("shuffle_hash")
    return keyed_documents.join(results, join_key, how).drop(join_key)


def drop_by_document_key(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` appears in ``rejected``, leaving the columns unchanged."""
    return join_by_document_key(documents, rejected.select("key"), how="left_anti")


def column_sql_type(df: DataFrame, column: str) -> str:
    """Return a column's SQL type, for the output schema of a function that passes it through."""
    return df.schema[column].dataType.simpleString()
