"""Test helpers for reading and comparing results and inspecting query plans."""

import math
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row

SQL_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a floating-point tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> list[Row]:
    """Assert that schema and rows match a DuckDB query on the folder's tables; return the rows."""
    rows = result.collect()
    with connect(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [SQL_TYPES[str(column_type)] for column_type in expected.types]
        assert result.dtypes == list(
            zip(expected.columns, expected_types)
        ), result.dtypes
        assert_same_rows(rows, expected.fetchall())
    return rows


def fetch(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, bypassing stdout so threads can't interleave output."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def capture_write_plans(action: Callable[[], object]) -> str:
    """Run ``action`` and return the physical plans of all its Parquet and text writes."""
    plans = []

    def with_plan_capture(original_write):
        def capture_and_write(writer, path):
            plans.append(get_physical_plan(writer._df))
            original_write(writer, path)

        return capture_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        action()
    return "".join(plans)


def capture_shuffles(
    build_df: Callable[[], DataFrame],
) -> tuple[DataFrame, list[set[str]]]:
    """Return the result and the columns of each planned shuffle, including intermediate writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        result = build_df()
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        "".join([*plans, get_physical_plan(result)]),
    )
    return result, [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free, single-scan query and return the scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def read_part_files(folder: str | Path) -> str:
    """Concatenate all part files in a local folder, preserving line endings."""
    parts = sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))
    return "".join(part.read_bytes().decode() for part in parts)


class Stop(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*_args, **_options):
    raise Stop
