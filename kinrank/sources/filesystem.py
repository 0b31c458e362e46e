"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return not fs.exists(hadoop_path) or not len(fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, *paths: str) -> int:
    resolved_paths = (resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    require_absent(spark, new_path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat paths as glob patterns."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)


def glob_descending(spark: SparkSession, base_dir: str, pattern: str) -> Iterator[str]:
    """Yield the paths under ``base_dir`` that match a glob pattern, in descending order."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", base_dir)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path already exists, so a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output {path} already exists")
