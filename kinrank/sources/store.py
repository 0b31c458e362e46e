"""Versioned Parquet tables with atomic multi-table commits that never delete files.

Plain Parquet directories cannot be updated atomically: an overwrite that fails halfway
has already destroyed the previous data. Instead, each commit writes a new version directory,
which becomes visible only once its commit marker exists::

    <root>/v00000001-snapshot/_COMMITTED
    <root>/v00000001-snapshot/records/full/part-...
    <root>/v00000002-batch-0/records/delta/part-...      (no marker: uncommitted, ignored)

A store supports one writer at a time. Its owner is responsible for expiring superseded versions.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from kinrank.sources import filesystem

MARKER = "_COMMITTED"
VERSION_FOLDER = "v" + "[0-9]" * 8 + "-*"


@dataclass(frozen=True)
class Version:
    """A version directory in a store."""

    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, _, label = path.rpartition("/")[2].partition("-")
        return cls(int(number.removeprefix("v")), label, path)


class VersionedStore:
    """A directory of sequentially numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for path in filesystem.glob_descending(self.spark, self.root, VERSION_FOLDER):
            if filesystem.exists(self.spark, f"{path}/{MARKER}"):
                yield Version.at(path)

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, if any, optionally filtered by label."""
        return next(
            (version for version in self.versions() if label in (None, version.label)),
            None,
        )

    @contextmanager
    def commit(self, label: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, dots and dashes: {label!r}"
            )
        latest_path = next(
            filesystem.glob_descending(self.spark, self.root, VERSION_FOLDER), None
        )
        number = Version.at(latest_path).number + 1 if latest_path else 1
        version = Version(number, label, f"{self.root}/v{number:08d}-{label}")
        yield version
        filesystem.create_marker(self.spark, f"{version.path}/{MARKER}")


@dataclass(frozen=True)
class _Table:
    """A Parquet table stored as its latest *full* snapshot plus the *deltas* committed since.

    A write normally adds only a delta. Once there are ``max_deltas``, the next write compacts them
    into one *merged* delta, which bounds the number of directories a reader scans. Compaction
    rewrites the full snapshot only when the deltas have reached half its size.
    """

    store: VersionedStore
    name: str
    schema: str
    max_deltas: int = field(default=20, kw_only=True)

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest full snapshot, if any, and of the active deltas."""
        delta_paths = []
        for path in self._committed("*"):
            if path.endswith("/full"):
                return [path], delta_paths
            delta_paths.append(path)
            if path.endswith("/merged"):
                return list(islice(self._committed("full"), 1)), delta_paths
        return [], delta_paths

    def _committed(self, part_type: str) -> Iterator[str]:
        spark = self.store.spark
        pattern = f"{VERSION_FOLDER}/{self.name}/{part_type}"
        for path in filesystem.glob_descending(spark, self.store.root, pattern):
            if filesystem.exists(spark, f"{path.rsplit('/', 2)[0]}/{MARKER}"):
                yield path

    def _next_part(self, base_paths: list[str], delta_paths: list[str]) -> str:
        """Choose the part type for the next write: ``delta``, ``merged`` or ``full``."""
        if len(delta_paths) < self.max_deltas:
            return "delta"
        delta_bytes, base_bytes = (
            filesystem.get_total_bytes(self.store.spark, *paths)
            for paths in (delta_paths, base_paths)
        )
        return "merged" if 2 * delta_bytes < base_bytes else "full"

    def _scan(self, paths: list[str], *extra_columns: str) -> DataFrame:
        schema = ", ".join([self.schema, *extra_columns])
        return self.store.spark.read.schema(schema).parquet(*paths)

    def _write(self, version: Version, part_type: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{version.path}/{self.name}/{part_type}")


class AppendOnlyTable(_Table):
    """A table that supports appends but not updates or deletes."""

    def read(self) -> DataFrame:
        """Return all committed rows, each with the number of the ``version`` that added it."""
        base_paths, delta_paths = self._parts()
        return self._scan(base_paths + delta_paths, "version int")

    def append(self, version: Version, rows: DataFrame) -> None:
        base_paths, delta_paths = self._parts()
        part_type = self._next_part(base_paths, delta_paths)
        output_df = rows.withColumn("version", lit(version.number))
        if paths_to_compact := {
            "delta": [],
            "merged": delta_paths,
            "full": base_paths + delta_paths,
        }[part_type]:
            output_df = self._scan(paths_to_compact, "version int").unionByName(
                output_df
            )
        self._write(version, part_type, output_df)


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A table with one row per key. Key columns must not be null."""

    keys: list[str]

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame before the first commit."""
        base_paths, delta_paths = self._parts()
        return (
            self._overlay(base_paths, self._scan_deltas(delta_paths))
            if delta_paths
            else self._scan(base_paths)
        )

    def replace(self, version: Version, rows: DataFrame) -> None:
        self._write(version, "full", rows)

    def upsert(
        self, version: Version, rows: DataFrame, delete_where: str = "false"
    ) -> None:
        """Upsert ``rows`` by key, treating those that match ``delete_where`` as deletes."""
        base_paths, delta_paths = self._parts()
        delta_df = rows.selectExpr(
            "*", f"{delete_where} AS _deleted", f"{version.number} AS _version"
        )
        if not base_paths:
            self.replace(version, delta_df.filter("NOT _deleted").select(rows.columns))
        elif (part_type := self._next_part(base_paths, delta_paths)) == "delta":
            self._write(version, part_type, delta_df)
        else:
            changes_df = delta_df.unionByName(self._scan_deltas(delta_paths))
            compacted_df = (
                self._newest(changes_df)
                if part_type == "merged"
                else self._overlay(base_paths, changes_df)
            )
            self._write(version, part_type, compacted_df.orderBy(self.keys))

    def _scan_deltas(self, paths: list[str]) -> DataFrame:
        return self._scan(paths, "_deleted boolean", "_version int")

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(self.keys).orderBy(desc("_version"))
        ranked_df = changes_df.withColumn("_age", row_number().over(newest_first))
        return ranked_df.filter("_age = 1").drop("_age")

    def _overlay(self, base_paths: list[str], changes_df: DataFrame) -> DataFrame:
        base_df = self._scan(base_paths)
        unchanged_df = base_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        upserts_df = (
            self._newest(changes_df).filter("NOT _deleted").select(base_df.columns)
        )
        return upserts_df.unionByName(unchanged_df)
