"""Publish output to a stable path that any reader can use, replacing it on each rerun.

New output is staged next to the target directory and renamed into place once complete, so a
failed run leaves the previous output intact. Replaced output is archived, never deleted::

    <parent>/<name>/part-...                                current output
    <parent>/_<name>.versions/<time>-replaced/part-...      previous output; owner manages retention

The swap is not atomic: the target is missing between the two renames, and object stores rename
by copying. Only one job at a time should publish to a given path.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from kinrank.sources import filesystem

MARKER = "_PUBLISHED"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``path`` if the block succeeds.

    Raises:
        FileExistsError: If ``path`` is non-empty and has no ``_PUBLISHED`` marker.
    """
    path = filesystem.qualify_path(spark, path)
    if not filesystem.is_missing_or_empty(spark, path) and not filesystem.exists(
        spark, f"{path}/{MARKER}"
    ):
        raise FileExistsError(
            f"{path} exists, and is not an earlier output that may be replaced"
        )
    parent, _, name = path.rpartition("/")
    version_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    version_prefix = f"{parent}/_{name}.versions/{version_id}"
    yield f"{version_prefix}-new"
    filesystem.create_marker(spark, f"{version_prefix}-new/{MARKER}")
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{version_prefix}-replaced")
    filesystem.rename(spark, f"{version_prefix}-new", path)
