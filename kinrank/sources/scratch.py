"""Intermediate results, kept on the shared storage that ``spark.checkpoint.dir`` names.

They are written as Parquet tables rather than cached. A table outlives any executor, cuts the
lineage, lets later reads prune columns, and gives the optimizer a measured size where it would
otherwise compound estimates from one loop pass to the next.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from kinrank.sources.filesystem import resolve_hadoop_path
from kinrank.sources.routing import create_partitioned_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()
_scoped_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage.

    Falls back to Spark's temporary directory only in local mode, since that directory is not
    shared between cluster nodes. Does not modify the session config.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        default_tmp_dir = spark._jvm.System.getProperty("java.io.tmpdir")
        shared_dir = spark.conf.get("spark.local.dir", default_tmp_dir).partition(",")[
            0
        ]
    return f"{shared_dir.rstrip('/')}/kinrank-{sc.applicationId}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    path = f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append((spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Use this for work that writes its results elsewhere, such as a job or a streaming micro-batch.
    Directories created outside any scope are kept, as a returned DataFrame may still read them.
    """
    scoped_paths: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for spark, path in scoped_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back for reuse. Calling this on the result is a no-op.

    Args:
        read_with: Session used to read the result. Defaults to the session of ``df``.
    """
    if df in _materialized:
        return df
    spark = read_with or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``df`` partitioned by the low-cardinality ``partition_column``.

    Downstream filters on that column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    create_partitioned_writer(df, partition_column).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope_paths = _scoped_scratch_paths.get([])
        with scratch_scope():
            result_df = materialize(build(*args, **kwargs).select("*"))
            outer_scope_paths.append(_scoped_scratch_paths.get().pop())
        return result_df

    return wrapper
