"""Single-pass writes partitioned by a low-cardinality column."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kinrank.sources.tables import create_empty_df

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that reaches this many partition values falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16


def create_partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer partitioned by the low-cardinality ``partition_column``.

    Each task keeps one file open per partition, avoiding Spark's default sort by partition value.
    This needs a session config, which is set on a cloned session so other writes are unaffected.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    # A union inherits the session of its left side, so this rebinds df to the cloned session.
    rebound_df = create_empty_df(cloned_session, df.schema.toDDL()).limit(0).union(df)
    return rebound_df.write.partitionBy(partition_column)
