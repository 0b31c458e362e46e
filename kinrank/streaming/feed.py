"""Streaming file sources backed by landing folders."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from kinrank.sources.textfiles import with_file_name, restore_files


@dataclass(frozen=True)
class Feed:
    """A landing folder with its rate limit and trigger settings.

    Attributes:
        folder: The folder where fully written files arrive.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all new files.
        interval: The processing-time trigger interval, such as ``"1 minute"``. If unset, the
            stream processes all available files and then stops, which suits scheduled runs.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def records(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream Parquet files with an explicit schema."""
        return self._reader(spark).schema(schema).parquet(self.folder)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream text files as rows of ``file_name`` and ``line_text``."""
        return with_file_name(self._reader(spark).text(self.folder))

    def writer(self, stream: DataFrame, output: str) -> DataStreamWriter:
        """Create a writer that uses this feed's trigger and checkpoints under ``output``."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{output}/_checkpoint"
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.files_per_batch:
            return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return spark.readStream


def backfill_records(df: DataFrame, folder: str, num_batches: int) -> Feed:
    """Write records as Parquet and return a feed of roughly ``num_batches`` micro-batches."""
    rows_per_file = math.ceil(df.count() / num_batches)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return _create_rate_limited_feed(df.sparkSession, folder, num_batches)


def backfill_lines(lines: DataFrame, folder: str, num_batches: int) -> Feed:
    """Write lines as text files and return a feed of roughly ``num_batches`` micro-batches."""
    restore_files(lines, folder, max_piece_lines=math.ceil(lines.count() / num_batches))
    return _create_rate_limited_feed(lines.sparkSession, folder, num_batches)


def _create_rate_limited_feed(
    spark: SparkSession, folder: str, num_batches: int
) -> Feed:
    num_files = len(spark.read.format("binaryFile").load(folder).inputFiles())
    return Feed(folder, files_per_batch=math.ceil(num_files / num_batches))
