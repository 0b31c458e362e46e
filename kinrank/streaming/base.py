"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.sources.store import VersionedStore, Version
from kinrank.streaming.feed import Feed


class Stream(ABC):
    """A job that consumes a feed and stores its output and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def start(self, feed: Feed) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the stream runs."""

    def run(self, feed: Feed) -> DataFrame:
        """Run until the query terminates, and return the result."""
        self.start(feed).awaitTermination()
        return self.read()


class StoredStream(Stream):
    """A stream that commits each micro-batch to a versioned store exactly once.

    On restart, Spark replays the in-flight batch with the same files and batch id. If that batch
    was already committed, the commit is skipped; otherwise, no output from the earlier attempt is
    visible. No stream sets a watermark because records can arrive decades late and must not be
    dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = VersionedStore(spark, root)

    @abstractmethod
    def source(self, feed: Feed) -> DataFrame:
        """Build the streaming DataFrame from the feed."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to what :meth:`update` needs, unless the source has done so already."""
        return batch

    @abstractmethod
    def update(self, version: Version, batch: DataFrame) -> None:
        """Apply one reduced and materialized batch to a new store version."""

    def start(self, feed: Feed) -> StreamingQuery:
        writer = feed.writer(self.source(feed), self.root).outputMode(self.output_mode)
        return writer.foreachBatch(self._commit).start()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # A replayed batch must still be computed, because that is when Spark commits its state.
            # Reading with the outer session restores adaptive query execution, which streams lack.
            reduced_batch = materialize(self.condense(batch), read_with=self.spark)
            label = f"batch-{batch_id}"
            latest_version = self.store.latest()
            if latest_version is None or latest_version.label != label:
                with self.store.commit(label) as version:
                    self.update(version, reduced_batch)
