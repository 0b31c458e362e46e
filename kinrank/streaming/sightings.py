"""Streaming jobs for sighting ingestion, species counts and the closest-relative search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from kinrank.operators.changes import diff_relatives
from kinrank.operators.deliveries import (
    MALFORMED_SCHEMA,
    get_valid_counts,
    get_malformed_lines,
    count_lines,
)
from kinrank.operators.relatives import RELATIVES_SCHEMA, closest_relative
from kinrank.operators.sightings import COUNTS_SCHEMA, drop_incomplete, species_counts
from kinrank.sources.store import KeyedTable, AppendOnlyTable, Version
from kinrank.sources.tables import OCCURRENCE_SCHEMA
from kinrank.streaming.base import StoredStream, Stream
from kinrank.streaming.feed import Feed
from kinrank.taxonomy import PATH, PATH_SCHEMA


class IngestStream(Stream):
    """Append complete sightings to a Parquet table using Spark's exactly-once file sink."""

    def start(self, feed: Feed) -> StreamingQuery:
        sightings = drop_incomplete(
            feed.records(self.spark, OCCURRENCE_SCHEMA)
        ).selectExpr("record_id", *PATH, "date(published_at) AS published_date")
        return feed.writer(sightings, self.root).format("parquet").start(self.root)

    def read(self) -> DataFrame:
        schema = f"record_id bigint, {PATH_SCHEMA}, published_date date"
        return self.spark.read.schema(schema).parquet(self.root)


class SpeciesCountStream(StoredStream):
    """Maintain running counts per path from sighting files, quarantining malformed lines.

    Each batch increments the affected stored counts and appends its malformed lines to a log, so
    the streaming query itself is stateless.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._counts = KeyedTable(self.store, "counts", COUNTS_SCHEMA, PATH)
        self._malformed = AppendOnlyTable(self.store, "malformed", MALFORMED_SCHEMA)

    def source(self, feed: Feed) -> DataFrame:
        return feed.lines(self.spark)

    def condense(self, batch: DataFrame) -> DataFrame:
        return count_lines(batch)

    def update(self, version: Version, batch: DataFrame) -> None:
        batch_counts = get_valid_counts(batch)
        grouped_counts = (
            self.read()
            .join(batch_counts, PATH, "left_semi")
            .unionByName(batch_counts)
            .groupBy(PATH)
        )
        self._counts.upsert(
            version, grouped_counts.agg(expr("sum(sightings) AS sightings"))
        )
        self._malformed.append(version, get_malformed_lines(batch))

    def read(self) -> DataFrame:
        return self._counts.read()

    def malformed(self) -> DataFrame:
        """Return malformed lines with their ``copies`` and the ``version`` that logged them."""
        return self._malformed.read()


class ClosestRelativeStream(StoredStream):
    """Update each path's closest relative after every batch of occurrence records.

    New sightings of one species can change the results for others, so each batch reruns the search.
    It runs on aggregated counts, so no record is read twice, and only changed rows are upserted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._relatives = KeyedTable(self.store, "relatives", RELATIVES_SCHEMA, PATH)

    def source(self, feed: Feed) -> DataFrame:
        return species_counts(feed.records(self.spark, OCCURRENCE_SCHEMA))

    def update(self, version: Version, batch: DataFrame) -> None:
        old_relatives = self.read()
        unchanged_counts = old_relatives.select(batch.columns).join(
            batch, PATH, "left_anti"
        )
        new_relatives = closest_relative(batch.unionByName(unchanged_counts))
        self._relatives.upsert(
            version, diff_relatives(old_relatives, new_relatives).select(*PATH, "new.*")
        )

    def read(self) -> DataFrame:
        return self._relatives.read()
