"""Persisted species richness sketches, updated incrementally with each delivery of records."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.operators.estimates import (
    RICHNESS_SCHEMA,
    build_richness_sketches,
    estimate_species_richness,
)
from kinrank.sources.store import AppendOnlyTable, VersionedStore


class RichnessStore:
    """Stores one mergeable sketch per delivery, country and year, so records are read only once."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)
        self._summaries = AppendOnlyTable(self.store, "summaries", RICHNESS_SCHEMA)

    def add(self, delivery_id: str, occurrences: DataFrame) -> None:
        """Append sketches of the records, unless ``delivery_id`` has already been committed."""
        if self.store.latest(delivery_id) is None:
            with self.store.commit(delivery_id) as version:
                self._summaries.append(version, build_richness_sketches(occurrences))

    def estimates(self) -> DataFrame:
        return estimate_species_richness(self._summaries.read())
