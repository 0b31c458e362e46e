"""Tables initialized from a snapshot and updated incrementally from a change feed.

Each batch is one commit, so the records and their derived tables are updated atomically. A change
is applied only if it supersedes the stored record. This makes the calls idempotent and safe to
retry after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinrank.operators import changes as feed
from kinrank.operators.joins import build_id_range_filter
from kinrank.operators.relatives import RELATIVES_SCHEMA, closest_relative
from kinrank.operators.sightings import COUNTS_SCHEMA, species_counts
from kinrank.sources.publishing import publishing
from kinrank.sources.scratch import materialize, scratch_scope
from kinrank.sources.store import KeyedTable, AppendOnlyTable, VersionedStore, Version
from kinrank.taxonomy import PATH, PATH_SCHEMA

RECORD_SCHEMA = (
    "record_id bigint, changed_at timestamp_ntz, last_change_id bigint, is_deleted boolean, "
    + PATH_SCHEMA
)
COUNT_CHANGE_SCHEMA = f"received_date date, {PATH_SCHEMA}, sightings_before bigint, sightings_after bigint"
REVISION_SCHEMA = (
    f"{PATH_SCHEMA}, difference string, "
    "old_relative string, old_rank string, old_relative_sightings bigint, "
    "new_relative string, new_rank string, new_relative_sightings bigint"
)


class RecordStore:
    """Stores every record with its current classification."""

    _needs_old_paths = False

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)
        self._records = KeyedTable(self.store, "records", RECORD_SCHEMA, ["record_id"])

    @scratch_scope()
    def load(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot, unless the store is already initialized."""
        if self.store.latest() is None:
            with self.store.commit("snapshot") as version:
                self._write_snapshot(version, snapshot)

    @scratch_scope()
    def merge(self, changes: DataFrame) -> int:
        """Apply one batch of changes and return the number of records changed."""
        if self.store.latest() is None:
            raise RuntimeError(
                f"Load a snapshot into {self.store.root} before merging changes"
            )
        transitions = materialize(
            feed.compute_record_transitions(self._compared_records(changes), changes)
        )
        if changed_count := transitions.filter("is_last").count():
            with self.store.commit("changes") as version:
                self._write_moves(version, transitions)
        return changed_count

    def catch_up(
        self, snapshot: DataFrame, changes: DataFrame, batches: int = 1
    ) -> int:
        """Load the snapshot if needed, then merge a backlog of changes in arrival order."""
        self.load(snapshot)
        return sum(
            self.merge(batch) for batch in feed.split_by_received_time(changes, batches)
        )

    def records(self) -> DataFrame:
        """Return the non-deleted records, each with the id of its last applied change."""
        active_df = self._records.read().filter("NOT is_deleted")
        return active_df.select("record_id", *PATH, "last_change_id")

    def _compared_records(self, changes: DataFrame) -> DataFrame:
        """Read the stored records that a batch must be compared against.

        Any change supersedes the snapshot, so Parquet statistics can skip the whole snapshot
        unless a record's previous path is needed. In that case the snapshot is stored sorted by
        id, and the scan is pruned to the id ranges in the batch.
        """
        if self._needs_old_paths:
            return self._records.read().filter(
                build_id_range_filter(changes, "record_id")
            )
        return self._records.read().filter("last_change_id IS NOT NULL")

    def _write_snapshot(self, version: Version, snapshot: DataFrame) -> None:
        records = snapshot.orderBy("record_id") if self._needs_old_paths else snapshot
        self._records.replace(version, feed.snapshot_to_states(records))

    def _write_moves(self, version: Version, transitions: DataFrame) -> None:
        self._records.upsert(
            version, transitions.filter("is_last").select("record_id", "after.*")
        )


class CountStore(RecordStore):
    """Stores the records, their counts per path, and a log of daily count changes."""

    _needs_old_paths = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._counts = KeyedTable(self.store, "counts", COUNTS_SCHEMA, PATH)
        self._log = AppendOnlyTable(self.store, "moved_counts", COUNT_CHANGE_SCHEMA)

    def counts(self) -> DataFrame:
        return self._counts.read()

    def moved_counts(self) -> DataFrame:
        """Return one row per day and path whose count changed, aggregated across batches."""
        return (
            self._log.read()
            .groupBy("received_date", *PATH)
            .agg(
                expr("min_by(sightings_before, version) AS sightings_before"),
                expr("max_by(sightings_after, version) AS sightings_after"),
            )
            .filter("sightings_before != sightings_after")
        )

    def _write_snapshot(self, version: Version, snapshot: DataFrame) -> None:
        super()._write_snapshot(version, snapshot)
        self._counts.replace(version, species_counts(snapshot))

    def _write_moves(self, version: Version, transitions: DataFrame) -> None:
        super()._write_moves(version, transitions)
        count_changes = materialize(feed.moved_counts(self.counts(), transitions))
        latest_counts = count_changes.filter("is_last").selectExpr(
            *PATH, "sightings_after AS sightings"
        )
        self._counts.upsert(version, latest_counts, delete_where="sightings = 0")
        self._log.append(version, count_changes.drop("is_last"))


class RelativeStore(RecordStore):
    """Stores the records, each path's closest relative, and a log of match revisions.

    A single count change can affect the matches of a whole kingdom, so each batch reruns the
    search. It uses the incrementally updated counts instead of recounting the records.
    """

    _needs_old_paths = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._relatives = KeyedTable(self.store, "relatives", RELATIVES_SCHEMA, PATH)
        self._log = AppendOnlyTable(self.store, "revisions", REVISION_SCHEMA)

    def relatives(self) -> DataFrame:
        return self._relatives.read()

    def revisions(self) -> DataFrame:
        """Return the added, removed and changed matches, each with its commit ``version``."""
        return self._log.read()

    def _write_snapshot(self, version: Version, snapshot: DataFrame) -> None:
        super()._write_snapshot(version, snapshot)
        self._relatives.replace(version, closest_relative(species_counts(snapshot)))

    def _write_moves(self, version: Version, transitions: DataFrame) -> None:
        super()._write_moves(version, transitions)
        old_relatives = self.relatives()
        new_relatives = closest_relative(
            feed.apply_count_deltas(old_relatives, transitions)
        )
        diff_df = materialize(feed.diff_relatives(old_relatives, new_relatives))
        self._relatives.upsert(
            version, diff_df.select(*PATH, "new.*"), delete_where="sightings IS NULL"
        )
        self._log.append(version, feed.filter_changed_matches(diff_df))


@scratch_scope()
def publish_history(
    occurrences: DataFrame, changes: DataFrame, output: str
) -> DataFrame:
    """Publish each record's classification history and return the written table."""
    spark = occurrences.sparkSession
    history = feed.build_identification_history(occurrences, changes)
    with publishing(spark, output) as staging_dir:
        history.write.parquet(staging_dir)
    return spark.read.schema(history.schema).parquet(output)
