"""Process the change data capture (CDC) feed that follows a snapshot.

For each record, the latest change by ``changed_at`` and then ``change_id`` wins, regardless of
arrival order, and any change supersedes the snapshot. A ``delete`` removes the record; every other
change type is an upsert that sets all seven ranks.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    greatest,
    lead,
    lit,
    percentile_approx,
    struct,
)

from kinrank.operators.graphs import connected_components
from kinrank.operators.joins import lookup, filter_by_keys
from kinrank.operators.ranking import SlicedWindow
from kinrank.operators.relatives import MATCH_COLUMNS
from kinrank.operators.sightings import drop_incomplete
from kinrank.sources.scratch import materialize
from kinrank.taxonomy import PATH

# The state of a stored record. Column order matters: as a struct, the latest state sorts highest.
# A deleted record is kept as a tombstone with null ranks, so an older change cannot restore it.
STATE_COLUMNS = ["changed_at", "last_change_id", "is_deleted", *PATH]


def snapshot_to_states(occurrences: DataFrame) -> DataFrame:
    """Convert each snapshot record to ``record_id`` and ``STATE_COLUMNS``."""
    return occurrences.selectExpr(
        "record_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS last_change_id",
        "false AS is_deleted",
        *PATH,
    )


def get_change_states(changes: DataFrame) -> DataFrame:
    """Return the record state that each change produces, with the date it was received."""
    return changes.selectExpr(
        "record_id",
        "changed_at",
        "change_id AS last_change_id",
        "change_type = 'delete' AS is_deleted",
        *(f"if(change_type = 'delete', NULL, {rank}) AS {rank}" for rank in PATH),
        "date(received_at) AS received_date",
    )


def apply_changes(occurrences: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return the id and path of every remaining record."""
    latest_state = F.max(struct(*STATE_COLUMNS)).alias("winner")
    latest_states = materialize(
        get_change_states(changes).groupBy("record_id").agg(latest_state)
    )
    upserts = latest_states.select("record_id", "winner.*").filter("NOT is_deleted")
    unchanged = occurrences.join(latest_states, "record_id", "left_anti").select(
        "record_id", *PATH
    )
    return unchanged.union(upserts.select(unchanged.columns))


def split_by_received_time(changes: DataFrame, max_batches: int) -> Iterator[DataFrame]:
    """Split a backlog into at most ``max_batches`` batches of roughly equal size, oldest first.

    Changes with the same ``received_at`` stay in the same batch.
    """
    if max_batches > 1:
        cutoffs = percentile_approx(
            "received_at", [i / max_batches for i in range(max_batches)]
        )
        boundaries = (
            changes.agg(array_distinct(cutoffs).cast("array<string>")).first()[0] or []
        )
        for boundary in boundaries[1:]:
            is_earlier = col("received_at") < lit(boundary).cast("timestamp_ntz")
            yield changes.filter(is_earlier)
            changes = changes.filter(~is_earlier)
    yield changes


def compute_record_transitions(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the daily state transitions that a batch of changes causes in the stored records.

    Changes are first deduplicated to the latest per record and day, so frequently updated records
    do not cause skew. Duplicate, replayed and superseded changes produce no rows.

    Returns:
        ``record_id``, ``received_date``, the states ``before`` (null for a new record) and
        ``after`` that day, and ``is_last``, which marks the record's final transition.
    """
    daily_states = materialize(
        get_change_states(changes)
        .groupBy("record_id", "received_date")
        .agg(F.max(struct(*STATE_COLUMNS)).alias("after"))
    )
    stored_states = filter_by_keys(records, daily_states, ["record_id"]).select(
        "record_id", struct(*STATE_COLUMNS).alias("stored")
    )
    by_record = Window.partitionBy("record_id")
    preceding_days = by_record.orderBy("received_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_states.join(stored_states, "record_id", "left")
        .withColumn("before", greatest("stored", F.max("after").over(preceding_days)))
        .filter("before IS NULL OR after > before")
        .withColumn(
            "is_last", col("received_date") == F.max("received_date").over(by_record)
        )
        .drop("stored")
    )


def compute_count_deltas(transitions: DataFrame) -> DataFrame:
    """Compute the net ``change`` in sightings per ``received_date`` and path, omitting zeros."""
    deltas = transitions.selectExpr(
        "received_date", "stack(2, before, -1, after, 1) AS (state, change)"
    )
    return (
        drop_incomplete(deltas.select("received_date", "state.*", "change"))
        .groupBy("received_date", *PATH)
        .agg(expr("sum(change) AS change"))
        .filter("change != 0")
    )


def moved_counts(counts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return each count before and after every day it changed; ``is_last`` marks the last day."""
    deltas = materialize(compute_count_deltas(transitions))
    by_day = Window.partitionBy(PATH).orderBy("received_date")
    running_total = expr("coalesce(sightings, 0)") + F.sum("change").over(by_day)
    return deltas.join(filter_by_keys(counts, deltas, PATH), PATH, "left").select(
        "received_date",
        *PATH,
        (running_total - col("change")).alias("sightings_before"),
        running_total.alias("sightings_after"),
        lead("received_date").over(by_day).isNull().alias("is_last"),
    )


def apply_count_deltas(counts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return all counts, updated incrementally from the transitions without recounting records."""
    return (
        counts.select(*PATH, "sightings")
        .unionByName(
            compute_count_deltas(transitions).selectExpr(*PATH, "change AS sightings")
        )
        .groupBy(PATH)
        .agg(expr("sum(sightings) AS sightings"))
        .filter("sightings > 0")
    )


def diff_relatives(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return paths that differ between two searches, with nullable ``old`` and ``new`` structs."""
    values = struct("sightings", *MATCH_COLUMNS)
    return (
        old.select(*PATH, values.alias("old"))
        .join(new.select(*PATH, values.alias("new")), PATH, "full")
        .filter("old IS DISTINCT FROM new")
    )


def filter_changed_matches(diff: DataFrame) -> DataFrame:
    """Return added, removed and changed matches, ignoring changes to only the path's own count."""

    def get_match(side: str) -> Column:
        return col(side).dropFields("sightings")

    return diff.filter(~get_match("old").eqNullSafe(get_match("new"))).selectExpr(
        *PATH,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS difference""",
        *(
            f"{side}.{field} AS {side}_{suffix}"
            for side in ("old", "new")
            for field, suffix in [
                ("relative_species", "relative"),
                ("shared_rank", "rank"),
                ("relative_sightings", "relative_sightings"),
            ]
        ),
    )


def build_identification_history(
    occurrences: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version.

    A version is a continuous period in which a record exists with the same ranks. ``valid_from``
    is null for the snapshot version and ``valid_to`` is null for the current version. Records
    without changes, the vast majority, skip the sort entirely.
    """
    snapshot = snapshot_to_states(occurrences)
    changed_ids = materialize(changes.select("record_id").distinct())
    events = (
        get_change_states(changes)
        .drop("received_date")
        .distinct()
        .unionByName(snapshot.join(changed_ids, "record_id", "left_semi"))
        .withColumn("state", struct("is_deleted", *PATH))
        .drop("is_deleted", *PATH)
    )
    window = SlicedWindow(["record_id"], ["changed_at", "last_change_id"])
    transitions = materialize(
        window.with_previous(window.slice(events), "state", into="previous")
        .filter("coalesce(state != previous, NOT state.is_deleted)")
        .drop("previous")
    )
    numbered = window.with_running_sum(
        transitions, expr("int(NOT state.is_deleted)"), into="number"
    )
    versions = (
        window.with_next(numbered, "changed_at", into="valid_to")
        .filter("NOT state.is_deleted")
        .selectExpr(
            "record_id",
            "int(number) AS version_no",
            *(f"state.{rank}" for rank in PATH),
            "changed_at AS valid_from",
            "valid_to",
        )
    )
    unchanged = snapshot.join(changed_ids, "record_id", "left_anti")
    unchanged = unchanged.selectExpr("record_id", "1 AS version_no", *PATH)
    return versions.unionByName(unchanged, allowMissingColumns=True)


def get_records_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, to reproduce point-in-time counts and relatives."""
    ts = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    return history.filter(
        f"coalesce(valid_from <= {ts}, true) AND coalesce({ts} < valid_to, true)"
    )


def confusion_groups(occurrences: DataFrame, changes: DataFrame) -> DataFrame:
    """Group species names into connected components, using re-identifications as edges."""
    revisions = materialize(
        changes.filter("change_type != 'delete'")
        .selectExpr("record_id", "species AS revised")
        .distinct()
    )
    originals = filter_by_keys(
        occurrences.select("record_id", "species"), revisions, ["record_id"]
    )
    edges = materialize(
        lookup(revisions, originals, ["record_id"], "inner")
        .filter("species != revised")
        .selectExpr("stack(2, species, revised, revised, species) AS (node, neighbour)")
        .distinct()
    )
    degrees = edges.groupBy("node").agg(expr("count(*) AS linked_names"))
    nodes = materialize(connected_components(edges).join(degrees, "node"))
    groups = nodes.groupBy("component").agg(
        expr("min(node) AS group_name"), expr("count(*) AS group_size")
    )
    return lookup(nodes, groups, ["component"]).selectExpr(
        "node AS species", "group_name", "group_size", "linked_names"
    )
