"""Streaming reports that late data may revise: top species, first records, re-identifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from kinrank.functions.lineage import (
    first_matching_depth,
    lineage_array,
    rank_depth,
    rank_label,
)
from kinrank.operators.joins import build_id_range_filter, lookup, filter_by_keys
from kinrank.operators.sightings import drop_incomplete
from kinrank.sources.scratch import materialize
from kinrank.sources.store import KeyedTable, AppendOnlyTable, Version
from kinrank.sources.tables import CHANGE_SCHEMA, OCCURRENCE_SCHEMA
from kinrank.streaming.base import StoredStream
from kinrank.streaming.feed import Feed
from kinrank.taxonomy import PATH, PATH_SCHEMA, RANKS

LATE_AFTER_HOURS = 720


class TopSpeciesPerGenusStream(StoredStream):
    """Track the most sighted species per genus and observation month.

    The state store holds a count per species, plus a genus total under a null species. Counts only
    increase, so a month's top species is either the stored one or one updated in the current batch.
    """

    output_mode = "update"
    keys = [*RANKS, "event_month"]
    schema = (
        ", ".join(f"{rank} string" for rank in RANKS)
        + ", event_month date, sightings bigint, "
        "top_species string, top_sightings bigint, late_sightings bigint"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._leaders = KeyedTable(self.store, "leaders", self.schema, self.keys)

    def source(self, feed: Feed) -> DataFrame:
        return (
            drop_incomplete(
                feed.records(self.spark, OCCURRENCE_SCHEMA), [*PATH, "event_time"]
            )
            .selectExpr(
                *RANKS,
                "trunc(date(event_time), 'month') AS event_month",
                "explode(array(species, NULL)) AS species",
                f"published_at > event_time + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
            )
            .groupBy(*self.keys, "species")
            .agg(expr("count(*) AS total"), expr("count_if(is_late) AS late"))
        )

    def update(self, version: Version, batch: DataFrame) -> None:
        stored_top_species = filter_by_keys(self.read(), batch, self.keys).selectExpr(
            *self.keys, "top_species AS species", "top_sightings AS total", "0L AS late"
        )
        top_species_expr = "min(struct(-total AS minus_total, species)) FILTER (WHERE species IS NOT NULL)"
        monthly_stats = (
            batch.unionByName(stored_top_species)
            .groupBy(self.keys)
            .agg(
                expr("max(total) AS sightings"),
                expr(f"({top_species_expr}).species AS top_species"),
                expr(f"-({top_species_expr}).minus_total AS top_sightings"),
                expr("max(late) AS late_sightings"),
            )
        )
        self._leaders.upsert(version, monthly_stats)

    def read(self) -> DataFrame:
        return self._leaders.read()


class FirstRecordStream(StoredStream):
    """Track the first record per country and path, and the highest rank at which it was new there.

    A late-arriving record can become the first of its path or of a higher taxon. A stored record
    can only lose that status, so it is re-evaluated only at the ranks where it is still first.
    """

    keys = ["country_code", *PATH]
    schema = (
        f"country_code string, {PATH_SCHEMA}, record_id bigint, published_at timestamp_ntz, "
        "new_rank string"
    )
    _order = "struct(published_at, record_id)"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._firsts = KeyedTable(self.store, "first_records", self.schema, self.keys)

    def source(self, feed: Feed) -> DataFrame:
        return drop_incomplete(feed.records(self.spark, OCCURRENCE_SCHEMA), self.keys)

    def condense(self, batch: DataFrame) -> DataFrame:
        earliest = batch.groupBy(self.keys).agg(expr(f"min({self._order}) AS first"))
        return earliest.select(*self.keys, "first.record_id", "first.published_at")

    def update(self, version: Version, batch: DataFrame) -> None:
        stored = self.read()
        existing = filter_by_keys(stored, batch, self.keys).selectExpr(
            *self.keys, f"{self._order} AS known"
        )
        new_first_records = (
            batch.join(existing, self.keys, "left")
            .filter(f"known IS NULL OR {self._order} < known")
            .drop("known")
        )
        new_first_records = materialize(new_first_records)
        stored_candidates = stored.filter("new_rank != 'species'").join(
            new_first_records, self.keys, "left_anti"
        )
        candidates = materialize(
            stored_candidates.unionByName(new_first_records, allowMissingColumns=True)
        )
        updates = (
            candidates.join(self._titles(candidates), "record_id", "left")
            .withColumn("title", rank_label(coalesce("depth", lit(len(PATH)))))
            .filter("title IS DISTINCT FROM new_rank")
            .selectExpr(*new_first_records.columns, "title AS new_rank")
        )
        self._firsts.upsert(version, updates)

    def read(self) -> DataFrame:
        return self._firsts.read()

    def _titles(self, candidates: DataFrame) -> DataFrame:
        """Return the minimum ``depth`` above species, if any, at which each record is first."""
        eligible_depths = sequence(
            coalesce(rank_depth("new_rank"), lit(1)), lit(len(RANKS))
        )
        return (
            candidates.withColumn("depth", explode(eligible_depths))
            .groupBy(
                "country_code", "depth", F.slice(lineage_array(RANKS), 1, col("depth"))
            )
            .agg(expr(f"min({self._order}).record_id AS record_id"))
            .groupBy("record_id")
            .agg(expr("min(depth) AS depth"))
        )


class ReidentificationStream(StoredStream):
    """Count daily changes by their effect on a record's snapshot classification.

    Each change is logged once with its ``effect``, and later batches are deduplicated against that
    log. Unlike streaming ``dropDuplicates``, this allows map-side deduplication before the shuffle.
    Each batch reads only the relevant id ranges from the log and the snapshot.
    """

    keys = ["change_date", "effect"]

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame):
        super().__init__(spark, root)
        self._snapshot = snapshot.select(
            "record_id", lineage_array(PATH).alias("original")
        )
        key_schema = "change_date date, effect string"
        self._seen = AppendOnlyTable(
            self.store, "changes", f"{key_schema}, change_id bigint, record_id bigint"
        )
        self._totals = KeyedTable(
            self.store,
            "totals",
            f"{key_schema}, change_count bigint, record_count bigint",
            self.keys,
        )

    def source(self, feed: Feed) -> DataFrame:
        return feed.records(self.spark, CHANGE_SCHEMA)

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.drop("received_at").distinct()

    def update(self, version: Version, batch: DataFrame) -> None:
        change_log = self._seen.read()
        record_id_filter = build_id_range_filter(batch, "record_id")
        duplicates = filter_by_keys(
            change_log.filter(build_id_range_filter(batch, "change_id")),
            batch,
            ["change_id"],
        )
        new_changes = batch.join(duplicates, "change_id", "left_anti")
        originals = filter_by_keys(
            self._snapshot.filter(record_id_filter), batch, ["record_id"]
        )
        classified_changes = materialize(
            _classify_changes(new_changes, originals).sortWithinPartitions("record_id")
        )
        totals = (
            self._additions(classified_changes, change_log.filter(record_id_filter))
            .unionByName(self.read())
            .groupBy(self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("change_count", "record_count"))
            )
        )
        self._seen.append(version, classified_changes)
        self._totals.replace(version, totals)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _additions(
        self, classified_changes: DataFrame, change_log: DataFrame
    ) -> DataFrame:
        """Compute increments to the totals, counting each record once per day and effect."""
        record_keys = [*self.keys, "record_id"]
        already_counted = filter_by_keys(
            change_log.select(record_keys).distinct(), classified_changes, record_keys
        )
        return (
            classified_changes.groupBy(record_keys)
            .agg(expr("count(*) AS change_count"))
            .join(
                already_counted.withColumn("is_counted", lit(True)), record_keys, "left"
            )
            .selectExpr(
                *self.keys, "change_count", "if(is_counted, 0L, 1L) AS record_count"
            )
        )


def _classify_changes(changes: DataFrame, originals: DataFrame) -> DataFrame:
    """Label each change with its date and its ``effect`` on the record's ``original`` path."""
    rank_mismatches = (
        expr(f"NOT {rank} <=> original[{index}]") for index, rank in enumerate(PATH)
    )
    effect = (
        when(col("change_type") == "delete", "deleted")
        .when(col("original").isNull(), "new_record")
        .otherwise(
            coalesce(
                rank_label(first_matching_depth(rank_mismatches)), lit("unchanged")
            )
        )
    )
    return (
        lookup(changes, originals, ["record_id"], costly=True)
        .withColumns({"change_date": to_date("changed_at"), "effect": effect})
        .select("change_date", "effect", "change_id", "record_id")
    )
