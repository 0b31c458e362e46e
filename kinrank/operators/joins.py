"""Many-to-one joins that handle skewed keys.

Most lookup tables grow with the input, so their in-memory size is estimated before broadcasting.
Size on disk is a poor guide because repeated names compress well. Tables larger than
``spark.kinrank.broadcastBytes`` use a shuffle join, with hot keys salted across tasks.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from kinrank.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.kinrank.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

ROWS_PER_SPLIT_SETTING = "spark.kinrank.rowsPerSplit"
DEFAULT_ROWS_PER_SPLIT = 20_000

# Caps a key's salt buckets per shuffle partition. This is enough to distribute it evenly.
SPLITS_PER_PARTITION = 32

# Caps the broadcast list of hot keys (two numbers each). Keys beyond the cap are still joined
# in full, and each accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

BYTES_PER_FIELD = 16

# IDs that differ only in this many low bits share a range, roughly one Parquet page.
RANGE_BITS = 14
# Caps the size of a range predicate. No filter is applied if the IDs span more ranges.
MAX_RANGES = 256


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed in-memory size of each row, in bytes.

    Sums a fixed cost per column, the length of all string and binary data, and 8 bytes for each
    field nested in a struct or array element.
    """
    size_exprs = [str(BYTES_PER_FIELD * len(rows.columns))]
    for name, dtype in rows.dtypes:
        if "string" in dtype or "binary" in dtype:
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
        if dtype.startswith(("array", "struct")):
            element_count = (
                f"greatest(size(`{name}`), 0)" if dtype.startswith("array") else "1"
            )
            size_exprs.append(f"{8 * (dtype.count(':') + 1)} * {element_count}")
    return F.expr(" + ".join(size_exprs))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class LookupTable:
    """A materialized DataFrame with an upper bound on its size, reusable across lookups."""

    rows: DataFrame
    size: int
    totals: Row

    @classmethod
    def of(cls, rows: DataFrame, **totals: Column) -> "LookupTable":
        """Materialize ``rows``, then compute its size and any extra aggregates in one pass."""
        table = materialize(rows)
        aggregates = [expr.alias(name) for name, expr in totals.items()]
        # A single file was written by one task, so aggregate it in one task to avoid a shuffle.
        scan = table.coalesce(1) if len(table.inputFiles()) == 1 else table
        stats = scan.agg(
            F.sum(estimate_row_bytes(table)).alias("size"), *aggregates
        ).first()
        return cls(table, stats.size or 0, stats)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.rows.sparkSession)

    def view(self, *expressions: str) -> "LookupTable":
        """Return a projection of the table, optionally renaming columns."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


def lookup(
    rows: DataFrame,
    table: DataFrame | LookupTable,
    keys: list[str],
    how: str = "left",
    costly: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a table that has at most a few rows per key.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        costly: Whether ``rows`` is expensive to recompute and should be materialized if read twice.
        counted_in: A column of ``table`` holding an upper bound on each key's count in ``rows``.
            Allows hot keys to be detected without scanning ``rows``.
    """
    if isinstance(table, DataFrame):
        table = LookupTable.of(table)
    if table.fits_broadcast:
        return rows.join(broadcast(table.rows), keys, how)
    return salted_join(
        materialize(rows) if costly else rows, table.rows, keys, how, counted_in
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    ``rows`` is read twice, first to count its keys, unless the table's ``counted_in`` column
    provides those counts. Only table rows with hot keys are replicated. The salt is a hash of the
    row's content, so it is deterministic across task retries. Identical rows therefore get the
    same salt and should be pre-aggregated.
    """
    if rows.select(keys).dtypes != table.select(keys).dtypes:
        raise TypeError(
            f"The keys {keys} must have the same types on both sides, to hash alike"
        )
    key_hash = xxhash64(*keys)
    count_source, count_expr = (
        (table, F.sum(counted_in)) if counted_in else (rows, count("*"))
    )
    hot_keys = broadcast(_find_hot_keys(count_source, key_hash, count_expr))

    def with_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == col("_hot_key"), "left")
            .withColumn("_split", salt)
            .select(*df.columns, xxhash64(key_hash, "_split").alias("_salted"))
        )

    num_salts = F.expr("coalesce(_splits, 1)")
    salted_rows = with_salted_key(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated_table = with_salted_key(table, explode(sequence(lit(0), num_salts - 1)))
    # Put the salted hash first so the sorts rarely need to compare the original join keys.
    return salted_rows.join(
        replicated_table.hint("merge"), ["_salted", *keys], how
    ).drop("_salted")


def _find_hot_keys(rows: DataFrame, key_hash: Column, count_expr: Column) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets each needs."""
    spark = rows.sparkSession
    rows_per_split = int(
        spark.conf.get(ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT))
    )
    max_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    return (
        rows.groupBy(key_hash.alias("_hot_key"))
        .agg(count_expr.alias("size"))
        .filter(f"size > {rows_per_split}")
        .orderBy(desc("size"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot_key", f"least(ceil(size / {rows_per_split}), {max_splits}) AS _splits"
        )
    )


def repartition_by_key_prefix(
    rows: DataFrame, keys: list[str], depth: int
) -> DataFrame:
    """Repartition by the first ``depth`` keys, using a longer prefix for skewed groups.

    Adds ``part_depth`` (the prefix length used) and ``part`` (the prefix hash). Aggregations and
    windows keyed on ``part`` need no further shuffle. ``rows`` is read twice.
    """
    prefix_hashes = {
        prefix_len: xxhash64(*keys[:prefix_len])
        for prefix_len in range(depth, len(keys))
    }
    groups = rows.select(explode(array(*prefix_hashes.values())).alias("group"))
    hot_keys = broadcast(_find_hot_keys(groups, col("group"), count("*")))
    is_hot = col("_hot_key").isNotNull()
    keyed_rows = rows.withColumns(
        {"part": xxhash64(*keys), "part_depth": lit(len(keys))}
    )
    for prefix_len, key_hash in reversed(prefix_hashes.items()):
        keyed_rows = keyed_rows.join(
            hot_keys, key_hash == col("_hot_key"), "left"
        ).select(
            *rows.columns,
            when(is_hot, col("part")).otherwise(key_hash).alias("part"),
            when(is_hot, col("part_depth")).otherwise(prefix_len).alias("part_depth"),
        )
    # Later steps may multiply the rows, so Spark must not coalesce the partitions.
    return keyed_rows.repartition(get_shuffle_partitions(rows.sparkSession), "part")


def filter_by_keys(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join a large table to ``keys_df``. A small key set avoids shuffling the table."""
    return table.join(keys_df.select(keys).distinct(), keys, "left_semi")


def build_id_range_filter(ids_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all given IDs, for data skipping on ID-sorted Parquet."""
    range_bounds = ids_df.groupBy(shiftright(key, RANGE_BITS)).agg(
        F.min(key), F.max(key)
    )
    ranges = range_bounds.take(MAX_RANGES + 1)
    if len(ranges) > MAX_RANGES:
        return lit(True)
    conditions = (
        f"`{key}` >= {low}L AND `{key}` <= {high}L" for _, low, high in ranges
    )
    return F.expr(" OR ".join(conditions) or "false")
