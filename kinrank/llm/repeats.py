"""Exact substring deduplication with a depth-limited radix sort of all suffixes.

The first pass of the sort is a Spark shuffle that buckets runs of windows by anchor (see
:mod:`kinrank.llm.radix`). This pass shuffles only positions. Most runs land in singleton buckets
and need no further work; the rest are joined with their bytes, and tasks run the remaining passes
per bucket. Windows are always compared by their bytes, never by hash alone.

A skewed bucket that is too large for one task, e.g. from a passage shared by millions of pages, is
repartitioned by a longer anchor. Identical runs are deduplicated before each bucketing round.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, lit, struct

from kinrank.llm import radix
from kinrank.llm.blocks import (
    Batches,
    split_by_size,
    group_start_mask,
    range_indices,
    concat_ranges,
    iter_text_blocks,
    rebatch_by_group,
)
from kinrank.llm.documents import (
    join_by_document_key,
    select_keyed_texts,
    text_bytes,
    column_sql_type,
)
from kinrank.llm.spans import merge_spans, splice
from kinrank.operators.joins import salted_join, get_shuffle_partitions
from kinrank.sources.scratch import keeps_only_result, materialize

# Long enough that an anchor rarely recurs by chance, but short enough to produce long runs.
FIRST_ANCHOR_BYTES = 64
# In each bucketing round, the part of a window outside its anchor shrinks by this factor.
SLACK_DIVISOR = 8

BLOCK_BYTES = 2**16
BLOCK_RUNS = 512


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 400, bucket_runs: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Duplicates are detected on the original input and never cross document boundaries. Null texts
    are treated as empty, texts shorter than ``length`` are unchanged, and duplicate rows count as
    separate occurrences.

    Args:
        bucket_runs: Maximum number of runs a task sorts per anchor. Does not affect the result.

    Returns:
        The documents with ``removed``, the maximal removed byte spans, and ``kept``, the
        remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character.
    """
    with_spans = join_by_document_key(
        documents, repeated_spans(documents, length, bucket_runs)
    )
    return with_spans.withColumn("removed", coalesce("removed", array())).withColumn(
        "kept", splice(text_bytes(), col("removed"))
    )


@keeps_only_result
def repeated_spans(documents: DataFrame, length: int, bucket_runs: int) -> DataFrame:
    """Return the ``key`` and ``removed`` spans of each document containing a duplicate window."""
    if length < 1 or bucket_runs < 2:
        raise ValueError("length must be at least 1 and bucket_runs at least 2")
    texts = select_keyed_texts(documents).filter(F.length("text") >= length)
    pieces = texts.withColumn("start", lit(0))
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    span_dfs = []
    for iteration in count():
        gram = length - max(length - FIRST_ANCHOR_BYTES, 0) // SLACK_DIVISOR**iteration
        split_pieces = partial(
            _split_pieces_into_runs,
            length=length,
            gram=gram,
            seed=iteration,
            with_text=iteration > 0,
        )
        runs = materialize(pieces.mapInArrow(split_pieces, _run_schema(texts)))
        span_dfs.append(runs.filter("is_repeated").select("key", "start", "end"))

        candidates = _filter_shared_buckets(
            runs.filter("anchor IS NOT NULL").drop("is_repeated")
        )
        candidates = materialize(
            candidates if iteration else _join_run_text(candidates.drop("text"), texts)
        )
        is_oversized = col("bucket_size") > bucket_runs
        buckets = candidates.filter(~is_oversized).repartition(num_partitions, "anchor")
        sort_buckets = partial(_sort_buckets, length=length)
        span_dfs.append(
            buckets.sortWithinPartitions("anchor").mapInArrow(
                sort_buckets, span_dfs[0].schema
            )
        )

        oversized = candidates.filter(is_oversized)
        if oversized.isEmpty():
            return merge_spans(reduce(DataFrame.union, span_dfs), "removed")
        salt = expr(
            f"pmod(xxhash64({iteration}, key, start), ceil(bucket_size / {bucket_runs}))"
        )
        pieces = oversized.repartition(
            num_partitions, "anchor", salt
        ).sortWithinPartitions("anchor")


def _run_schema(texts: DataFrame) -> str:
    """Return the schema for runs, each covering bytes ``[start, end)``.

    Runs with a null anchor need no sorting.
    """
    return (
        f"key {column_sql_type(texts, 'key')}, start int, end int, is_repeated boolean, "
        "anchor long, lead int, text binary"
    )


def _filter_shared_buckets(runs: DataFrame) -> DataFrame:
    bucket_sizes = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return salted_join(runs, bucket_sizes, ["anchor"], "inner")


def _join_run_text(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each run with its bytes, grouping runs by key first so each text is copied only once."""
    fields = [column for column in runs.columns if column != "key"]
    runs_by_key = runs.groupBy("key").agg(collect_set(struct(*fields)).alias("runs"))
    schema = runs.select("key", *fields, lit(None).cast("binary").alias("text")).schema
    return texts.join(runs_by_key, "key").mapInArrow(_slice_texts, schema)


def _slice_texts(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, 16 * BLOCK_BYTES):
        runs = pa.RecordBatch.from_struct_array(block["runs"].flatten())
        row_idx = range_indices(pc.list_value_length(block["runs"]).to_numpy())
        texts = block["text"].to_pylist()
        bounds = zip(
            row_idx.tolist(), runs["start"].to_pylist(), runs["end"].to_pylist()
        )
        run_texts = pa.array(
            [texts[row][start:end] for row, start, end in bounds], pa.binary()
        )
        yield runs.add_column(0, "key", block["key"].take(row_idx)).append_column(
            "text", run_texts
        )


def _split_pieces_into_runs(
    batches: Batches, length: int, gram: int, seed: int, with_text: bool
) -> Batches:
    """Split document pieces into runs. Among identical runs in a batch, only one keeps its anchor."""
    for block in iter_text_blocks(batches, 16 * BLOCK_BYTES):
        for row_idx, offsets, chunks in _iter_chunks(block["text"].to_pylist(), length):
            data, sizes = b"".join(chunks), np.array([len(chunk) for chunk in chunks])
            chunk_ends = np.cumsum(sizes)
            runs = radix.split_into_runs(data, chunk_ends, length, gram, seed)
            chunk = np.searchsorted(chunk_ends, runs.first, side="right")
            base_offsets = (
                block["start"].to_numpy()[row_idx] + offsets - (chunk_ends - sizes)
            )
            start = runs.first + base_offsets[chunk]
            run_sizes = runs.windows + length - 1
            bounds = zip(runs.first.tolist(), (runs.first + run_sizes).tolist())
            run_texts = pa.array([data[low:high] for low, high in bounds], pa.binary())
            is_first, is_repeated = _flag_duplicates(run_texts)
            yield pa.record_batch(
                {
                    "key": block["key"].take(row_idx[chunk]),
                    "start": start.astype(np.int32),
                    "end": (start + run_sizes).astype(np.int32),
                    "is_repeated": is_repeated,
                    "anchor": pa.array(runs.anchor, mask=~is_first),
                    "lead": runs.lead.astype(np.int32),
                    "text": pc.if_else(is_first & with_text, run_texts, None),
                }
            )


def _iter_chunks(
    texts: list[bytes], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Yield blocks of chunks with row indices and offsets. Each window is in exactly one chunk."""
    window_counts = np.array([len(text) - length + 1 for text in texts])
    chunk_counts = -(-window_counts // BLOCK_BYTES)
    row_idx = range_indices(chunk_counts)
    offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * BLOCK_BYTES
    sizes = np.minimum(window_counts[row_idx] - offsets, BLOCK_BYTES) + length - 1
    for low, high in split_by_size(sizes, BLOCK_BYTES):
        chunk_ranges = zip(row_idx[low:high], offsets[low:high], sizes[low:high])
        chunks = [
            texts[row][offset : offset + size] for row, offset, size in chunk_ranges
        ]
        yield row_idx[low:high], offsets[low:high], chunks


def _flag_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for first occurrences and for values that occur more than once."""
    codes = values.dictionary_encode().indices.to_numpy()
    return group_start_mask(np.maximum.accumulate(codes)), np.bincount(codes)[codes] > 1


def _sort_buckets(batches: Batches, length: int) -> Batches:
    """Sort the windows in each bucket and yield the spans covered by duplicate windows."""
    for block in rebatch_by_group(batches, "anchor", rows=BLOCK_RUNS):
        is_first, is_repeated = _flag_duplicates(block["text"])
        yield block.select(["key", "start", "end"]).filter(is_repeated)

        runs = block.filter(is_first)
        run_sizes = pc.binary_length(runs["text"]).to_numpy()
        run_starts = np.cumsum(run_sizes) - run_sizes
        window_counts = run_sizes - length + 1
        window_starts = concat_ranges(run_starts, window_counts)
        run_idx = range_indices(window_counts)
        bucket_ids = np.cumsum(group_start_mask(runs["anchor"].to_numpy()))
        first_digit = (bucket_ids * length + run_starts + runs["lead"].to_numpy())[
            run_idx
        ] - window_starts
        data = b"".join(runs["text"].to_pylist())
        repeated_starts = np.sort(
            radix.find_repeated_starts(data, window_starts, first_digit, length)
        )

        run_idx = np.searchsorted(run_starts, repeated_starts, side="right") - 1
        span_start_idx = np.flatnonzero(
            group_start_mask(run_idx, repeated_starts - np.arange(len(repeated_starts)))
        )
        start = (runs["start"].to_numpy() - run_starts)[
            run_idx[span_start_idx]
        ] + repeated_starts[span_start_idx]
        end = start + np.diff(span_start_idx, append=len(repeated_starts)) + length - 1
        yield pa.record_batch(
            {
                "key": runs["key"].take(run_idx[span_start_idx]),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
            }
        )
