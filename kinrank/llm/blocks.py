"""Executor-side helpers for processing Arrow batches in blocks of bounded size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    lengths = lengths.astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def range_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the source range for each element of :func:`concat_ranges`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that exceed ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(group_start_mask(offsets // target_size)).tolist(), len(sizes)]
    )


def iter_text_blocks(batches: Batches, target_bytes: int) -> Batches:
    """Slice batches into blocks of about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, *keys: str, rows: int) -> Batches:
    """Rebatch input sorted by ``keys`` into blocks of about ``rows`` rows.

    Groups are never split across blocks, so the caller must bound the group size.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        starts = np.flatnonzero(
            group_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        for start_group, end_group in split_by_size(np.diff(starts), rows):
            yield batch.slice(
                starts[start_group], starts[end_group] - starts[start_group]
            )
        pending_group = batch.slice(starts[-1]) if len(starts) else None
    if pending_group is not None:
        yield pending_group


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    hashes = values * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes
