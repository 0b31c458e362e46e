"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 at a time.

Fingerprints are transposed into bit planes: plane ``b`` of a *block* is one machine word holding
bit ``b`` of 64 fingerprints, one per *lane*. A single XOR compares one bit of a probe with the
whole block. The distance counters are also bit-sliced, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from kinrank.llm.blocks import split_by_size, range_indices, concat_ranges

BITS = LANES = 64
ALL_LANES = ~np.uint64(0)
COMPARISONS_PER_STEP = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by plane and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < bucket_ends[i]`` within Hamming ``radius``."""
    planes = to_bit_planes(fingerprints)
    first_candidate = np.arange(1, len(fingerprints) + 1)
    first_block = first_candidate // LANES
    block_counts = np.where(
        first_candidate < bucket_ends, (bucket_ends - 1) // LANES - first_block + 1, 0
    )
    for start, end in split_by_size(block_counts, COMPARISONS_PER_STEP):
        probe_idx = start + range_indices(block_counts[start:end])
        block_idx = concat_ranges(first_block[start:end], block_counts[start:end])
        candidate_mask = _lane_mask_from(
            first_candidate[probe_idx], block_idx
        ) & ~_lane_mask_from(bucket_ends[probe_idx], block_idx)
        match_idx, match_mask = _find_lanes_within_radius(
            radius, planes, fingerprints[probe_idx], block_idx, ~candidate_mask
        )
        comparison, lane = np.nonzero(unpack_bits(match_mask))
        yield probe_idx[match_idx][comparison], block_idx[match_idx][
            comparison
        ] * LANES + lane


def _lane_mask_from(start_idx: np.ndarray, block_idx: np.ndarray) -> np.ndarray:
    """Return each block's mask of the lanes holding fingerprints at or after ``start_idx``."""
    lane = np.maximum(start_idx - block_idx * LANES, 0)
    return np.where(
        lane < LANES, ALL_LANES << (lane % LANES).astype(np.uint64), np.uint64(0)
    )


def _find_lanes_within_radius(
    radius: int,
    planes: np.ndarray,
    probes: np.ndarray,
    block_idx: np.ndarray,
    excluded_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block, ignoring the lanes set in ``excluded_mask``.

    The counters are biased so that they overflow when the distance exceeds ``radius``. A
    carry-save adder accumulates two planes at a time, and a comparison terminates early once all
    of its lanes have overflowed.

    Returns:
        The indices of the comparisons with at least one match, and masks of their matching lanes.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    initial_values = [ALL_LANES if bias >> i & 1 else 0 for i in range(counter_bits)]
    counters = [np.full_like(excluded_mask, value) for value in initial_values]
    active_idx = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][block_idx] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        half_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | half_sum & counters[0]
        counters[0] ^= half_sum
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        excluded_mask = excluded_mask | carry
        is_active = excluded_mask != ALL_LANES
        if not is_active.all():
            state = (active_idx, probes, block_idx, excluded_mask, *counters)
            active_idx, probes, block_idx, excluded_mask, *counters = (
                array[is_active] for array in state
            )
    return active_idx, ~excluded_mask
