"""Most-significant-digit (MSD) radix sort of suffixes, limited to a depth of one window.

The first digit of a window is its *anchor* (minimizer): the hash and offset of its n-gram with the
smallest hash. Like any digit it depends only on the window's bytes, but unlike the leading bytes
it is shared by long *runs* of consecutive windows, which can then be shuffled as one row. The
remaining digits are the window's bytes from left to right.
"""

from typing import NamedTuple

import numpy as np

from kinrank.llm.blocks import group_start_mask, hash_uint64

DIGIT_BYTES = 8
POSITION_MASK = np.uint64(2**32 - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Attributes:
        first: The start offset of the first window.
        windows: The number of windows in the run.
        lead: The offset of the anchor in the first window.
        anchor: The anchor's hash.
    """

    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def split_into_runs(
    data: bytes, text_ends: np.ndarray, length: int, gram: int, seed: int
) -> Runs:
    """Group all windows into runs, excluding windows that cross a boundary in ``text_ends``.

    Args:
        data: Concatenated texts of at least ``length`` bytes each.
        gram: The anchor length in bytes, at most ``length``.
    """
    hashes = _hash_ngrams(data, gram, seed)
    minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - gram + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    anchor_positions = (minimizers & POSITION_MASK).view(np.int64)
    for end in text_ends[:-1].tolist():
        anchor_positions[end - length + 1 : end] = -1
    run_starts = np.flatnonzero(group_start_mask(anchor_positions))
    window_counts = np.diff(run_starts, append=len(anchor_positions))
    is_valid = anchor_positions[run_starts] >= 0
    run_starts = run_starts[is_valid]
    window_counts = window_counts[is_valid]
    run_anchors = anchor_positions[run_starts]
    return Runs(
        run_starts,
        window_counts,
        run_anchors - run_starts,
        hashes[run_anchors].view(np.int64),
    )


def find_repeated_starts(
    data: bytes, starts: np.ndarray, first_digit: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets in ``starts`` whose window equals the window at another of the offsets.

    Each pass sorts the previous pass's groups by one more digit and drops singleton groups.
    Groups that remain at depth ``length`` contain identical windows.
    """
    digits = _radix_digits(data, min(DIGIT_BYTES, length))
    order = np.argsort(first_digit)
    starts = starts[order]
    is_group_start = group_start_mask(first_digit[order])
    last_depth = max(length - DIGIT_BYTES, 0)
    for depth in [*range(0, last_depth, DIGIT_BYTES), last_depth]:
        starts, is_group_start = _drop_singletons(starts, is_group_start)
        digit = digits[starts + depth]
        is_split = group_start_mask(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            unsorted = np.flatnonzero(
                np.bincount(group_ids[is_split], minlength=group_ids[-1] + 1)[group_ids]
            )
            order = unsorted[np.lexsort((digit[unsorted], group_ids[unsorted]))]
            starts[unsorted], digit[unsorted] = starts[order], digit[order]
            is_group_start |= group_start_mask(digit)
    return _drop_singletons(starts, is_group_start)[0]


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return starts[keep_mask], is_group_start[keep_mask]


def _radix_digits(data: bytes, width: int) -> np.ndarray:
    """Encode the ``width`` bytes at each position as an order-preserving (big-endian) integer."""
    padded = data + bytes(DIGIT_BYTES)
    words = np.ndarray(len(data) - width + 1, ">u8", padded, strides=1).astype(
        np.uint64
    )
    return words >> np.uint64(8 * (DIGIT_BYTES - width))


def _hash_ngrams(data: bytes, gram: int, seed: int) -> np.ndarray:
    width = min(DIGIT_BYTES, gram)
    hashes = hash_uint64(_radix_digits(data, width) + np.uint64(seed + 1))
    for step in _doubling_steps(width, gram):
        hashes = hash_uint64(hashes[:-step] * np.uint64(2 * step + 1) + hashes[step:])
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from ``width`` to ``target_width``."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
