"""Banded bit-parallel edit distance, vectorized over many pairs of strings.

The recurrence is from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
distances", 2003. A bit vector holds the deltas between adjacent cells in one column of the distance
matrix, restricted to a band around the main diagonal. Each array element corresponds to one pair.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import sizes_to_offsets

MAX_EDITS = 15
# Characters read per iteration. Finished pairs are dropped from the active set after each stride.
STRIDE = 32


def within_distance(
    characters: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distances: np.ndarray,
) -> np.ndarray:
    """Check whether the Levenshtein distance between strings `left` and `right` is at most `max_distances`.

    The strings are concatenated in `characters` and have the given `lengths`.
    """
    padded = np.pad(characters, STRIDE + 2 * MAX_EDITS)
    starts = sizes_to_offsets(lengths) + STRIDE + 2 * MAX_EDITS
    reversed_starts = len(padded) - starts[1:]
    min_lengths = np.minimum(lengths[left], lengths[right])
    prefix_len = _common_prefix_length(padded, starts[left], starts[right], min_lengths)
    suffix_len = _common_prefix_length(
        padded[::-1].copy(),
        reversed_starts[left],
        reversed_starts[right],
        min_lengths - prefix_len,
    )
    trimmed_spans = [
        (starts[side] + prefix_len, lengths[side] - prefix_len - suffix_len)
        for side in (left, right)
    ]
    return (
        _banded_distance(padded, *trimmed_spans[0], *trimmed_spans[1], max_distances)
        <= max_distances
    )


def _common_prefix_length(
    characters: np.ndarray, left: np.ndarray, right: np.ndarray, max_len: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(characters, STRIDE)
    prefix_len = np.zeros(len(max_len), np.int64)
    active = np.flatnonzero(max_len)
    while len(active):
        mismatches = (
            windows[left[active] + prefix_len[active]]
            != windows[right[active] + prefix_len[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        prefix_len[active] += np.where(has_mismatch, mismatches.argmax(axis=1), STRIDE)
        active = active[~has_mismatch & (prefix_len[active] < max_len[active])]
    return np.minimum(prefix_len, max_len)


def _banded_distance(
    characters: np.ndarray,
    row_starts: np.ndarray,
    n_rows: np.ndarray,
    column_starts: np.ndarray,
    n_columns: np.ndarray,
    max_distances: np.ndarray,
) -> np.ndarray:
    """Return the exact distance for pairs within `max_distances`, and some larger value for the rest.

    Values never decrease along the diagonal that ends in the last cell, so a pair exits early once
    that diagonal exceeds its limit. Characters read outside a string cannot affect that diagonal.
    """
    radius = int(max_distances.max(initial=0))
    width = 2 * radius + 1
    band_mask = (1 << width) - 1
    dtype = np.min_scalar_type(band_mask)
    distances = np.abs(n_rows - n_columns)
    active = np.flatnonzero((distances <= max_distances) & (n_columns > 0))
    vert_neg = np.full(len(active), (1 << radius) - 1, dtype)
    vert_pos = vert_neg ^ band_mask
    offset = 0
    while len(active):
        row_chars = sliding_window_view(characters, STRIDE + width)[
            row_starts[active] + offset - radius
        ]
        column_chars = sliding_window_view(characters, STRIDE)[
            column_starts[active] + offset
        ]
        match_masks = sum(
            (row_chars[:, bit : bit + STRIDE] == column_chars).astype(dtype) << bit
            for bit in range(width)
        )
        target_bit = (1 << (radius + n_rows[active] - n_columns[active])).astype(dtype)
        steps = np.minimum(n_columns[active] - offset, STRIDE).astype(np.uint8)
        increments = np.zeros(len(active), np.uint8)
        for step, match_mask in enumerate(match_masks.T.copy()):
            diag_zero = (
                ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            vert_pos = diag_zero & vert_pos | ~(diag_zero >> 1 | horiz_pos)
            vert_neg = diag_zero >> 1 & horiz_pos
            increments += (diag_zero & target_bit == 0) & (step < steps)
        distances[active] += increments
        offset += STRIDE
        still_active = (distances[active] <= max_distances[active]) & (
            n_columns[active] > offset
        )
        active = active[still_active]
        vert_pos = vert_pos[still_active]
        vert_neg = vert_neg[still_active]
    return distances
