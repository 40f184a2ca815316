"""Split texts into short overlapping pieces, so that identical byte windows get the same minimizer.

A window's *minimizer* is the smallest hash among its ``span`` equal-length substrings (Roberts et al.
2004). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from againcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    run_start_mask,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_argmin,
)

_WINDOWS_PER_BATCH = 65_536


class Pieces(NamedTuple):
    """Pieces stored as byte ranges into a batch of texts.

    ``anchors`` holds each piece's minimizer, and ``echoes`` flags pieces that contain it more than once.
    """

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray

    def where(self, selector: np.ndarray) -> "Pieces":
        return Pieces(*(values[selector] for values in self))


def split_into_pieces(
    texts: pa.Array | pa.ChunkedArray, window_size: int, span: int
) -> Pieces:
    """Assign each window to one piece. A piece ends when the minimizer changes or after ``span`` windows."""
    data, offsets = to_byte_buffers(texts)
    change_points, positions, minimizers = _find_anchor_changes(data, window_size, span)
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [change_points[run_start_mask(minimizers)], offsets, start_limits]
        )
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_pieces = np.where(
        boundaries[:-1] < start_limits[text_indices], -(-np.diff(boundaries) // span), 0
    )

    runs = lengths_to_parent_indices(n_pieces)
    first_windows = boundaries[runs] + span * concat_ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    last_windows = np.minimum(first_windows + span, boundaries[runs + 1]) - 1
    first_idx, last_idx = (
        np.searchsorted(change_points, windows, "right") - 1
        for windows in (first_windows, last_windows)
    )
    has_repeat = positions[first_idx] != positions[last_idx]
    return Pieces(
        text_indices[runs],
        first_windows,
        last_windows - first_windows + window_size,
        minimizers[first_idx],
        has_repeat,
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, span: int
) -> list[np.ndarray]:
    """Return the windows where the minimizer's position changes, with its new position and hash."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size - span + 1,
        )
        argmins = sliding_argmin(hashes, span)
        change_points = np.flatnonzero(run_start_mask(argmins))
        positions = argmins[change_points].astype(np.int64)
        results.append((start + change_points, start + positions, hashes[positions]))
    return [np.concatenate(parts) for parts in zip(*results, strict=True)]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from eight bytes and doubling the hashed length."""
    hashed_length = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(
        len(data) - hashed_length + 1, "<u8", padded, strides=1
    ) & np.uint64(256**hashed_length - 1)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_GAMMA + hashes[
            step:
        ]
        hashed_length += step
    return mix64(hashes)
