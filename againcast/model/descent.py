"""Batch traversal of a tree's upper levels, with the rows at each node stored as a bitmap.

On levels with few nodes, one bitwise operation per node is cheaper than one lookup per row.
"""

from collections.abc import Sequence

import numpy as np

BITMAP_LEVELS = 7


def flatten_upper_levels(
    roots: np.ndarray, children: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's upper nodes, concatenated level by level, and the end node of each path.

    A path is encoded as an integer whose n-th bit is set if it takes the right branch at level n.
    """
    frontier = roots[:, None]
    upper_nodes = frontier[:, :0]
    for _ in range(min(depth, BITMAP_LEVELS)):
        upper_nodes = np.hstack([upper_nodes, frontier])
        frontier = np.hstack([children[frontier, 0], children[frontier, 1]])
    return upper_nodes, frontier


def build_split_bitmaps(
    columns: np.ndarray, splits: Sequence[tuple[int, float]]
) -> np.ndarray:
    """Build a bitmap of the rows that exceed the threshold for each (column, threshold) split."""
    split_bitmaps = np.empty((len(splits), (columns.shape[1] + 7) // 8), np.uint8)
    for bitmap, (column, threshold) in zip(split_bitmaps, splits):
        bitmap[:] = np.packbits(columns[column] > threshold)
    return split_bitmaps


def compute_paths(
    split_bitmaps: np.ndarray, split_indices: np.ndarray, row_count: int
) -> np.ndarray:
    """Compute each row's path through one tree; ``split_indices`` maps its upper nodes to ``split_bitmaps``."""
    node_bitmaps = np.empty((len(split_indices) + 1, split_bitmaps.shape[1]), np.uint8)
    node_bitmaps[0] = 255
    paths = np.zeros(row_count, np.uint8)
    for width in (2**level for level in range(len(split_indices).bit_length())):
        left = node_bitmaps[:width]
        right = node_bitmaps[width : 2 * width]
        split_bitmaps.take(
            split_indices[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap"
        )
        right &= left
        if 2 * width < len(node_bitmaps):
            left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=row_count) * np.uint8(
            width
        )
    return paths


def picked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid; bounds checking would double the runtime."""
    return values.take(indices, mode="wrap")
