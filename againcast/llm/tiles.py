"""Exact Jaccard verification within tiles: size-bounded groups of texts, many of which share a bucket."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    lengths_to_parent_indices,
)
from againcast.llm.shingles import SimilaritySettings, build_shingle_sets
from againcast.llm.staging import materialize

MEMBER_COLUMNS = ("item", "text", "size", "copies", "seats")

_MAX_MATRIX_CELLS = 2_000_000
_SHINGLES_PER_BATCH = 300_000


def verify_tiles(members_df: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Map each linked item (``node``) to the smallest item in its connected component (``root``), per tile.

    ``members_df`` must contain ``MEMBER_COLUMNS``, the block ID (``arena``), the item's ``slice`` and the
    ``partner`` slice. ``n_links`` is the sum of ``copies`` over the item's neighbours; each pair is
    counted in exactly one tile.
    """
    low_slice = F.least("slice", "partner")
    high_slice = F.greatest("slice", "partner")
    tiles_df = members_df.groupBy(
        "arena", low_slice.alias("low"), high_slice.alias("high")
    ).agg(
        F.collect_list(F.struct(*MEMBER_COLUMNS, "slice")).alias("members"),
        F.sum("size").alias("size"),
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_weight(
                batch["size"].to_numpy(), _SHINGLES_PER_BATCH
            ):
                yield _find_links(batch.slice(start, end - start), similarity)

    return materialize(
        tiles_df.mapInArrow(verify_batches, "node long, root long, n_links long")
    )


def _find_links(
    tiles: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    items, slices, copies = (
        members.field(name).to_numpy() for name in ("item", "slice", "copies")
    )
    shingles, set_offsets = build_shingle_sets(
        members.field("text"), similarity.shingle_words
    )
    sizes, (numerator, denominator) = np.diff(set_offsets), similarity.ratio
    roots = items.copy()
    n_links = np.zeros(len(items), np.int64)

    tile_ranges = pairwise(
        lengths_to_offsets(tiles["members"].value_lengths()).tolist()
    )
    for (start, end), tile in zip(
        tile_ranges, tiles.select(["arena", "low", "high"]).to_pylist(), strict=True
    ):
        tile_rows = slice(start, end)
        overlap = _count_intersections(
            lengths_to_parent_indices(sizes[tile_rows]),
            shingles[set_offsets[start] : set_offsets[end]],
            end - start,
        )
        overlap *= numerator + denominator
        overlap -= numerator * sizes[tile_rows]
        adjacency = overlap >= numerator * sizes[tile_rows, None]
        np.fill_diagonal(adjacency, False)
        if not adjacency.any():
            continue
        adjacency &= _is_first_shared_block(
            tile["arena"], members.field("seats")[tile_rows]
        )
        roots[tile_rows] = _find_component_roots(adjacency, items[tile_rows])
        if tile["low"] != tile["high"]:
            adjacency &= slices[tile_rows, None] != slices[tile_rows]
        n_links[tile_rows] = adjacency @ copies[tile_rows]
    result = pa.record_batch({"node": items, "root": roots, "n_links": n_links})
    return result.filter((roots != items) | (n_links > 0))


def _is_first_shared_block(
    block_id: int, bucket_assignments: pa.ListArray
) -> np.ndarray:
    """Return a mask of the member pairs that share a bucket in this block but in no lower-numbered block."""
    member_indices = lengths_to_parent_indices(
        bucket_assignments.value_lengths().to_numpy()
    )
    flattened = bucket_assignments.flatten()
    buckets = flattened.field("bucket").to_numpy()
    block_ids = flattened.field("arena").to_numpy()
    is_current = block_ids == block_id
    is_earlier = block_ids < block_id
    pair_mask = (
        _count_intersections(
            member_indices[is_current], buckets[is_current], len(bucket_assignments)
        )
        > 0
    )
    if is_earlier.any():
        pair_mask &= (
            _count_intersections(
                member_indices[is_earlier], buckets[is_earlier], len(bucket_assignments)
            )
            == 0
        )
    return pair_mask


def _count_intersections(
    set_indices: np.ndarray, values: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the pairwise intersection sizes of ``n_sets`` sets. Diagonal entries are not meaningful."""
    _, value_indices, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[value_indices]
    set_indices = set_indices[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[value_indices[shared_mask]]
    n_columns = np.count_nonzero(is_shared)
    chunk_size = max(1, _MAX_MATRIX_CELLS // n_sets)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections


def _find_component_roots(adjacency: np.ndarray, items: np.ndarray) -> np.ndarray:
    roots = items.copy()
    unvisited = adjacency.any(axis=1)
    for source in np.argsort(items).tolist():
        frontier = [source] if unvisited[source] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, items[source]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
