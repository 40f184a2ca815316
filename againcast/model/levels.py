"""Trains a random forest on a large table level by level, with one Spark job per tree level.

The algorithm follows ``pyspark.ml``: binned features, Poisson bootstrap, a random subset of sqrt(n)
features at each node, weighted Gini gain, and pruning of sibling leaves that predict the same class.
However, rows are staged as blocks with one byte per feature, and tasks build label histograms per node
and bin a block at a time instead of row by row. The histograms are shuffled and summed by tree. Their
counts are integers, so the result does not depend on how the blocks are distributed across tasks.

The narrow upper levels use histogram subtraction: tasks count only the smaller child of each split, but
for every feature. These few histograms are collected and subtracted from the parent's to derive the
sibling's. On the wider levels, tasks count the candidate features of every active node, and only the
best splits are collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, groupby, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.model.descent import (
    BITMAP_LEVELS,
    compute_paths,
    picked,
    build_split_bitmaps,
    flatten_upper_levels,
)
from againcast.schemas import LABEL
from againcast.sources.scratch import stage

# As in pyspark.ml, bin edges are estimated from a sample of about this size. All rows are binned and counted.
BIN_BITS = 5
NUM_BINS = 2**BIN_BITS
BINNING_SAMPLE_ROWS = 10_000

BLOCK_ROWS = 32_768
ROWS_PER_TASK = 1_000_000

# Approximate number of rows a task buffers at once, in batches (slabs) that fit the CPU cache.
HELD_ROWS = 500_000
SLAB_ROWS = 24_000

# Maximum nodes per level for selecting candidate bins by mask, and for pairing candidates in joint histograms.
MASKED_NODES = 4
PAIRED_NODES = 8

# A task holds a 256-byte histogram per node and candidate feature; levels over this limit take several passes.
CANDIDATES_PER_PASS = 400_000

# Histogram subtraction counts every feature, so it is only faster up to this ratio of features to candidates.
FEATURES_PER_CANDIDATE = 4

# A tree's bootstrap counts for one slab sum to less than 2**21, so three trees can be packed into one int64.
_LANE_BITS = 21

# Lookup table from a 16-bit random value to a row's Poisson(1) bootstrap count.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_COUNTS_SCHEMA = "tree long, nodes long, kind string, counts binary"
_SPLITS_SCHEMA = (
    "tree long, node long, feature long, cut long, decrease double, sides array<long>"
)

# Per row: 2 * node position + label, the bootstrap count, and the bin of each candidate feature.
_RowSelection = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


@dataclass
class Node:
    """A tree node. Rows with bin <= ``cut`` go to the child at index ``left``, the rest to ``left + 1``."""

    label_weights: tuple[float, float] = (0.0, 0.0)
    left: int | None = None
    feature: int = 0
    cut: int = NUM_BINS
    decrease: float = 0.0

    @property
    def positive_share(self) -> float:
        return (
            self.label_weights[1] / sum(self.label_weights)
            if any(self.label_weights)
            else 0.5
        )


@dataclass(frozen=True, eq=False)
class _SplitRequest:
    """The active ``nodes`` on one tree level, their candidate features, and the data to route rows to them.

    ``places`` holds the nodes' positions in the level. A row's initial position is its path through the
    ``upper`` splits. Each of the ``lower`` levels has a feature and an offset per position, and
    ``(offset + bin) // NUM_BINS`` is the position on the next level.
    When the parent histograms are available, ``fewer_left`` marks the parents whose left child is smaller.
    """

    nodes: np.ndarray
    candidates: np.ndarray
    upper: np.ndarray
    lower: list[tuple[np.ndarray, np.ndarray]]
    places: np.ndarray
    place_count: int
    fewer_left: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class _BlockBatch:
    """A columnar batch (slab) of one or more blocks, with each block's row count and RNG states."""

    blocks: list[tuple[int, bytes]]
    labels: np.ndarray
    bins: np.ndarray
    turns: np.ndarray


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    trees: list[list[Node]]
    features: Sequence[str]
    edges: list[np.ndarray]

    def records(self) -> list[dict]:
        """Return each tree's ``tree_id`` and ``nodes``, following the ``MODEL_TREES`` schema."""

        def iter_node_records(tree: list[Node]) -> Iterator[dict]:
            positions = {
                node_id: position
                for position, node_id in enumerate(_iter_reachable_nodes(tree))
            }
            for node in (tree[node_id] for node_id in positions):
                if node.left is None:
                    yield {"positive_share": node.positive_share}
                else:
                    yield {
                        "feature_name": self.features[node.feature],
                        "threshold": self.edges[node.feature][node.cut],
                        "left_child": positions[node.left],
                        "right_child": positions[node.left + 1],
                    }

        return [
            {"tree_id": tree_id, "nodes": list(iter_node_records(tree))}
            for tree_id, tree in enumerate(self.trees)
        ]

    def node_count(self) -> int:
        return sum(1 for tree in self.trees for _ in _iter_reachable_nodes(tree))

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over the trees that have a split."""
        total = np.zeros(len(self.features))
        for tree in self.trees:
            tree_importances = np.zeros_like(total)
            for node_id in _iter_reachable_nodes(tree):
                tree_importances[tree[node_id].feature] += tree[node_id].decrease
            total += tree_importances / (tree_importances.sum() or 1)
        return total / (total.sum() or 1)


def grow_trees(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    *,
    row_count: int,
    weights: Sequence[float],
    trees: int,
    max_depth: int,
    min_rows_per_leaf: int,
    seed: int,
    partitions: int,
) -> TreeEnsemble:
    """Train a forest on all examples. Features must be finite doubles; ``weights`` is indexed by label."""
    if trees < 1 or max_depth < 0 or min_rows_per_leaf < 1 or not features:
        raise ValueError(
            "A forest needs a tree, a feature, a row per leaf and a depth of 0 or more"
        )
    rows = examples.select(F.xxhash64(*keys).alias("_key"), LABEL, *features)
    edges = _compute_bin_edges(rows, features, row_count, weights, seed)
    seed %= 2**64
    blocks = _stage_balanced_blocks(
        _build_binned_blocks(rows, edges, partitions, trees, seed),
        partitions,
        row_count,
    )

    rng = np.random.default_rng(seed)
    num_candidates = math.ceil(math.sqrt(len(features))) if trees > 1 else len(features)
    forest = [[Node()] for _ in range(trees)]
    active_nodes = [(tree, 0) for tree in range(trees)]
    find_splits = partial(
        _find_best_splits, weights=weights, min_rows=min_rows_per_leaf
    )
    histograms = {}
    for depth in range(max(max_depth, 1)):
        splits = []
        for node_batch in batched(active_nodes, CANDIDATES_PER_PASS // num_candidates):
            requests = {}
            for tree, tree_nodes in groupby(node_batch, key=lambda pair: pair[0]):
                nodes = np.array([node for _, node in tree_nodes])
                candidates = rng.random((len(nodes), len(features))).argsort()[
                    :, :num_candidates
                ]
                requests[tree] = _build_split_request(
                    forest[tree], depth, nodes, candidates.T.copy()
                )
            if _should_subtract_histograms(depth, trees, len(features), num_candidates):
                histograms = _compute_histograms_by_subtraction(
                    blocks, requests, histograms
                )
                best_splits = pa.Table.from_batches(
                    find_splits(
                        tree,
                        request,
                        histograms[tree][request.candidates, request.places],
                    )
                    for tree, request in requests.items()
                )
            else:
                histograms.clear()
                best_splits = _run_histogram_pass(
                    blocks,
                    requests,
                    _compute_candidate_histograms,
                    find_splits,
                    _SPLITS_SCHEMA,
                )
            splits += _splits_to_tuples(best_splits)
        active_nodes = []
        for tree_id, node_id, feature, cut, decrease, counts in splits:
            tree, node = forest[tree_id], forest[tree_id][node_id]
            left, right = [
                (counts[n] * weights[0], counts[n + 1] * weights[1]) for n in (0, 2)
            ]
            node.label_weights = (left[0] + right[0], left[1] + right[1])
            if decrease > 0 and depth < max_depth:
                node.left, node.feature, node.cut, node.decrease = (
                    len(tree),
                    feature,
                    cut,
                    decrease,
                )
                for child_weights in (left, right):
                    if all(child_weights):
                        active_nodes.append((tree_id, len(tree)))
                    tree.append(Node(child_weights))
    return TreeEnsemble([_prune_tree(tree) for tree in forest], list(features), edges)


def _compute_bin_edges(
    rows: DataFrame,
    features: Sequence[str],
    row_count: int,
    weights: Sequence[float],
    seed: int,
) -> list[np.ndarray]:
    """Return each feature's bin edges: midpoints between sampled values, giving bins of about equal weight."""
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(row_count))
        < BINNING_SAMPLE_ROWS
    )
    sample = (
        rows.where(is_sampled)
        .groupBy(LABEL, *features)
        .agg(F.count("*").alias("_copies"))
        .toArrow()
    )
    labels = sample[LABEL].to_numpy()
    frequencies = sample["_copies"].to_numpy()

    def compute_edges(feature: str) -> np.ndarray:
        values, inverse = np.unique(sample[feature].to_numpy(), return_inverse=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) <= NUM_BINS:
            return midpoints
        cum_weights = sum(
            np.bincount(inverse, frequencies * (labels == n)).cumsum() * weights[n]
            for n in (0, 1)
        )
        edges = []
        for midpoint, weight in zip(
            midpoints, (cum_weights[:-1] + cum_weights[1:]) / 2
        ):
            if weight > (len(edges) + 1) * cum_weights[-1] / NUM_BINS:
                edges.append(midpoint)
        return np.array(edges)

    return [compute_edges(feature) for feature in features]


def _build_binned_blocks(
    rows: DataFrame, edges: list[np.ndarray], partitions: int, trees: int, seed: int
) -> DataFrame:
    """Pack each row's label and bins into blocks. Row placement depends only on the values, not input order."""
    width = len(edges) + 1
    block_size = BLOCK_ROWS * width

    def iter_block_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        buffer = b""
        for batch in batches:
            labels, *columns = (
                batch["values"].flatten().to_numpy().reshape(-1, width).T.copy()
            )
            bins = [
                (column > edge[:, None]).sum(axis=0, dtype=np.uint8)
                for column, edge in zip(columns, edges)
            ]
            buffer += np.column_stack([labels.astype(np.uint8), *bins]).tobytes()
            while len(buffer) >= block_size:
                yield buffer[:block_size]
                buffer = buffer[block_size:]
        if buffer:
            yield buffer

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, cells in enumerate(iter_block_bytes(batches)):
            block = index * partitions + TaskContext.get().partitionId()
            yield pa.record_batch(
                {
                    "block": [block],
                    "cells": [cells],
                    "dice": [_build_rng_states(block, trees, seed)],
                }
            )

    partitioned = rows.repartition(partitions, "_key").sortWithinPartitions(
        *rows.columns
    )
    # Spark checks the size of every Arrow column after each row, so pass the values as one array column.
    values = partitioned.select(
        F.array(*[F.col(n).cast("double") for n in rows.columns[1:]]).alias("values")
    )
    return values.mapInArrow(
        pack_blocks, "block long, cells binary, dice binary"
    ).withColumn("width", F.lit(width))


def _build_rng_states(block: int, trees: int, seed: int) -> bytes:
    """Serialize each tree's initial RNG state for the block, to avoid reseeding on every level."""
    states = [
        np.random.PCG64([tree + 1, block + 1, seed]).state["state"]
        for tree in range(trees)
    ]
    return b"".join(
        state["state"].to_bytes(16) + state["inc"].to_bytes(16) for state in states
    )


def _stage_balanced_blocks(
    blocks: DataFrame, partitions: int, row_count: int
) -> DataFrame:
    """Stage the same number of similarly sized files per core, since each level waits for its slowest task."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    tasks = cores * math.ceil(row_count / ROWS_PER_TASK / cores)
    partition_id = F.expr(
        f"int((block % {partitions} + block div {partitions}) % {tasks})"
    )
    return stage(blocks.repartitionById(tasks, partition_id)).coalesce(tasks)


def _build_split_request(
    tree: list[Node], depth: int, nodes: np.ndarray, candidates: np.ndarray
) -> _SplitRequest:
    """Build one level's request. Rows that reach a leaf earlier go to a sentinel node that is never evaluated."""
    sentinel, tree = len(tree), [*tree, Node()]
    features = np.array([node.feature for node in tree])
    cuts = np.minimum([node.cut for node in tree], NUM_BINS - 1)
    left_children = np.array([node.left or sentinel for node in tree])
    children = np.column_stack([left_children, np.minimum(left_children + 1, sentinel)])
    (upper_nodes,), (frontier,) = flatten_upper_levels(np.array([0]), children, depth)
    lower = []
    for _ in range(depth - BITMAP_LEVELS):
        is_split = left_children[frontier] != sentinel
        left_positions = np.where(is_split, 2 * is_split.cumsum() - 1, 0)
        offsets = (left_positions + 1) * NUM_BINS - 1 - cuts[frontier]
        lower.append(
            (
                features[frontier],
                offsets.astype(np.min_scalar_type(offsets.max() + NUM_BINS)),
            )
        )
        frontier = np.append(sentinel, children[frontier[is_split]])
    positions = np.zeros(len(tree), np.intp)
    positions[frontier] = np.arange(len(frontier))
    upper = features[upper_nodes] * NUM_BINS + cuts[upper_nodes]
    return _SplitRequest(
        nodes, candidates, upper, lower, positions[nodes], len(frontier)
    )


def _should_subtract_histograms(
    depth: int, trees: int, features: int, num_candidates: int
) -> bool:
    """Return whether subtraction is faster and the level's histograms are small enough to collect."""
    # Features are counted in pairs, and their joint histograms exceed the CPU cache on wider levels.
    is_faster = (
        2**depth <= 4 * PAIRED_NODES
        and features <= FEATURES_PER_CANDIDATE * num_candidates
    )
    return is_faster and trees * 2**depth * features <= CANDIDATES_PER_PASS // 4


def _compute_histograms_by_subtraction(
    blocks: DataFrame,
    questions: dict[int, _SplitRequest],
    parent_counts: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Count each tree's in-bag rows by feature, position, label and bin, using the parent counts if any."""
    if parent_counts:
        questions = {
            tree: _mark_smaller_children(request, parent_counts[tree])
            for tree, request in questions.items()
        }
    histogram_fn = (
        _compute_smaller_child_histograms if parent_counts else _compute_root_histograms
    )
    aggregated = _run_histogram_pass(
        blocks,
        questions,
        histogram_fn,
        lambda tree, _, hist: _serialize_histograms(tree, hist),
        _COUNTS_SCHEMA,
    )
    counts = {}
    for record in aggregated.to_pylist():
        tree, tree_counts = record["tree"], _deserialize_histograms(record)
        if parent_counts:
            left = np.where(
                questions[tree].fewer_left[:, None, None],
                tree_counts,
                parent_counts[tree] - tree_counts,
            )
            tree_counts = np.hstack([left, parent_counts[tree] - left])
        counts[tree] = tree_counts
    return counts


def _mark_smaller_children(
    question: _SplitRequest, parent_counts: np.ndarray
) -> _SplitRequest:
    positions = np.arange(parent_counts.shape[1])
    features, cuts = np.divmod(question.upper[-len(positions) :], NUM_BINS)
    cum_counts = parent_counts[features, positions].sum(axis=1).cumsum(axis=1)
    return replace(
        question, fewer_left=2 * cum_counts[positions, cuts] < cum_counts[:, -1]
    )


def _group_blocks(blocks: Iterable[dict], rows: int) -> Iterator[list[dict]]:
    """Yield groups of consecutive blocks with at least ``rows`` rows each; the last may be smaller."""
    group, row_count = [], 0
    for block in blocks:
        group.append(block)
        row_count += len(block["cells"]) // block["width"]
        if row_count >= rows:
            yield group
            group, row_count = [], 0
    if group:
        yield group


def _build_block_batch(
    blocks: Sequence[dict], splits: Sequence[tuple[int, int]]
) -> _BlockBatch:
    arrays = [
        np.frombuffer(block["cells"], np.uint8).reshape(-1, block["width"])
        for block in blocks
    ]
    columns = np.concatenate(arrays).T.copy()
    block_metadata = [
        (len(array), block["dice"]) for array, block in zip(arrays, blocks)
    ]
    return _BlockBatch(
        block_metadata,
        columns[0],
        columns[1:],
        build_split_bitmaps(columns[1:], splits),
    )


def _draw_random_values(
    generator: np.random.PCG64, slab: _BlockBatch, tree: int
) -> np.ndarray:
    """Draw a 16-bit random value for each row, identical on every level of the tree."""
    random_values, state = [], generator.state
    for size, rng_states in slab.blocks:
        initial_state, increment = divmod(
            int.from_bytes(rng_states[32 * tree : 32 * tree + 32]), 2**128
        )
        generator.state = state | {"state": {"state": initial_state, "inc": increment}}
        random_values.append(
            generator.random_raw((size + 3) // 4)
            .astype("<u8", copy=False)
            .view("<u2")[:size]
        )
    return np.concatenate(random_values)


def _is_in_bag(rolls: np.ndarray) -> np.ndarray:
    return rolls >= int(_POISSON.searchsorted(np.uint8(1)))


def _index_upper_splits(
    questions: dict[int, _SplitRequest],
) -> tuple[list[tuple[int, int]], dict[int, np.ndarray]]:
    """Return the distinct upper-level splits of all trees, and each tree's indices into that list."""
    codes = np.unique([request.upper for request in questions.values()])
    split_indices = {
        tree: np.searchsorted(codes, request.upper)
        for tree, request in questions.items()
    }
    return [divmod(code, NUM_BINS) for code in codes.tolist()], split_indices


def _paired_cell_indices(slab: _BlockBatch) -> list[np.ndarray]:
    """For each feature pair, return each row's flat index into a joint histogram by label and bins."""
    labels = slab.labels.astype(np.uint16)
    return [
        reduce(lambda acc, bins: acc * NUM_BINS + bins, pair, labels)
        for pair in batched(slab.bins, 2)
    ]


def _allocate_paired_histograms(
    slab: _BlockBatch, num_positions: int, kind: type
) -> list[np.ndarray]:
    return [
        np.zeros((num_positions, 2, *[NUM_BINS] * len(pair)), kind)
        for pair in batched(slab.bins, 2)
    ]


def _compute_root_histograms(
    blocks: Iterable[dict], questions: dict[int, _SplitRequest]
) -> dict[int, np.ndarray]:
    """Count each tree's in-bag rows by feature, root, label and bin. All trees share a row's cell indices."""
    counts = dict.fromkeys(questions, 0)
    generator = np.random.PCG64(0)
    for slab in (
        _build_block_batch(group, []) for group in _group_blocks(blocks, SLAB_ROWS)
    ):
        cell_indices = [
            indices.astype(np.intp) for indices in _paired_cell_indices(slab)
        ]
        for tree_batch in batched(questions, 63 // _LANE_BITS):
            shifts = {tree: lane * _LANE_BITS for lane, tree in enumerate(tree_batch)}
            histograms = _allocate_paired_histograms(slab, 1, np.int64)
            packed_counts = 0
            for tree, shift in shifts.items():
                packed_counts |= (
                    picked(_POISSON, _draw_random_values(generator, slab, tree)).astype(
                        np.int64
                    )
                    << shift
                )
            for hist, indices in zip(histograms, cell_indices):
                np.add.at(hist.ravel(), indices, packed_counts)
            packed_histograms = _marginalize_histograms(histograms)
            for tree, shift in shifts.items():
                counts[tree] += (packed_histograms >> shift) & (2**_LANE_BITS - 1)
    return counts


def _compute_smaller_child_histograms(
    blocks: Iterable[dict], questions: dict[int, _SplitRequest]
) -> dict[int, np.ndarray]:
    """Count in-bag rows in the smaller children of each tree's last splits, by feature, parent, label and bin."""
    counts = dict.fromkeys(questions, 0)
    generator = np.random.PCG64(0)
    splits, split_indices = _index_upper_splits(questions)
    for tree, request in questions.items():
        # Invert the bitmap where the left child is smaller, so the last right branch leads to the smaller child.
        split_indices[tree][-len(request.fewer_left) :] += (
            len(splits) * request.fewer_left
        )
    for buffered in _group_blocks(blocks, HELD_ROWS):
        slabs = (
            _build_block_batch(group, splits)
            for group in _group_blocks(buffered, 2 * SLAB_ROWS)
        )
        prepared = [
            (slab, np.vstack([slab.turns, ~slab.turns]), _paired_cell_indices(slab))
            for slab in slabs
        ]
        for tree, request in questions.items():
            num_parents = len(request.fewer_left)
            histograms = _allocate_paired_histograms(
                prepared[0][0], num_parents, np.uint32
            )
            for slab, bitmaps, cell_indices in prepared:
                path = compute_paths(bitmaps, split_indices[tree], len(slab.labels))
                random_values = _draw_random_values(generator, slab, tree)
                row_indices = np.flatnonzero(
                    (path >= num_parents) & _is_in_bag(random_values)
                )
                parent = picked(path - num_parents, row_indices).astype(
                    np.min_scalar_type(histograms[0].size)
                )
                bootstrap_counts = picked(
                    _POISSON, picked(random_values, row_indices)
                ).astype(np.uint32)
                for hist, indices in zip(histograms, cell_indices):
                    flat_indices = parent * hist[0].size + picked(indices, row_indices)
                    np.add.at(
                        hist.ravel(), flat_indices.astype(np.intp), bootstrap_counts
                    )
            counts[tree] += _marginalize_histograms(histograms)
    return counts


def _compute_candidate_histograms(
    blocks: Iterable[dict], questions: dict[int, _SplitRequest]
) -> dict[int, np.ndarray]:
    """Count each tree's in-bag rows by candidate feature, node, label and bin."""
    counts = {
        tree: np.zeros((*request.candidates.shape, 2, NUM_BINS), np.uint32)
        for tree, request in questions.items()
    }
    (splits, split_indices), generator = _index_upper_splits(
        questions
    ), np.random.PCG64(0)
    for buffered in _group_blocks(blocks, HELD_ROWS):
        slabs = [
            _build_block_batch(group, splits)
            for group in _group_blocks(buffered, SLAB_ROWS)
        ]
        for tree, request in questions.items():
            select_rows = (
                _select_by_mask
                if request.place_count <= MASKED_NODES and not request.lower
                else _select_by_lookup
            )
            histograms = _allocate_histograms(request)
            for slab in slabs:
                path = compute_paths(slab.turns, split_indices[tree], len(slab.labels))
                _update_histograms(
                    histograms,
                    *select_rows(
                        request, slab, path, _draw_random_values(generator, slab, tree)
                    ),
                )
            counts[tree] += _marginalize_histograms(
                hist[request.places] for hist in histograms
            ).astype(np.uint32)
    return counts


def _select_by_mask(
    question: _SplitRequest, slab: _BlockBatch, path: np.ndarray, rolls: np.ndarray
) -> _RowSelection:
    """Select all rows of the slab, at a cost of a few byte operations per node."""
    node_masks = (path == question.places[:, None].astype(np.uint8)).view(np.uint8)
    bins = [
        np.bitwise_or.reduce(slab.bins[features] * node_masks)
        for features in question.candidates
    ]
    return path * 2 + slab.labels, picked(_POISSON, rolls), bins


def _select_by_lookup(
    question: _SplitRequest, slab: _BlockBatch, path: np.ndarray, rolls: np.ndarray
) -> _RowSelection:
    """Select the in-bag rows of the slab, at a cost independent of the number of nodes."""
    row_indices = np.flatnonzero(_is_in_bag(rolls))
    group = picked(path * 2 + slab.labels, row_indices)
    positions = (group // 2).astype(np.intp)

    def gather_bins(features: np.ndarray) -> np.ndarray:
        flat_indices = picked(features * len(path), positions)
        flat_indices += row_indices
        return picked(slab.bins, flat_indices)

    for features, offsets in question.lower:
        next_positions = (
            picked(offsets, positions) + gather_bins(features)
        ) >> BIN_BITS
        group, positions = next_positions * 2 + (group & 1), next_positions.astype(
            np.intp
        )
    candidates = np.zeros((len(question.candidates), question.place_count), np.intp)
    candidates[:, question.places] = question.candidates
    return (
        group,
        picked(_POISSON, picked(rolls, row_indices)),
        [gather_bins(features) for features in candidates],
    )


def _allocate_histograms(question: _SplitRequest) -> list[np.ndarray]:
    """Allocate histograms by position, label and bin: one per candidate, or per pair on narrow levels."""
    candidate_groups = batched(
        question.candidates, 2 if question.place_count <= PAIRED_NODES else 1
    )
    return [
        np.zeros((question.place_count, 2, *[NUM_BINS] * len(group)))
        for group in candidate_groups
    ]


def _update_histograms(
    histograms: list[np.ndarray],
    group: np.ndarray,
    copies: np.ndarray,
    bins: list[np.ndarray],
) -> None:
    offsets = group.astype(np.min_scalar_type(histograms[0].size - 1)) * NUM_BINS
    copies = copies.astype(float)
    for hist, columns in zip(
        map(np.ravel, histograms), batched(bins, histograms[0].ndim - 2)
    ):
        flat_indices = (
            (offsets + columns[0]) * NUM_BINS + columns[1]
            if len(columns) == 2
            else offsets + columns[0]
        )
        # ``bincount`` is faster per row, but allocates a whole new histogram.
        if len(hist) > 2 * len(flat_indices):
            np.add.at(hist, flat_indices.astype(np.intp), copies)
        else:
            hist += np.bincount(flat_indices, copies, len(hist))


def _marginalize_histograms(histograms: Iterable[np.ndarray]) -> np.ndarray:
    """Return one histogram per feature, reducing each joint histogram to its two marginals."""
    counts = []
    for hist in histograms:
        counts += (
            [np.einsum(f"plab->pl{axis}", hist) for axis in "ab"]
            if hist.ndim == 4
            else [hist]
        )
    return np.array(counts)


def _run_histogram_pass(
    blocks: DataFrame,
    questions: dict[int, _SplitRequest],
    histogram_fn: Callable[
        [Iterable[dict], dict[int, _SplitRequest]], dict[int, np.ndarray]
    ],
    finalize_fn: Callable[[int, _SplitRequest, np.ndarray], pa.RecordBatch],
    schema: str,
) -> pa.Table:
    """Compute histograms over all blocks, sum them by tree, and collect each tree's ``finalize_fn`` result."""
    sc = blocks.sparkSession.sparkContext
    # Broadcast plain dicts: unlike a closure, a broadcast value cannot ship its class definition to executors.
    broadcast_requests = sc.broadcast(
        {tree: vars(request) for tree, request in questions.items()}
    )

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_blocks = (block for batch in batches for block in batch.to_pylist())
        requests = {
            tree: _SplitRequest(**fields)
            for tree, fields in broadcast_requests.value.items()
        }
        for tree, counts in histogram_fn(partition_blocks, requests).items():
            yield _serialize_histograms(tree, counts)

    def merge_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for tree, tree_records in groupby(records, key=lambda record: record["tree"]):
            counts = sum(
                _deserialize_histograms(record).astype(np.int64)
                for record in tree_records
            )
            yield finalize_fn(
                tree, _SplitRequest(**broadcast_requests.value[tree]), counts
            )

    partial_histograms = blocks.mapInArrow(compute_partial_histograms, _COUNTS_SCHEMA)
    max_nodes = max(len(request.nodes) for request in questions.values())
    by_tree = partial_histograms.repartition(
        min(len(questions), sc.defaultParallelism, max_nodes // 16 + 1), "tree"
    )
    try:
        return (
            by_tree.sortWithinPartitions("tree")
            .mapInArrow(merge_histograms, schema)
            .toArrow()
        )
    finally:
        broadcast_requests.destroy()


def _serialize_histograms(tree: int, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize counts by feature, node, label and bin to a ``_COUNTS_SCHEMA`` row, in the smallest dtype that fits."""
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    return pa.record_batch(
        {
            "tree": [tree],
            "nodes": [downcast.shape[1]],
            "kind": [downcast.dtype.str],
            "counts": [downcast.tobytes()],
        }
    )


def _deserialize_histograms(record: dict) -> np.ndarray:
    return np.frombuffer(record["counts"], record["kind"]).reshape(
        -1, record["nodes"], 2, NUM_BINS
    )


def _find_best_splits(
    tree: int,
    question: _SplitRequest,
    counts: np.ndarray,
    weights: Sequence[float],
    min_rows: int,
) -> pa.RecordBatch:
    """Return each node's best split as a ``_SPLITS_SCHEMA`` row, given counts by candidate, node, label and bin."""
    nodes = question.nodes
    left = counts.transpose(2, 1, 0, 3).cumsum(axis=-1, dtype=np.int64)
    total = left[..., -1:]
    right = total - left
    impurity = _weighted_gini(total, weights)
    decrease = impurity - _weighted_gini(left, weights) - _weighted_gini(right, weights)
    # The tolerance stops rounding error from counting as gain when both children have the same class ratio.
    is_valid = (np.minimum(sum(left), sum(right)) >= min_rows) & (
        decrease > impurity * 1e-12
    )
    decrease = np.where(is_valid, decrease, 0)
    node_indices = np.arange(len(nodes))
    best_candidate, cut = np.divmod(
        decrease.reshape(len(nodes), -1).argmax(axis=1), NUM_BINS
    )
    child_counts = np.concatenate(
        [
            left[:, node_indices, best_candidate, cut],
            right[:, node_indices, best_candidate, cut],
        ]
    )
    return pa.record_batch(
        {
            "tree": np.full(len(nodes), tree),
            "node": nodes,
            "feature": question.candidates[best_candidate, node_indices],
            "cut": cut,
            "decrease": decrease[node_indices, best_candidate, cut],
            "sides": child_counts.T.tolist(),
        }
    )


def _splits_to_tuples(splits: pa.Table) -> list[tuple]:
    *scalar_columns, child_counts = splits.sort_by(
        [("tree", "ascending"), ("node", "ascending")]
    ).columns
    child_counts = child_counts.combine_chunks().flatten().to_numpy().reshape(-1, 4)
    return list(
        zip(
            *[column.to_numpy().tolist() for column in scalar_columns],
            child_counts.tolist(),
        )
    )


def _weighted_gini(counts: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Return Gini impurity times total weight. The first axis of ``counts`` is the label."""
    negative = counts[0] * weights[0]
    positive = counts[1] * weights[1]
    return 2 * negative * positive / np.maximum(negative + positive, min(weights))


def _prune_tree(tree: list[Node]) -> list[Node]:
    """Merge sibling leaves that predict the same class, from the bottom up."""
    for node_id, node in reversed(list(enumerate(tree))):
        if node.left is not None:
            left, right = tree[node.left : node.left + 2]
            same_prediction = (left.positive_share > 0.5) == (
                right.positive_share > 0.5
            )
            if left.left is None and right.left is None and same_prediction:
                tree[node_id] = Node(node.label_weights)
    return tree


def _iter_reachable_nodes(tree: list[Node]) -> Iterator[int]:
    stack = [0]
    while stack:
        yield (node_id := stack.pop())
        if (left := tree[node_id].left) is not None:
            stack += (left + 1, left)
