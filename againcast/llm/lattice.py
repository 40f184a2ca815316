"""Segmentation lattice for a batch of texts, with a probability for every edge."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from againcast.llm.arrays import build_binary_array, lengths_to_offsets, to_byte_buffers
from againcast.llm.piece_model import PieceModel

# Chunks are processed one byte at a time, so oversized chunks are split after this many characters.
MAX_CHUNK_BYTES = 4_096

# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10]).astype(
    np.uint8
)


class Lattice:
    """Lattice over texts split into *chunks* that no piece crosses. Identical chunks share their nodes.

    ``text_bounds`` and ``stretch_bounds`` are the byte offsets of the texts and chunks, and
    ``stretch_nodes`` holds each chunk's start node. A node's edges are the range
    ``edge_bounds[node]:edge_bounds[node + 1]``. Each edge has a piece ID in ``pieces``, a target node in
    ``targets`` (``end`` at the end of a chunk), and a transition log-probability that accounts for all
    paths that can follow it.
    """

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float):
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(model.prefix, texts, ""),
        )
        data, self.text_bounds = to_byte_buffers(prefixed)
        self.stretch_bounds = _find_chunk_offsets(model, data, self.text_bounds)
        chunks = build_binary_array(data, self.stretch_bounds).dictionary_encode()

        self._piece_lengths = model.lengths
        start_nodes, level_offsets = self._connect(
            model, *to_byte_buffers(chunks.dictionary)
        )
        self.stretch_nodes = start_nodes[chunks.indices.to_numpy()]
        self.log_probabilities = (alpha * model.log_probabilities)[self.pieces]
        self._normalise(level_offsets)
        self._shares = np.exp(self.log_probabilities)
        self._shares[self.edge_bounds[1:] - 1] = np.inf

    def lengths(self, edges: np.ndarray) -> np.ndarray:
        return self._piece_lengths.take(self.pieces.take(edges))

    def draw_edges(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Pick one outgoing edge per node by inverse transform sampling of the uniform ``draws``."""
        edges = self.edge_bounds.take(nodes)
        draws = draws - self._shares.take(edges)
        pending = np.flatnonzero(draws > 0)
        draws = draws.take(pending)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            draws -= self._shares.take(next_edges)
            still_pending = np.flatnonzero(draws > 0)
            pending = pending.take(still_pending)
            draws = draws.take(still_pending)
        return edges

    def _connect(
        self, model: PieceModel, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build one node per byte and its edges. Return each chunk's start node and the level offsets.

        Nodes are numbered by *level*, the number of bytes left in their chunk, so targets precede sources.
        """
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        bytes_left = bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0)))
        self.end = len(data)
        node_at = np.full(self.end + 1, self.end, np.int32)
        node_at[np.argsort(bytes_left, kind="stable")] = np.arange(self.end)
        target_at = node_at.copy()
        target_at[offsets] = self.end

        matches = list(_match_pieces(model, data, bytes_left))
        degrees = np.bincount(
            np.concatenate([node_at[starts] for starts, _ in matches]),
            minlength=self.end,
        )
        self.edge_bounds = lengths_to_offsets(degrees).astype(np.int32)
        self.pieces, self.targets = np.empty((2, self.edge_bounds[-1]), np.int32)
        next_slot = self.edge_bounds[node_at]
        for starts, pieces in reversed(matches):
            edges = next_slot[starts]
            self.pieces[edges], self.targets[edges] = (
                pieces,
                target_at[starts + self._piece_lengths[pieces]],
            )
            next_slot[starts] = edges + 1
        return node_at[offsets[:-1]], lengths_to_offsets(np.bincount(bytes_left)[1:])

    def _normalise(self, level_offsets: np.ndarray) -> None:
        """Run the backward pass, weighting each edge by the total probability of all paths from its target."""
        log_totals = np.zeros(self.end + 1)
        degrees = np.diff(self.edge_bounds)
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(self.edge_bounds[start], self.edge_bounds[end])
            log_weights = (
                self.log_probabilities[edges] + log_totals[self.targets[edges]]
            )
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights, self.edge_bounds[start:end] - edges.start
            )
            self.log_probabilities[edges] = log_weights - np.repeat(
                log_totals[start:end], degrees[start:end]
            )


def _find_chunk_offsets(
    model: PieceModel, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joins.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    for chunk_idx in np.flatnonzero(np.diff(offsets) > MAX_CHUNK_BYTES):
        start, end = offsets[chunk_idx : chunk_idx + 2]
        is_boundary[
            start
            + np.flatnonzero(_UTF8_CHAR_LENGTHS[data[start:end]])[::MAX_CHUNK_BYTES]
        ] = True
    return np.flatnonzero(is_boundary)


def _match_pieces(
    model: PieceModel, data: np.ndarray, bytes_left: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield start positions and piece IDs by piece length, then the byte fallback for unknown characters."""
    transitions = pd.Index(model.steps)
    is_unknown = np.ones(len(data), bool)
    positions = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    length = 0
    while len(positions):
        states = (
            transitions.get_indexer(256 * states + data[length:].take(positions)) + 1
        )
        length += 1
        pieces = model.piece_at.take(states)
        matched = np.flatnonzero(pieces >= 0)
        starts = positions.take(matched)
        is_unknown[starts[_UTF8_CHAR_LENGTHS.take(data.take(starts)) == length]] = False
        yield starts, pieces.take(matched)
        active = np.flatnonzero((states > 0) & (bytes_left.take(positions) > length))
        positions = positions.take(active)
        states = states.take(active)
    yield np.flatnonzero(is_unknown), model.byte_ids[data[is_unknown]]
