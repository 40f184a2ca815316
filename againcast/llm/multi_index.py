"""Binary vector encoding and single-shard search with one hash table per substring.

Vectors are encoded with a learned rotation (iterative quantisation; Gong and Lazebnik 2011). By the
pigeonhole principle, two codes within a Hamming radius are close in at least one substring, so probing
the substring tables finds every match (multi-index hashing; Norouzi, Punjani and Fleet 2012).
"""

from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from againcast.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
)

_ELEMENTS_PER_BATCH = 100_000


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. Tables work best with about one bucket (of ``2 ** substring_bits``) per shard row.

    The rotation is trained on a hash-based sample of at most ``sample_rows`` vectors; all rows are indexed.
    """

    substrings: int = 12
    substring_bits: int = 14
    shard_rows: int = 16_384
    block_rows: int = 16_384
    sample_rows: int = 10_000
    iterations: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.substring_bits <= 16:
            raise ValueError("A substring has 1 to 16 bits")

    @property
    def bits(self) -> int:
        return self.substrings * self.substring_bits


@dataclass(frozen=True)
class Coder:
    layout: IndexSettings
    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, settings: IndexSettings) -> "Coder":
        """Learn a rotation of the unit vectors' principal axes that minimises sign quantisation error."""
        mean = sample.sum(axis=0) / (len(sample) + 1)
        centred = sample - mean
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][
            :, : settings.bits
        ]
        projected = centred @ axes
        target = np.random.default_rng(settings.seed).standard_normal(
            (axes.shape[1], settings.bits)
        )
        for _ in range(settings.iterations + 1):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = projected.T @ np.sign(projected @ rotation) + rotation
        return cls(settings, mean, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of substring values."""
        signs = (vectors - self.mean) @ self.projection > 0
        substrings = signs.reshape(
            -1, self.layout.substrings, self.layout.substring_bits
        )
        return (substrings @ (1 << np.arange(self.layout.substring_bits))).astype(
            np.uint16
        )

    def radius_for(
        self, vectors: np.ndarray, cosines: np.ndarray, recall: float
    ) -> np.ndarray:
        """Return each unit vector's Hamming radius for reaching ``recall`` at the given cosine similarity.

        Each bit differs with probability angle / pi, where the angle is measured from the mean.
        """
        half_chord = np.sqrt(np.clip((1 - cosines) / 2, 0, 1))
        flip_prob = (
            2
            / np.pi
            * np.arcsin(
                np.minimum(half_chord / np.linalg.norm(vectors - self.mean, axis=1), 1)
            )
        )
        expected = self.layout.bits * flip_prob
        margin = NormalDist().inv_cdf(recall) * np.sqrt(expected * (1 - flip_prob))
        return np.minimum(np.ceil(expected + margin), self.layout.bits).astype(np.int64)


class SubstringTables:
    """One hash table per substring, mapping substring values to shard rows."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        buckets = np.arange(1 << substring_bits)
        self._flips = [
            buckets[np.bitwise_count(buckets) == count]
            for count in range(substring_bits + 1)
        ]
        self._rows = [np.argsort(values, kind="stable") for values in codes.T]
        self._bounds = [
            lengths_to_offsets(np.bincount(values, minlength=len(buckets)))
            for values in codes.T
        ]

    def probe(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) pairs. Probing radii 0 to ``radius`` finds every code within it.

        Each radius extends one table's search by one bit, so any unseen code is more than ``radius`` away.
        """
        distance, table = divmod(radius, len(self._rows))
        buckets = codes[:, table, None] ^ self._flips[distance]
        counts = np.diff(self._bounds[table]).take(buckets)
        non_empty = np.flatnonzero(counts > 0)
        indices = concat_ranges(
            self._bounds[table].take(buckets.take(non_empty)), counts.take(non_empty)
        )
        return lengths_to_parent_indices(counts.sum(axis=1)), self._rows[table].take(
            indices
        )


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, matched id and cosine similarity."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best_with(self, other: "Hits", k: int) -> tuple["Hits", np.ndarray]:
        """Merge with ``other`` and return each query's top ``k`` distinct ids, plus a mask of the k-th hits."""
        queries, ids, scores = (
            np.concatenate(pair) for pair in zip(self, other, strict=True)
        )
        order = np.lexsort((-scores, ids, queries))
        order = order[run_start_mask(queries[order]) | run_start_mask(ids[order])]
        order = order[np.lexsort((-scores[order], queries[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[ranks < k]
        return (
            Hits(queries[order], ids[order], scores[order]),
            ranks[ranks < k] == k - 1,
        )


class IndexShard:
    def __init__(
        self, coder: Coder, ids: np.ndarray, unit_vectors: np.ndarray, codes: np.ndarray
    ):
        self._coder = coder
        self._ids = ids
        self._units = unit_vectors
        self._words = _pack_codes(codes)
        self._tables = SubstringTables(codes, coder.layout.substring_bits)

    def nearest(
        self,
        ids: np.ndarray,
        query_vectors: np.ndarray,
        radii: np.ndarray,
        k: int,
        recall: float | None,
    ) -> Hits:
        """Return each query's top ``k`` by cosine similarity within its radius, excluding its own id.

        If ``recall`` is set, the radius shrinks to the one required by the current k-th best score.
        """
        codes = self._coder.encode(query_vectors)
        radii = radii.copy()
        top_hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        packed_codes = _pack_codes(codes)
        min_scores = np.full(len(ids), -np.inf)
        unseen = np.ones(len(ids) * len(self._ids), bool)
        for radius in range(self._coder.layout.bits + 1):
            if not len(active := np.flatnonzero(radii >= radius)):
                break
            active_indices, rows = self._tables.probe(codes[active], radius)
            pairs = (active * len(self._ids)).take(active_indices) + rows
            new_indices = np.flatnonzero(unseen.take(pairs))
            unseen[pairs.take(new_indices)] = False
            queries = active.take(active_indices.take(new_indices))
            rows = rows.take(new_indices)
            diff_bits = packed_codes.take(queries, axis=1) ^ self._words.take(
                rows, axis=1
            )
            in_radius = np.flatnonzero(
                np.bitwise_count(diff_bits).sum(axis=0) <= radii.take(queries)
            )
            queries = queries.take(in_radius)
            rows = rows.take(in_radius)
            candidates = Hits(
                queries, self._ids[rows], self._cosines(query_vectors, queries, rows)
            )
            is_eligible = (candidates.scores >= min_scores[queries]) & (
                candidates.ids != ids[queries]
            )
            top_hits, is_kth = top_hits.best_with(
                Hits(*(values[is_eligible] for values in candidates)), k
            )
            full_queries = top_hits.queries[is_kth]
            min_scores[full_queries] = top_hits.scores[is_kth]
            if recall is not None:
                required_radii = self._coder.radius_for(
                    query_vectors[full_queries], min_scores[full_queries], recall
                )
                radii[full_queries] = np.minimum(radii[full_queries], required_radii)
        return top_hits

    def _cosines(
        self, query_vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities with row-wise sums, so identical vectors tie exactly at any position."""
        cosines = np.empty(len(rows))
        batch_size = max(1, _ELEMENTS_PER_BATCH // query_vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            cosines[batch] = (
                query_vectors[queries[batch]] * self._units[rows[batch]]
            ).sum(axis=1)
        return cosines


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack each code into a column of 64-bit words, with four substrings per word."""
    padded = np.pad(codes, [(0, 0), (0, -codes.shape[1] % 4)])
    return np.ascontiguousarray(np.ascontiguousarray(padded).view(np.uint64).T)
