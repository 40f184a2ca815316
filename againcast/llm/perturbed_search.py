"""Sample distinct segmentations for a batch of texts using A* search with Gumbel-perturbed scores.

Adding independent Gumbel noise to each segmentation's log-probability and taking the top k is equivalent
to sampling without replacement (Kool, van Hoof and Welling 2019). The noise is sampled top-down
(Maddison, Tarlow and Minka 2014): a hypothesis is a path prefix in the lattice, and its priority is the
maximum perturbed score of its completions, sampled from their total probability. This heuristic is
exact, so each hypothesis popped from the frontier is completed without backtracking. The alternative
edges along its path are added to the frontier with noise truncated at its score.

The search is vectorised across the batch, and all noise is a hash of a text's seed and a position.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from againcast.llm.arrays import (
    GOLDEN_GAMMA,
    build_list_array,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
)
from againcast.llm.lattice import Lattice

# Gumbel noise generated from 52 random bits has a range below 41. Once a path's log-probability falls
# this far below that of its hypothesis, none of its branches can be popped from the frontier.
MAX_LOG_PROB_DROP = 48.0

# Each sampling phase uses its own random stream.
_RANDOM_STREAMS = _COMPLETING, _DEPARTING, _BRANCHING = range(3)


class Samples(NamedTuple):
    """``ids[j]`` holds the j-th segmentation of each text. Scores are NaN for texts without a j-th one."""

    ids: list[pa.Array]
    log_probabilities: np.ndarray
    log_inclusions: np.ndarray


class _Hypotheses(NamedTuple):
    """Path prefixes that follow one of a text's earlier ``samples`` to a byte offset, then branch off."""

    texts: np.ndarray
    samples: np.ndarray
    positions: np.ndarray
    edges: np.ndarray
    log_probabilities: np.ndarray
    priorities: np.ndarray

    def at(self, indices: np.ndarray) -> "_Hypotheses":
        return _Hypotheses(*(values[indices] for values in self))

    def plus(self, other: "_Hypotheses") -> "_Hypotheses":
        return _Hypotheses(*map(np.concatenate, zip(self, other, strict=True)))

    def best_and_rest(self) -> tuple["_Hypotheses", "_Hypotheses"]:
        best = _top_k_per_text(self.texts, self.priorities, 1)
        return self.at(best), self.at(np.delete(np.arange(len(self.texts)), best))


class _SamplePath(NamedTuple):
    """One sampled path per text, flattened. The steps of text i are at ``bounds[i]:bounds[i + 1]``."""

    positions: np.ndarray
    edges: np.ndarray
    log_probabilities: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        totals = np.zeros(len(self.bounds) - 1)
        has_steps = np.diff(self.bounds) > 0
        totals[has_steps] = np.add.reduceat(
            self.log_probabilities, self.bounds[:-1][has_steps]
        )
        return totals


class PerturbedSearch:
    def __init__(self, lattice: Lattice, seeds: np.ndarray, k: int):
        self._lattice = lattice
        self._seeds = seeds
        self._k = k
        self._starts = lattice.text_bounds[:-1]
        self._ends = lattice.text_bounds[1:]
        self._stretch_texts = lengths_to_parent_indices(
            np.diff(np.searchsorted(lattice.stretch_bounds, lattice.text_bounds))
        )
        # The edge starting at each (sample, byte offset), or -1 if there is none.
        self._paths = np.full((k, lattice.text_bounds[-1]), -1, np.int32)

    def run(self) -> Samples:
        """Return the top k segmentations by perturbed score. The next best score is the inclusion threshold."""
        n_texts = len(self._seeds)
        texts = np.arange(n_texts)
        unset = np.zeros(n_texts, np.int64)
        current = _Hypotheses(
            texts,
            unset,
            self._starts,
            unset,
            np.zeros(n_texts),
            _sample_gumbel(self._seeds),
        )
        frontier = current.at(texts[:0])
        ids = []
        log_probs = np.full((self._k, n_texts), np.nan)
        for sample in range(self._k):
            prefix_ends = self._complete(sample, current)
            path = self._walk(sample)
            ids.append(
                build_list_array(self._lattice.pieces.take(path.edges), path.bounds)
            )
            log_probs[sample, current.texts] = path.totals()[current.texts]
            branches = self._branches(
                sample, self._departures(sample, current, path, prefix_ends)
            )
            current, frontier = frontier.plus(branches).best_and_rest()
        thresholds = np.full(n_texts, -np.inf)
        thresholds[current.texts] = current.priorities
        return Samples(
            ids, log_probs, _log_exceedance_probability(log_probs - thresholds)
        )

    def _complete(self, sample: int, current: _Hypotheses) -> np.ndarray:
        """Extend each hypothesis to its best completion, which is equivalent to ancestral sampling.

        Chunks are independent, so all are traversed at once. Returns the offsets where sampling started.
        """
        lattice = self._lattice
        path = self._paths[sample]
        prefix_ends = current.positions
        nodes = np.full(len(prefix_ends), lattice.end)
        if sample:
            lengths = current.positions - self._starts[current.texts]
            prefix_positions = concat_ranges(self._starts[current.texts], lengths)
            path[prefix_positions] = self._paths[
                np.repeat(current.samples, lengths), prefix_positions
            ]
            path[current.positions] = current.edges
            prefix_ends = prefix_ends + lattice.lengths(current.edges)
            nodes = lattice.targets[current.edges]
        sampling_starts = self._ends.copy()
        sampling_starts[current.texts] = prefix_ends
        remaining_chunks = np.flatnonzero(
            lattice.stretch_bounds[:-1] >= sampling_starts[self._stretch_texts]
        )

        texts = np.concatenate([current.texts, self._stretch_texts[remaining_chunks]])
        positions = np.concatenate(
            [prefix_ends, lattice.stretch_bounds[remaining_chunks]]
        )
        nodes = np.concatenate([nodes, lattice.stretch_nodes[remaining_chunks]])
        while len(active := np.flatnonzero(nodes != lattice.end)):
            texts = texts.take(active)
            positions = positions.take(active)
            nodes = nodes.take(active)
            edges = lattice.draw_edges(
                nodes,
                _sample_uniform(self._counters(sample, _COMPLETING, texts, positions)),
            )
            path[positions] = edges
            positions = positions + lattice.lengths(edges)
            nodes = lattice.targets.take(edges)
        return prefix_ends

    def _walk(self, sample: int) -> _SamplePath:
        lattice = self._lattice
        positions = np.flatnonzero(self._paths[sample] >= 0)
        edges = self._paths[sample].take(positions)
        offsets = np.searchsorted(positions, lattice.text_bounds)
        return _SamplePath(
            positions, edges, lattice.log_probabilities.take(edges), offsets
        )

    def _departures(
        self,
        sample: int,
        current: _Hypotheses,
        path: _SamplePath,
        prefix_ends: np.ndarray,
    ) -> _Hypotheses:
        """Return the best branch points on the new paths, limited to the number that can still be popped.

        Each holds the path's own edge, the prefix log-probability and the priority of the alternative edges.
        """
        starts = np.searchsorted(path.positions, prefix_ends)
        ends = path.bounds[current.texts + 1]
        log_prob_drops = [
            _cumulative_log_prob_drop(path.log_probabilities[a:b])
            for a, b in zip(starts, ends, strict=True)
        ]
        counts = np.fromiter(map(len, log_prob_drops), np.int64)
        steps = concat_ranges(starts, counts)
        branch_indices = np.flatnonzero(path.log_probabilities[steps] < 0)
        steps = steps[branch_indices]
        parents = lengths_to_parent_indices(counts)[branch_indices]
        prefix_log_probs = (
            current.log_probabilities[parents]
            + np.concatenate([[], *log_prob_drops])[branch_indices]
        )

        texts = current.texts[parents]
        positions = path.positions[steps]
        branch_log_probs = prefix_log_probs + np.log(
            -np.expm1(path.log_probabilities[steps])
        )
        perturbed = branch_log_probs + _sample_gumbel(
            self._counters(sample, _DEPARTING, texts, positions)
        )
        best = _top_k_per_text(texts, perturbed, self._k - sample)
        truncated = -np.logaddexp(-perturbed[best], -current.priorities[parents[best]])
        samples = np.full(len(best), sample)
        edges = path.edges[steps[best]]
        return _Hypotheses(
            texts[best],
            samples,
            positions[best],
            edges,
            prefix_log_probs[best],
            truncated,
        )

    def _branches(self, sample: int, branch_points: _Hypotheses) -> _Hypotheses:
        """Create a hypothesis per alternative edge, perturbed so the best inherits its branch point's priority."""
        lattice = self._lattice
        nodes = np.searchsorted(lattice.edge_bounds, branch_points.edges, "right") - 1
        degrees = lattice.edge_bounds[nodes + 1] - lattice.edge_bounds[nodes]
        edges = concat_ranges(lattice.edge_bounds[nodes], degrees)
        parent_indices = lengths_to_parent_indices(degrees)
        is_alternative = edges != branch_points.edges[parent_indices]
        edges = edges[is_alternative]
        parent_indices = parent_indices[is_alternative]

        parents = branch_points.at(parent_indices)
        scores = parents.log_probabilities + lattice.log_probabilities[edges]
        counters = mix64(
            self._counters(sample, _BRANCHING, parents.texts, parents.positions)
        )
        perturbed = scores + _sample_gumbel(
            counters + GOLDEN_GAMMA * lattice.pieces[edges].astype(np.uint64)
        )
        max_perturbed = np.full(len(nodes), -np.inf)
        np.maximum.at(max_perturbed, parent_indices, perturbed)
        with np.errstate(divide="ignore"):
            log_gap = (
                np.log(-np.expm1(perturbed - max_perturbed[parent_indices])) - perturbed
            )
        priorities = -np.logaddexp(log_gap, -parents.priorities)
        return parents._replace(
            edges=edges, log_probabilities=scores, priorities=priorities
        )

    def _counters(
        self, sample: int, stream: int, texts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return per-text RNG counters that do not depend on the text's position in the batch."""
        stream_seeds = mix64(
            mix64(self._seeds) + np.uint64(1 + len(_RANDOM_STREAMS) * sample + stream)
        )
        base_counters = stream_seeds - GOLDEN_GAMMA * self._starts.view(np.uint64)
        return base_counters.take(texts) + GOLDEN_GAMMA * positions.view(np.uint64)


def _cumulative_log_prob_drop(log_probs: np.ndarray) -> np.ndarray:
    """Return the cumulative log-probability before each step, cut off at ``-MAX_LOG_PROB_DROP``."""
    cumulative = np.zeros(len(log_probs))
    np.cumsum(log_probs[:-1], out=cumulative[1:])
    return cumulative[: np.count_nonzero(cumulative > -MAX_LOG_PROB_DROP)]


def _top_k_per_text(texts: np.ndarray, priorities: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest priorities for each text."""
    remaining, selected = priorities.copy(), []
    for _ in range(k):
        max_priorities = np.full(texts.max(initial=0) + 1, np.finfo(float).min)
        np.maximum.at(max_priorities, texts, remaining)
        max_indices = np.flatnonzero(remaining == max_priorities[texts])
        selected.append(
            max_indices[np.unique(texts[max_indices], return_index=True)[1]]
        )
        remaining[selected[-1]] = -np.inf
    return np.concatenate(selected)


def _log_exceedance_probability(margins: np.ndarray) -> np.ndarray:
    """Return log P(margin + Gumbel noise > 0), approximated by the margin itself when it is very negative."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )


def _sample_uniform(counters: np.ndarray) -> np.ndarray:
    return ((mix64(counters) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _sample_gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_sample_uniform(counters)))
