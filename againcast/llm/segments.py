"""Maximal scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A scored range of elements from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    score: float


class _CandidateSegment(NamedTuple):
    """A segment that may still be extended.

    ``low`` and ``high`` are the cumulative scores at its start and end. ``lower`` is the stack index
    of the nearest earlier candidate with a smaller ``low``.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positions: Iterable[int], scores: Iterable[float], background_score: float
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa 1999).

    The sequence has positive ``scores`` at the ascending ``positions`` and ``background_score`` elsewhere.
    """
    stack: list[_CandidateSegment] = []
    total, next_position = 0.0, 0
    for position, score in zip(positions, scores, strict=True):
        first = position
        low = total + background_score * (position - next_position) if stack else 0.0
        total, next_position = low + score, position + 1
        index = len(stack) - 1
        while True:
            while index >= 0 and stack[index].low >= low:
                index = stack[index].lower
            if index < 0 or stack[index].high >= total:
                break
            to_merge = stack[index]
            del stack[index:]
            first = to_merge.first
            low = to_merge.low
            index = to_merge.lower
        stack.append(_CandidateSegment(first, position, low, total, index))
    return [
        Segment(candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in stack
    ]


@dataclass(frozen=True)
class ChanceSegments:
    """Null model of how often segments occur by chance (Karlin and Altschul 1990).

    In a sequence of n elements, the expected number of segments scoring at least x is
    ``rate * n * exp(-decay * x)``, so the maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_elements: int) -> "ChanceSegments":
        """Fit the model to the upper half of the scores observed under the null hypothesis.

        Log-odds scores have a decay of 1, used as the prior, and a rate of at most 1. Both parameters
        default to 1 if there are no scores.
        """
        if not len(scores):
            return cls(rate=1.0, decay=1.0)
        threshold = float(np.median(scores))
        excess = scores[scores >= threshold] - threshold
        decay = (len(excess) + 5) / (float(excess.sum()) + threshold + 5)
        return cls(
            (len(excess) + 1) / (n_elements + 1) * math.exp(decay * threshold), decay
        )

    def surprise(self, score: float, n_elements: int) -> float:
        """Return the negative log E-value, where E is the expected count of chance segments >= ``score``."""
        return self.decay * score - math.log(self.rate * n_elements)

    def p_value(self, score: float, n_elements: int) -> float:
        return -math.expm1(-math.exp(-self.surprise(score, n_elements)))
