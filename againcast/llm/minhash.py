"""MinHash signatures and LSH banding for ranges of shingles."""

from dataclasses import dataclass

import numpy as np

from againcast.llm.arrays import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme. Two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.995, max_hashes: int = 72
    ) -> "Banding":
        """Choose the most rows per band (fewest false positives) that achieve ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).collision_probability(
                    threshold
                ) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of band keys per shingle range. Ranges must be non-empty and sorted by start."""
        values = np.append(shingles, np.uint64(0)).astype(np.uint32) | 1
        boundaries = np.column_stack([starts, ends]).ravel()
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        keys = np.empty((len(starts), self.bands), np.uint64)
        for band, permutations in enumerate(multipliers.reshape(self.bands, self.rows)):
            key = np.full(len(starts), band, np.uint64)
            for multiplier in permutations:
                key = (
                    key * GOLDEN_GAMMA
                    + np.minimum.reduceat(values * multiplier, boundaries)[::2]
                )
            keys[:, band] = mix64(key)
        return keys
