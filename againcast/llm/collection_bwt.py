"""Builds the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Uses the column-wise algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each step reads one symbol
from every string, right to left, and inserts the suffix starting there into the sorted suffixes.
Suffixes are never compared directly: both rank and LCP are derived from those of the suffix one symbol
shorter. Shorter strings start in later steps, so that all strings finish in the same step.
"""

from dataclasses import dataclass, fields

import numpy as np

from againcast.llm.arrays import lengths_to_offsets

STATE_SCHEMA = "heights binary, columns binary, bwt binary, lcp binary, rows binary, columns_left long"


@dataclass
class CollectionBwt:
    """Construction state between steps, with one row per inserted suffix in sorted order.

    ``bwt`` holds the symbol preceding each suffix. ``lcp`` holds the LCP with the previous row, capped at
    ``cap``, plus a trailing padding entry. ``rows`` holds the row of each string's longest inserted suffix.
    ``columns`` holds the remaining symbols in processing order, with ``heights[c]`` symbols for column c.
    """

    heights: np.ndarray
    columns: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray
    rows: np.ndarray
    columns_left: int
    cap: int

    @classmethod
    def start(cls, data: np.ndarray, lengths: np.ndarray, cap: int) -> "CollectionBwt":
        """Transpose the strings and insert the initial end markers. Expects non-empty strings, longest first."""
        starts = lengths_to_offsets(lengths)[:-1]
        heights = np.searchsorted(-lengths, -np.arange(lengths[0]))
        columns = [
            data[starts[: heights[column]] + column]
            for column in reversed(range(len(heights)))
        ]
        n_markers = heights[-1]
        bwt = np.zeros(n_markers, np.uint8)
        lcp = np.zeros(n_markers + 1, np.min_scalar_type(cap))
        return cls(
            heights,
            np.concatenate(columns),
            bwt,
            lcp,
            np.arange(n_markers),
            len(heights),
            cap,
        )

    @classmethod
    def from_record(cls, record: dict, cap: int) -> "CollectionBwt":
        dtypes = dict.fromkeys(("heights", "rows"), np.int64) | dict.fromkeys(
            ("columns", "bwt"), np.uint8
        )
        dtypes["lcp"] = np.min_scalar_type(cap)
        arrays = {
            name: np.frombuffer(record[name], dtype).copy()
            for name, dtype in dtypes.items()
        }
        return cls(**arrays, columns_left=record["columns_left"], cap=cap)

    def to_record(self) -> dict:
        """Serialize the state to a record matching ``STATE_SCHEMA``."""
        array_fields = [
            field.name for field in fields(self) if field.type is np.ndarray
        ]
        return {name: getattr(self, name).tobytes() for name in array_fields} | {
            "columns_left": self.columns_left
        }

    def advance(self, n_columns: int) -> None:
        for _ in range(min(n_columns, self.columns_left)):
            self._insert_column()

    def repeat_extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's first and last start offset of a repeated substring of length ``cap``, or -1.

        Requires a completed BWT. A suffix starts a repeat if its LCP with an adjacent row reaches ``cap``.
        Following the LF mapping from a string's end marker visits the rows of all its suffixes.
        """
        is_repeat = np.maximum(self.lcp[:-1], self.lcp[1:]) >= self.cap
        symbols = self.bwt.astype(np.int16)
        symbols[self.rows] = -1
        lf_mapping = np.empty(len(symbols), np.int64)
        lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
        rows = np.arange(len(self.rows))
        first = np.full(len(rows), -1)
        last = np.full(len(rows), -1)
        for column in reversed(range(len(self.heights))):
            active = slice(self.heights[column])
            rows[active] = lf_mapping[rows[active]]
            matches = np.flatnonzero(is_repeat[rows[active]])
            first[matches], last[matches] = column, np.maximum(last[matches], column)
        return first, last

    def _insert_column(self) -> None:
        n_strings, n_rows = len(self.rows), len(self.bwt)
        self.bwt[self.rows], self.columns = (
            self.columns[:n_strings],
            self.columns[n_strings:],
        )
        self.columns_left -= 1
        n_markers = self.heights[max(self.columns_left - 1, 0)]

        # A stable sort by BWT symbol gives the order of the suffixes extended by that symbol (LF mapping).
        sort_order = np.argsort(self.bwt, kind="stable")
        is_longest_suffix = np.zeros(n_rows, bool)
        is_longest_suffix[self.rows] = True
        ranks = np.flatnonzero(is_longest_suffix.take(sort_order))
        ranks = ranks[np.argsort(-sort_order[ranks])]
        prev_lcp, next_lcp = self._common_prefixes(sort_order, ranks)

        new_rows = n_markers + ranks
        self.rows[np.argsort(-self.rows)] = new_rows
        self.rows = np.concatenate([self.rows, np.arange(n_strings, n_markers)])
        is_existing = np.ones(n_rows + n_markers, bool)
        is_existing[self.rows] = False
        bwt = np.zeros(len(is_existing), np.uint8)
        lcp = np.zeros(len(is_existing) + 1, self.lcp.dtype)
        bwt[is_existing], lcp[:-1][is_existing] = self.bwt, self.lcp[:-1]
        lcp[new_rows], lcp[new_rows + 1] = prev_lcp, next_lcp
        self.bwt, self.lcp = bwt, lcp

    def _common_prefixes(
        self, sort_order: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each new suffix's LCP with the previous and next suffix: 0 if their first symbols differ,
        otherwise 1 plus the minimum LCP between the rows of the shorter suffixes, capped at ``cap``.

        ``ranks`` is ordered by descending row so that ``reduceat`` does no work between consecutive ranges.
        """
        rows = sort_order[ranks]
        prev_rows = sort_order.take(ranks - 1, mode="clip")
        next_rows = sort_order.take(ranks + 1, mode="clip")
        has_prev = (prev_rows < rows) & (self.bwt[prev_rows] == self.bwt[rows])
        has_next = (next_rows > rows) & (self.bwt[next_rows] == self.bwt[rows])
        bounds = (
            np.column_stack(
                [
                    np.where(has_prev, prev_rows, rows),
                    rows,
                    np.where(has_next, next_rows, rows),
                ]
            )
            + 1
        )
        prefix_lengths = (
            np.minimum(np.minimum.reduceat(self.lcp, bounds.ravel()), self.cap - 1) + 1
        )
        return prefix_lengths[::3] * has_prev, prefix_lengths[1::3] * has_next
