"""Tokenize batches of text and compute 64-bit hashes of words and word shingles."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from againcast.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    run_start_mask,
    mix64,
    concat_ranges,
)

# Lookup table of word bytes: all except space and the control characters from tab to carriage return.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace and ASCII-lowercased. ``slice_weight`` is about half the number
    of shingles that a task compares at once, and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slice_weight: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. Text i has the words in ``bounds[i]:bounds[i + 1]``.

    Word j is ``vocabulary[ids[j]]`` and spans bytes ``starts[j]:ends[j]`` of the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word after ASCII lowercasing."""
        lowercased = pc.ascii_lower(self.vocabulary.view(pa.string())).view(pa.binary())
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, lowercased.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(lowercased))[self.ids]


def tokenize_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> TokenizedTexts:
    data, text_offsets = to_byte_buffers(texts)
    in_word = word_byte_mask[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = build_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), starts, ends, word_offsets
    )


def hash_shingles(
    word_hashes: np.ndarray, word_offsets: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Hash the ``shingle_size`` words starting at each word, truncating at the end of its text."""
    words_left = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes.copy()
    for shift in range(1, shingle_size):
        head = shingles[:-shift]
        np.copyto(
            head,
            head * GOLDEN_GAMMA + word_hashes[shift:],
            where=words_left[:-shift] > shift,
        )
    return mix64(shingles)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``shingle_size`` words yields a single shingle; one with no words yields none.
    """
    words = tokenize_words(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingles = hash_shingles(words.hashes(), words.bounds, shingle_size)[
        concat_ranges(words.bounds[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]
