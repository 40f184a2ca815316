"""A SentencePiece vocabulary as arrays that travel with a task."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from againcast.llm.arrays import build_binary_array, lengths_to_offsets, to_byte_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# A byte that stands in for an unknown character scores this much below the rarest piece.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """Pieces as UTF-8 bytes, with a trie over them.

    State 0 is the root. A byte leads from a state to 1 + the place of ``256 * state + byte`` in
    ``steps``, and ``piece_at`` holds the id that a state spells, or -1. ``joins[a, b]`` says whether
    byte b may follow byte a inside a piece or a character.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    piece_at: np.ndarray
    joins: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model with byte fallback; by default ``DEFAULT_MODEL`` in the folder ``TOKENIZER_DIR``.

        A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so these get
        probabilities by Zipf's law. Texts are taken as they are, without Unicode normalisation.
        """
        source = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(source.get_piece_size())
        byte_ids = [source.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(source.is_byte, byte_ids)):
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text"
            )
        special = (
            source.is_byte,
            source.is_control,
            source.is_unknown,
            source.is_unused,
        )
        ordinary = [piece for piece in ids if not any(test(piece) for test in special)]
        spellings = [b""] * len(ids)
        for byte, piece in enumerate(byte_ids):
            spellings[piece] = bytes([byte])
        for piece in ordinary:
            spellings[piece] = (
                source.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            )

        scores = _log_probabilities(
            np.array([source.get_score(piece) for piece in ordinary])
        )
        log_probabilities = np.full(len(ids), scores.min() - FALLBACK_PENALTY)
        log_probabilities[ordinary] = scores
        trie = _build_trie({piece: spellings[piece] for piece in ordinary})
        prefix = " " if source.normalize("a").startswith(SPACE_MARK) else ""
        return cls(
            pa.array(spellings, pa.binary()),
            log_probabilities,
            np.array(byte_ids, np.int32),
            *trie,
            prefix,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(to_byte_buffers(self.spellings)[1]).astype(np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids spells, without the leading space that encoding adds."""
        data, piece_bounds = to_byte_buffers(self.spellings.take(ids.flatten()))
        bounds = piece_bounds[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        starts = bounds[:-1][np.diff(bounds) > 0]
        added = starts[data[starts] == ord(self.prefix)] if self.prefix else starts[:0]
        return build_binary_array(
            np.delete(data, added), bounds - np.searchsorted(added, bounds)
        )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


def _build_trie(
    spellings: dict[int, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    states: dict[int, int] = {}
    ends = {}
    joins = np.zeros((256, 256), bool)
    joins[:, 0x80:0xC0] = True
    for piece, spelling in spellings.items():
        state = 0
        for byte in spelling:
            state = states.setdefault(256 * state + byte, len(states) + 1)
        ends[state] = piece
        for pair in pairwise(spelling):
            joins[pair] = True
    piece_at = np.full(len(states) + 1, -1, np.int32)
    piece_at[list(ends)] = list(ends.values())
    return np.array(list(states)), piece_at, joins
