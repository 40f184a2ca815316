"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's minimum hash, comparing the upper 32 bits and taking the leftmost tie."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size += step
    return keys.astype(np.uint32)


def to_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array (the inverse of ``to_byte_buffers``). Offsets count elements, not bytes."""
    offset_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte ranges into a binary array."""
    raw_bytes = data.tobytes()
    ranges = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([raw_bytes[start:end] for start, end in ranges], pa.binary())


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total weight exceeds ``limit`` by at most their last element."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound a task's working memory."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)
