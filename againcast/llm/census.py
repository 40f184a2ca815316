"""Computes corpus-wide occurrence counts for each document's fingerprints.

One row per fingerprint would be many times the size of the corpus. Instead, documents are
hash-partitioned into chunks of a few megabytes. Each chunk pre-aggregates its fingerprint counts and
sends them as packed arrays to the shards of a count table, and each shard returns the totals in the
same order. The numbers of chunks and shards scale with the corpus to keep their sizes bounded. Even a
fingerprint that occurs in every document adds only one entry per chunk to its shard.
"""

import math
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from againcast.llm.arrays import build_binary_array, to_byte_buffers, run_start_mask
from againcast.llm.corpus import row_key, texts
from againcast.llm.staging import materialize
from againcast.operators.ranges import task_count

CHUNK_BYTES = 2_000_000
ROW_BYTES = 64
FINGERPRINTS_PER_SHARD = 1_500_000
MAX_FINGERPRINT_COUNT = np.iinfo(np.uint16).max


class Fingerprints(NamedTuple):
    """A chunk's 64-bit hashes (``values``), their document indices (``owners``) and pass-through ``details``."""

    values: np.ndarray
    owners: np.ndarray
    details: Any


def map_with_corpus_counts(
    docs_df: DataFrame,
    fingerprint_fn: Callable[[pa.ChunkedArray], Fingerprints],
    map_fn: Callable[[pa.Table, Fingerprints, np.ndarray], pa.Table],
    schema: str,
    bytes_per_fingerprint: float,
) -> DataFrame:
    """Apply ``map_fn`` to each chunk with its corpus-wide fingerprint counts and materialize the result.

    ``fingerprint_fn`` receives a chunk's texts. ``map_fn`` receives the chunk (deduplicated rows with
    ``doc_id``, ``text``, ``row_key`` and ``copies``), its fingerprints, and a count for each. Equal
    fingerprints get the same count in every chunk. Counts saturate at ``MAX_FINGERPRINT_COUNT``. Hash
    collisions overcount about one fingerprint in 3,000, but never cause an undercount.
    """
    texts_df = texts(docs_df)
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    n_tasks = task_count(docs_df.sparkSession)
    n_chunks = max(n_tasks, math.ceil(total_bytes / CHUNK_BYTES))
    n_shards = max(
        n_tasks, math.ceil(total_bytes / bytes_per_fingerprint / FINGERPRINTS_PER_SHARD)
    )

    def request_counts(key: tuple[pa.Scalar], chunk: pa.Table) -> pa.Table:
        hashes = fingerprint_fn(chunk["text"])
        copies = chunk["copies"].to_numpy()[hashes.owners]
        return _build_count_requests(
            key[0].as_py(), _compute_cell_ids(hashes, n_shards), copies
        )

    def map_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        hashes = fingerprint_fn(chunk["text"])
        counts = to_byte_buffers(responses.sort_by("shard")["counts"])[0].view(
            np.uint16
        )
        return map_fn(
            chunk,
            hashes,
            counts[
                np.unique(_compute_cell_ids(hashes, n_shards), return_inverse=True)[1]
            ],
        )

    grouped_chunks = (
        texts_df.mapInArrow(
            _collapse_duplicate_rows, "doc_id long, text string, copies long"
        )
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)))
        .repartition("chunk")
        .groupBy("chunk", "doc_id", "text")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("row_key", row_key())
        .groupBy("chunk")
    )
    requests = grouped_chunks.applyInArrow(
        request_counts, "chunk long, shard long, cells binary, counts binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        _resolve_count_requests, "chunk long, shard long, counts binary"
    )
    return materialize(
        grouped_chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
            map_chunk, schema
        )
    )


def _collapse_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicate rows before the shuffle to limit skew, as they all hash to the same chunk."""
    for batch in batches:
        if len(batch["doc_id"].unique()) == len(batch):
            yield batch.append_column("copies", pa.array(np.ones(len(batch), np.int64)))
        else:
            grouped = pa.table(batch).group_by(["doc_id", "text"], use_threads=False)
            row_counts = grouped.aggregate([([], "count_all")])
            yield from row_counts.rename_columns({"count_all": "copies"}).to_batches()


def _compute_cell_ids(fingerprints: Fingerprints, n_shards: int) -> np.ndarray:
    """Return IDs with the shard in the upper 32 bits and the cell within that shard in the lower 32."""
    return fingerprints.values % np.uint64(n_shards << 32)


def _build_count_requests(
    chunk_id: int, cell_ids: np.ndarray, copies: np.ndarray
) -> pa.Table:
    """Build one request row per shard with the chunk's distinct cells in that shard and their local counts."""
    unique_cells, counts = np.unique(cell_ids, return_counts=True)
    np.add.at(
        counts,
        np.searchsorted(unique_cells, cell_ids[copies > 1]),
        copies[copies > 1] - 1,
    )
    shard_starts = np.flatnonzero(run_start_mask(unique_cells >> 32))
    offsets = np.append(shard_starts, len(unique_cells))
    return pa.table(
        {
            "chunk": np.full(len(shard_starts), chunk_id),
            "shard": (unique_cells[shard_starts] >> 32).astype(np.int64),
            "cells": build_binary_array(unique_cells.astype(np.uint32), offsets),
            "counts": build_binary_array(_clip_counts(counts), offsets),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    cell_bytes, byte_offsets = to_byte_buffers(questions["cells"])
    inverse_indices = np.unique(cell_bytes.view(np.uint32), return_inverse=True)[1]
    totals = _clip_counts(
        np.bincount(
            inverse_indices, to_byte_buffers(questions["counts"])[0].view(np.uint16)
        )
    )
    counts = build_binary_array(
        totals[inverse_indices], byte_offsets // np.uint32().itemsize
    )
    return questions.select(["chunk", "shard"]).append_column("counts", counts)


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_FINGERPRINT_COUNT).astype(np.uint16)
