"""Exact substring deduplication: use suffix sorting to remove long substrings that repeat in the corpus.

A single Burrows-Wheeler transform (BWT) of the corpus would insert one column per byte of the longest
document and rewrite all the data each time. Instead, documents are split into short overlapping
*pieces* (``minimizers``). Identical windows share an anchor, and pieces with the same anchor are
grouped into the same *collection*. Each collection's BWT and longest common prefixes are built column
by column (``collection_bwt``), in passes that sequentially read the previous pass's files and write
new ones to the shared scratch directory.

Two cases need no sorting: an anchor that occurs once has no duplicates, and if all of an anchor's
pieces occur more than once, all their bytes are duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from againcast.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffers,
    run_start_mask,
    extract_byte_ranges,
    build_list_array,
    mix64,
    concat_ranges,
    split_batches,
)
from againcast.llm.census import Fingerprints, map_with_corpus_counts
from againcast.llm.collection_bwt import STATE_SCHEMA, CollectionBwt
from againcast.llm.minimizers import Pieces, split_into_pieces
from againcast.llm.spans import remove_spans
from againcast.llm.staging import salted_lookup, materialize
from againcast.operators.keyed import lookup_join

# Initial anchor length as a fraction of the window. For hot anchors, the remaining span is divided
# by SPAN_DIVISOR on each re-split.
ANCHOR_SHARE = 0.3
SPAN_DIVISOR = 8

# Anchor length, as a fraction of the window, used within a collection to trim piece ends before sorting.
TRIMMING_SHARE = 0.9

_OCCURRENCES_SCHEMA = "row_key binary, copies long, start long, anchor long, echoes boolean, piece binary, text binary"
_RESPLIT_BYTES = 65_536


@dataclass(frozen=True)
class WorkloadSettings:
    """Settings that control how the work is partitioned. They do not affect results.

    A collection holds about ``collection_bytes``. An anchor with more than ``crowd`` distinct pieces is
    re-split using longer anchors. ``columns_per_pass`` BWT columns are inserted between checkpoints.
    """

    collection_bytes: int = 300_000
    crowd: int = 4_000
    columns_per_pass: int = 128


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 200, workload: WorkloadSettings = WorkloadSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` spans and ``kept`` bytes for each input row.

    Texts are treated as UTF-8 bytes. A byte is removed if it is in a ``window``-byte substring that also
    occurs elsewhere, in the same document or another. All occurrences are removed, including the first,
    and matches never cross document boundaries. ``kept`` is binary because removal can split a multibyte
    character. Nothing is removed from null, empty or short texts. Duplicate rows count as copies of each
    other, and null or duplicate ids do not affect the result.
    """
    if window < 1:
        raise ValueError("The window must be at least one byte")
    span = math.ceil((1 - ANCHOR_SHARE) * window)
    occurrences = _split_hot_anchors(
        _find_shared_pieces(docs, window, span), window, span, workload.crowd
    )

    by_anchor = Window.partitionBy("anchor")
    has_shared_anchor = F.col("echoes") | (F.count("*").over(by_anchor) > 1)
    pieces = materialize(
        occurrences.groupBy("anchor", "echoes", "piece", "text")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "is_open", has_shared_anchor & (F.min("copies").over(by_anchor) == 1)
        )
        .where("is_open OR copies > 1")
        .withColumns(
            {"length": F.length("text"), "text": F.expr("IF(is_open, text, NULL)")}
        )
    )
    partial_duplicates = _find_repeats_with_bwt(
        pieces.where("is_open"), window, workload
    )
    full_duplicates = pieces.where("copies > 1").selectExpr(
        "piece", "0L AS first", "bigint(length) AS end"
    )

    piece_positions = occurrences.select("row_key", "start", "piece")
    duplicate_ranges = salted_lookup(
        piece_positions,
        partial_duplicates.unionByName(full_duplicates),
        "piece",
        spread_by="row_key",
    )
    spans = F.expr(
        "collect_list(struct(start + first AS start, start + end AS end)) AS spans"
    )
    return remove_spans(
        docs, materialize(duplicate_ranges.groupBy("row_key").agg(spans))
    )


def _find_shared_pieces(docs: DataFrame, window: int, span: int) -> DataFrame:
    """Return every occurrence of a piece whose anchor appears more than once in the corpus."""

    def compute_fingerprints(texts: pa.ChunkedArray) -> Fingerprints:
        pieces = split_into_pieces(texts, window, span)
        repeats = 1 + pieces.echoes
        return Fingerprints(
            np.repeat(mix64(pieces.anchors), repeats),
            np.repeat(pieces.owners, repeats),
            pieces,
        )

    def build_shared_occurrences(
        chunk: pa.Table, fingerprints: Fingerprints, counts: np.ndarray
    ) -> pa.Table:
        is_shared = counts[lengths_to_offsets(1 + fingerprints.details.echoes)[:-1]] > 1
        chunk_with_start = chunk.append_column(
            "start", pa.array(np.zeros(len(chunk), np.int64))
        )
        return _build_occurrences(
            chunk_with_start, fingerprints.details.where(is_shared)
        )

    return map_with_corpus_counts(
        docs,
        compute_fingerprints,
        build_shared_occurrences,
        _OCCURRENCES_SCHEMA,
        bytes_per_fingerprint=span / 2,
    )


def _split_hot_anchors(
    occurrences: DataFrame, window: int, span: int, max_pieces: int
) -> DataFrame:
    """Re-split the pieces of hot anchors using progressively longer anchors, up to the window length."""
    completed_dfs = []
    while span > 1:
        piece_counts = occurrences.groupBy("anchor").agg(
            F.count_distinct("piece").alias("variety")
        )
        hot_anchors = materialize(
            piece_counts.where(F.col("variety") > max_pieces).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        completed_dfs.append(
            lookup_join(occurrences, hot_anchors, ["anchor"], "left_anti")
        )
        span = math.ceil(span / SPAN_DIVISOR)
        occurrences = materialize(
            _resplit_pieces(
                lookup_join(occurrences, hot_anchors, ["anchor"], "left_semi"),
                window,
                span,
            )
        )
    return reduce(DataFrame.unionByName, completed_dfs, occurrences)


def _resplit_pieces(occurrences: DataFrame, window: int, span: int) -> DataFrame:
    def resplit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _RESPLIT_BYTES):
            yield from _build_occurrences(
                batch, split_into_pieces(batch["text"], window, span)
            ).to_batches()

    return occurrences.mapInArrow(resplit_batches, _OCCURRENCES_SCHEMA)


def _build_occurrences(batch: pa.Table | pa.RecordBatch, pieces: Pieces) -> pa.Table:
    """Build one occurrence row per piece. Each input text begins at byte ``start`` of its document."""
    data, text_offsets = to_byte_buffers(batch["text"])
    texts = extract_byte_ranges(data, pieces.starts, pieces.lengths)
    digests = map(xxhash.xxh3_128_digest, texts.to_numpy(zero_copy_only=False))
    return pa.table(
        {
            "row_key": batch["row_key"].take(pieces.owners),
            "copies": batch["copies"].take(pieces.owners),
            "start": batch["start"].to_numpy()[pieces.owners]
            + pieces.starts
            - text_offsets[pieces.owners],
            "anchor": pieces.anchors.view(np.int64),
            "echoes": pieces.echoes,
            "piece": pa.array(list(digests), pa.binary()),
            "text": texts,
        }
    )


def _find_repeats_with_bwt(
    pieces: DataFrame, window: int, workload: WorkloadSettings
) -> DataFrame:
    """Find the byte range (``first`` to ``end``) of duplicate windows in each ``piece`` that occurs once.

    The windows in a piece start less than one window length apart, so the range is contiguous.
    """
    total_bytes, max_length = pieces.agg(F.sum("length"), F.max("length")).first()
    n_collections = math.ceil((total_bytes or 1) / workload.collection_bytes)
    n_passes = math.ceil((max_length or 1) / workload.columns_per_pass)

    def advance_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.StructArray, CollectionBwt]]:
        """Run one pass, yielding each collection's strings (``piece``, ``offset``) and updated BWT state."""
        for record in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            if "members" in record.schema.names:
                strings, data, lengths = _trim_pieces(
                    record["members"].flatten(), window
                )
                if not len(strings):
                    continue
                state = CollectionBwt.start(data, lengths, cap=window)
            else:
                strings = record["strings"].flatten()
                state = CollectionBwt.from_record(
                    record.drop_columns("strings").to_pylist()[0], cap=window
                )
            state.advance(workload.columns_per_pass)
            yield strings, state

    def emit_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, state in advance_states(batches):
            strings_array = build_list_array(strings, np.array([0, len(strings)]))
            yield pa.RecordBatch.from_pylist([state.to_record()]).append_column(
                "strings", strings_array
            )

    def emit_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, state in advance_states(batches):
            (first, last), offsets = (
                state.repeat_extents(),
                strings.field("offset").to_numpy(),
            )
            extents = {"first": offsets + first, "end": offsets + last + window}
            yield pa.record_batch({"piece": strings.field("piece"), **extents}).filter(
                first >= 0
            ).drop_null()

    member = F.struct(F.expr("IF(copies = 1, piece, NULL) AS piece"), "text")
    collection_id = F.pmod(F.xxhash64("anchor"), F.lit(n_collections))
    states = (
        pieces.groupBy(collection_id)
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )
    schema = f"{STATE_SCHEMA}, strings array<struct<piece: binary, offset: long>>"
    for _ in range(n_passes - 1):
        states = materialize(states.mapInArrow(emit_states, schema))
    return materialize(
        states.mapInArrow(emit_repeats, "piece binary, first long, end long")
    )


def _trim_pieces(
    members: pa.StructArray, window: int
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Trim each piece's leading and trailing windows whose long anchor occurs only once.

    Returns the ``piece`` and ``offset`` structs, concatenated bytes and lengths of the trimmed pieces,
    sorted by descending length.
    """
    data, text_offsets = to_byte_buffers(members.field("text"))
    subpieces = split_into_pieces(
        members.field("text"), window, math.ceil((1 - TRIMMING_SHARE) * window)
    )
    _, anchor_indices, counts = np.unique(
        subpieces.anchors, return_inverse=True, return_counts=True
    )
    subpieces = subpieces.where((counts[anchor_indices] > 1) | subpieces.echoes)
    is_first = run_start_mask(subpieces.owners)
    first_subpieces = subpieces.where(is_first)
    last_subpieces = subpieces.where(np.roll(is_first, -1))
    lengths = last_subpieces.starts + last_subpieces.lengths - first_subpieces.starts
    trimmed = first_subpieces._replace(lengths=lengths).where(np.argsort(-lengths))
    field_arrays = [
        members.field("piece").take(trimmed.owners),
        trimmed.starts - text_offsets[trimmed.owners],
    ]
    strings = pa.StructArray.from_arrays(field_arrays, ["piece", "offset"])
    return (
        strings,
        data[concat_ranges(trimmed.starts, trimmed.lengths)],
        trimmed.lengths,
    )
