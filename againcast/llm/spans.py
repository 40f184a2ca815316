"""Remove byte spans from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from againcast.llm import arrays
from againcast.llm.corpus import row_key, texts

_BATCH_BYTES = 8_000_000


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every input row with its spans removed. Spans may overlap and need not be sorted.

    ``spans`` has one row per ``row_key`` with an array ``spans`` of ``start`` and ``end`` UTF-8 byte
    offsets (end exclusive). The result has ``doc_id``, the other columns of ``spans`` (null for
    unmatched rows), ``n_bytes``, ``n_removed``, the merged ``removed`` spans and the ``kept`` bytes.
    """
    joined_df = (
        texts(docs)
        .withColumn("row_key", row_key())
        .join(spans, "row_key", "left")
        .drop("row_key")
    )
    passthrough_ddl = joined_df.drop("text", "spans").schema.toDDL()
    added_ddl = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    return joined_df.mapInArrow(
        _remove_spans_from_batches, f"{passthrough_ddl}, {added_ddl}"
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        data, text_offsets = arrays.to_byte_buffers(batch["text"])
        row_indices, starts, ends = _merge_spans(batch["spans"], text_offsets)
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        removed_spans = pa.StructArray.from_arrays(
            [starts - text_offsets[row_indices], ends - text_offsets[row_indices]],
            ["start", "end"],
        )
        yield (
            batch.drop_columns(["text", "spans"])
            .append_column("n_bytes", pa.array(np.diff(text_offsets)))
            .append_column("n_removed", pa.array(np.diff(cumulative_removed)))
            .append_column(
                "removed", arrays.build_list_array(removed_spans, span_offsets)
            )
            .append_column(
                "kept",
                arrays.build_binary_array(
                    data[keep_mask], text_offsets - cumulative_removed
                ),
            )
        )


def _merge_spans(
    spans: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text.

    Returns the merged spans' row indices and their start and end offsets in the batch's byte buffer.
    """
    row_indices = arrays.lengths_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        spans.flatten().field(name).to_numpy() + text_offsets[row_indices]
        for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_span_start = arrays.run_start_mask(row_indices)
    is_span_start[1:] |= starts[1:] > running_max_end[:-1]
    return (
        row_indices[is_span_start],
        starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    )
