"""SentencePiece subword sampling and decoding. Rows are processed independently, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.llm.arrays import lengths_to_offsets, build_list_array, split_batches
from againcast.llm.corpus import texts
from againcast.llm.lattice import Lattice
from againcast.llm.perturbed_search import PerturbedSearch
from againcast.llm.piece_model import PieceModel

_BATCH_BYTES = 1_000_000
_SAMPLE_TYPE = "struct<ids: array<int>, log_probability: double, log_inclusion: double>"


def sample_segmentations(
    docs: DataFrame, model: PieceModel, k: int = 2, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample segmentations of each full text, returning ``doc_id``, ``samples`` and ``round_trip`` per row.

    Draws ``k`` distinct segmentations (or all, if there are fewer) without replacement, with probability
    proportional to their likelihood raised to the power ``alpha``. Each sample has its ``ids``, its
    ``log_probability`` and ``log_inclusion``, the log inclusion probability used to weight it for unbiased
    estimates. ``round_trip`` is true if every sample decodes to the original text.

    Sampling depends only on ``seed``, the id and the text, so reruns and duplicate rows give identical
    results; null ids are treated as one key. Null or empty text yields one sample with no ids. In words
    longer than ``MAX_CHUNK_BYTES`` characters, a piece boundary is forced at that interval.
    """
    if k < 1 or alpha < 0:
        raise ValueError("At least one sample is needed, and alpha cannot be negative")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield _encode(batch, model, k, alpha)

    seeded_df = texts(docs).withColumn("seed", F.xxhash64(F.lit(seed), "doc_id"))
    return seeded_df.mapInArrow(
        encode, f"doc_id long, samples array<{_SAMPLE_TYPE}>, round_trip boolean"
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array returns null.

    Control and null ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD. An
    out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decoded = [
            value.decode(errors="replace") for value in model.decode(column).to_pylist()
        ]
        return pc.if_else(column.is_valid(), pa.array(decoded, pa.string()), None)

    return decode(ids)


def _encode(
    batch: pa.RecordBatch, model: PieceModel, k: int, alpha: float
) -> pa.RecordBatch:
    lattice = Lattice(model, batch["text"], alpha)
    result = PerturbedSearch(lattice, batch["seed"].to_numpy().view(np.uint64), k).run()
    has_sample = ~np.isnan(result.log_probabilities)
    matches = [
        pc.equal(model.decode(ids), batch["text"].cast(pa.binary()))
        for ids in result.ids
    ]
    rows, ranks = np.nonzero(has_sample.T)
    samples = pa.StructArray.from_arrays(
        [
            pa.concat_arrays(result.ids).take(ranks * len(batch) + rows),
            result.log_probabilities[ranks, rows],
            result.log_inclusions[ranks, rows],
        ],
        ["ids", "log_probability", "log_inclusion"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "samples": build_list_array(
                samples, lengths_to_offsets(has_sample.sum(axis=0))
            ),
            "round_trip": (np.array(matches) | ~has_sample).all(axis=0),
        }
    )
