import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from againcast.llm.piece_model import DEFAULT_MODEL, PieceModel
from againcast.llm.piece_sampling import decode_ids, sample_segmentations
from tests.llm.corpora import make_edge_case_rows, generate_text, table

ROWS = [
    *make_edge_case_rows(),
    (1, "  two   spaces ▁ <s> <0x41> ﬁＡ 梦 "),
    (2, "a" * 200_000 + "н" * 9000 + "梦" * 100_000),
    (3, generate_text(40, 1)),
    (4, generate_text(40, 1)),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def enumerate_segmentations(model, text, alpha):
    """Return every segmentation of the text into regular vocabulary pieces, mapped to its probability."""
    piece_to_id = {piece: i for i, piece in enumerate(model.spellings.to_pylist())}

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if suffix[:length] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:length]], *tail)
                    for tail in segment(suffix[length:])
                )

    weights = {
        path: math.exp(alpha * sum(model.log_probabilities[list(path)]))
        for path in segment(f" {text}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_samples_are_distinct_and_round_trip_through_sentencepiece(spark, model):
    results = sample_segmentations(table(spark, ROWS), model, k=3).collect()
    processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    for (doc_id, text), row in zip(ROWS, results, strict=True):
        assert (row.doc_id, row.round_trip) == (doc_id, True)
        expected_count = 1 if not text else 2 if text.isspace() else 3
        assert (
            len({tuple(sample.ids) for sample in row.samples})
            == len(row.samples)
            == expected_count
        )
        assert {processor.decode(sample.ids) for sample in row.samples} == {text or ""}


def test_samples_depend_on_row_key_and_seed_but_not_partitioning(spark, model):
    docs_df = table(spark, ROWS)
    coalesced, repartitioned = (
        sample_segmentations(df, model).collect()
        for df in (docs_df.coalesce(1), docs_df.repartition(7))
    )
    assert sorted(coalesced, key=str) == sorted(repartitioned, key=str)
    assert coalesced[-1].samples != coalesced[-2].samples
    assert (
        sample_segmentations(docs_df, model, seed=1).collect()[-1].samples
        != coalesced[-1].samples
    )


def test_large_k_returns_every_segmentation_once(spark, model):
    expected = enumerate_segmentations(model, "in  a", alpha=0.3)
    samples = (
        sample_segmentations(table(spark, [(1, "in  a")]), model, k=50, alpha=0.3)
        .first()
        .samples
    )
    assert len(samples) == len(expected)
    assert {
        tuple(sample.ids): math.exp(sample.log_probability) for sample in samples
    } == pytest.approx(expected)
    assert all(sample.log_inclusion == 0 for sample in samples)


def test_sampling_is_without_replacement_and_inclusion_weighted_estimates_are_unbiased(
    spark, model
):
    expected = enumerate_segmentations(model, "to a", alpha=0.1)
    n_rows = 20_000
    docs_df = spark.range(n_rows).select(
        F.col("id").alias("doc_id"), F.lit("to a").alias("text")
    )
    samples_per_row = [
        row.samples
        for row in sample_segmentations(docs_df, model, k=3, alpha=0.1).collect()
    ]
    for (first, second), count in Counter(
        (tuple(a.ids), tuple(b.ids)) for a, b, _ in samples_per_row
    ).items():
        expected_count = (
            n_rows * expected[first] * expected[second] / (1 - expected[first])
        )
        assert abs(count - expected_count) < 4.5 * math.sqrt(expected_count)
    estimates = Counter()
    for sample in (sample for samples in samples_per_row for sample in samples):
        estimates[tuple(sample.ids)] += (
            math.exp(sample.log_probability - sample.log_inclusion) / n_rows
        )
    assert estimates == pytest.approx(expected, abs=0.008)


def test_decode_ids_handles_edge_cases(spark, model):
    rows = [(None,), ([],), ([1, 264, None, 2],), ([int(model.byte_ids[0xFF])],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_ids(F.col("ids"), model)
    )
    assert [row[0] for row in decoded_df.collect()] == [None, "", "a", "\ufffd"]


def test_empty_input_returns_no_rows(spark, model):
    assert sample_segmentations(table(spark, []), model).count() == 0
