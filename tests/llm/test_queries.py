"""Test the named queries on sample data against reference SQL, brute-force results or held-out labels."""

import hashlib
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from againcast.llm import queries
from againcast.sql_specs import load_sql_spec
from tests.comparing import assert_rows_equal, run_sql
from tests.llm import test_suffix_dedup
from tests.llm.corpora import collect_row_counts, get_sample_data_dir


def read_column_by_id(table_name, column_name, scale="sf0.001"):
    arrow_table = pq.read_table(f"{get_sample_data_dir(scale)}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, "quality_counts"),
        (queries.jaccard_join, "jaccard_components"),
    ],
)
def test_leading_columns_match_reference_sql(spark, query, statement):
    columns, expected = run_sql(load_sql_spec(statement), get_sample_data_dir("sf0.01"))
    result_df = query(spark, get_sample_data_dir("sf0.01"))
    assert result_df.columns[: len(columns)] == columns
    assert_rows_equal(result_df.select(*columns), expected)


def test_nearest_neighbours_recall_against_brute_force(spark):
    columns, expected = run_sql(
        load_sql_spec("exact_neighbours"), get_sample_data_dir("sf0.1")
    )
    result_df = queries.nearest_neighbours(spark, get_sample_data_dir("sf0.1"))
    assert result_df.dtypes == list(zip(columns, ["bigint", "int", "bigint", "double"]))
    actual_pairs = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert len(actual_pairs) == len(expected)
    assert (
        np.mean(
            [(query_id, vec_id) in actual_pairs for query_id, _, vec_id, _ in expected]
        )
        >= 0.97
    )


def test_suffix_dedup_matches_brute_force(spark):
    reference_rows = test_suffix_dedup.brute_force_dedup(
        list(read_column_by_id("documents", "text").items()), 200
    )
    expected = Counter(
        (*fields, len(spans), sha256_hex(retained_bytes))
        for *fields, spans, retained_bytes in reference_rows
    )
    assert (
        collect_row_counts(queries.suffix_dedup(spark, get_sample_data_dir()))
        == expected
    )


def test_paragraph_dedup_removes_long_duplicates_and_leaves_most_documents_unchanged(
    spark,
):
    results = queries.paragraph_dedup(spark, get_sample_data_dir()).collect()
    text_by_id = read_column_by_id("documents", "text")
    paragraph_counts = Counter(
        line
        for row in results
        for line in row.text.split("\n")
        if len(line.split()) >= 50
    )
    assert max(paragraph_counts.values()) == 1
    assert 0.7 < np.mean([row.text == text_by_id[row.doc_id] for row in results]) < 1


def test_toxicity_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    labels = read_column_by_id("labels", "toxic", "sf0.01")
    predictions = sorted(queries.toxicity_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 15 * confusion_matrix[0, 1]
    )

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in predictions
        if row.doc_id in labels
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == predictions
    )


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.personal_data_spans, ("email", "ip", "card", "phone")),
        (queries.secret_spans, ("assign", "access", "hex")),
    ],
)
def test_counts_and_digests_match_reported_spans(spark, query, kinds):
    results = query(spark, get_sample_data_dir("sf0.01")).collect()
    assert any(row.spans for row in results)
    for row in results:
        spans = [span for span in row.spans.split(",") if span.startswith(kinds)]
        assert row.base_sha256 == sha256_hex(",".join(spans).encode())
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span.startswith(kind) for span in spans) for kind in kinds
        ]


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_spans, queries.toxicity_scores, queries.sampled_pieces],
)
def test_invalid_utf8_bytes_are_treated_as_replacement_characters(
    spark, tmp_path, query
):
    # The first text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(bytes) AS text FROM VALUES X'61FF', X'61EFBFBD' AS t(bytes)"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id", "1 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corrupted_row, replacement_row = query(spark, str(tmp_path)).collect()
    assert corrupted_row == replacement_row


def test_source_mix_upsamples_by_50_percent_and_all_texts_round_trip(spark):
    input_size, sampled_size = (
        queries.source_mix(spark, get_sample_data_dir())
        .selectExpr("sum(size)", "sum(taken)")
        .first()
    )
    assert sampled_size == pytest.approx(1.5 * input_size, abs=10)
    encoded_df = queries.sampled_pieces(spark, get_sample_data_dir())
    assert encoded_df.where("round_trip").count() == len(
        read_column_by_id("documents", "text")
    )
