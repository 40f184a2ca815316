from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from againcast.llm.piece_model import PieceModel
from againcast.llm.piece_sampling import decode_ids
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_article(seed):
    return " ".join(f"The {generate_text(6, seed + n / 100)} of it." for n in range(12))


def make_documents_df(spark, rows):
    return table(
        spark, [(doc_id, text, None, None, None) for doc_id, text in rows], SCHEMA
    )


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    # The email address is synthetic.
    text_with_email = f"{generate_article(3)} Write to jo [at] example [dot] com now."
    rows = [
        (1, generate_article(1)),
        (2, apply_random_edits(generate_article(1), 1, 0)),
        (3, text_with_email),
        (4, generate_article(4).upper()),
        (5, generate_article(5)),
    ]
    make_documents_df(
        spark, [*rows, (6, generate_article(5)), (7, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded = encoded_df.select(
        "doc_id", decode_ids(F.col("samples")[0]["ids"], PieceModel.load())
    ).collect()

    expected = {
        1: generate_article(1),
        3: f"{generate_article(3)} Write to [EMAIL] now.",
        5: generate_article(5),
    }
    assert set(expected.items()) <= set(decoded) and all(
        expected[doc_id].startswith(text) for doc_id, text in decoded
    )
    assert sum(len(split_words(text)) for _, text in decoded) == 1.5 * sum(
        len(split_words(text)) for text in expected.values()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), (None, generate_article(1))]],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, rows):
    docs_df = make_documents_df(spark, rows)
    stage_outputs = [
        stage(spark, docs_df, "unused") for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes[:5] for df in stage_outputs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_outputs
    )
    assert redacted == encoded == Counter(doc_id for doc_id, _ in rows)
    assert deduplicated == Counter(doc_id for doc_id, _ in set(rows))
    assert filtered == Counter(doc_id for doc_id, _ in rows[-1:])
    assert set(mixed) == {doc_id for doc_id, text in rows if split_words(text)}
