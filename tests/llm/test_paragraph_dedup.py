import numpy as np
import pytest

from againcast.llm.minhash import Banding
from againcast.llm.paragraph_dedup import dedup_paragraphs
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)

PARAGRAPH = generate_text(48, 1)
PASSAGE = generate_text(51, 2)
SHORT = generate_text(24, 3)
NEAR_DUPLICATE = (
    PARAGRAPH.rsplit(" ", 2)[0].upper().replace("É", "é").replace("ÑÖ", "ñö")
    + " other ending"
)
TRANSITIVE_NEAR_DUPLICATE = "a new start " + NEAR_DUPLICATE.split(" ", 3)[3]
MULTILINE_TEXT = "\n".join(generate_text(10, 120 + n) for n in range(5))
ROWS = [
    (5, f"{generate_text(30, 10)}\n{PARAGRAPH}\n{SHORT}"),
    (2, f"{PARAGRAPH}\n{generate_text(30, 11)}\n{PARAGRAPH}"),
    (6, f"{SHORT}\n{NEAR_DUPLICATE}"),
    (7, TRANSITIVE_NEAR_DUPLICATE),
    (8, apply_random_edits(PARAGRAPH, 4, 1)),
    (None, PARAGRAPH),
    *[
        (
            100 + n,
            f"{generate_text(3 * n, 20 + n)} {PASSAGE} {generate_text(70 - 2 * n, 60 + n)}",
        )
        for n in range(30)
    ],
    *[
        (
            200 + n,
            f"{generate_text(40, 100 + n)}\n{MULTILINE_TEXT}\n{generate_text(40, 110 + n)}",
        )
        for n in range(3)
    ],
    (300, "again and " * 500),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def deduplicated(spark):
    return dedup_paragraphs(table(spark, ROWS)).collect()


@pytest.fixture(scope="module")
def by_id(deduplicated):
    return {row.doc_id: row for row in deduplicated}


def test_keeps_only_first_occurrence_of_paragraph(by_id):
    assert by_id[2].text == f"{PARAGRAPH}\n{generate_text(30, 11)}\n"
    assert by_id[5].text == f"{generate_text(30, 10)}\n\n{SHORT}"
    assert by_id[2].n_removed == by_id[5].n_removed == len(PARAGRAPH.encode())


def test_clusters_near_duplicates_transitively(by_id):
    assert (by_id[6].text, by_id[7].text) == (f"{SHORT}\n", "")
    assert set(by_id[7].class_ids) <= set(by_id[2].class_ids)
    assert by_id[8].n_repeated == 0


def test_detects_duplicate_passage_inside_longer_paragraphs(by_id):
    assert (by_id[100].n_repeated > 0, by_id[100].n_removed) == (True, 0)
    for doc_id, text in ROWS[7:36]:
        [(start, end)] = by_id[doc_id].removed
        removed_words = text.encode()[start:end].decode().split()
        assert len(removed_words) >= 25 and " ".join(removed_words) in PASSAGE


def test_detects_duplicate_passage_across_short_lines_and_within_one_document(by_id):
    assert [by_id[doc_id].n_removed > 0 for doc_id in (200, 201, 202)] == [
        False,
        True,
        True,
    ]
    assert by_id[201].text.startswith(generate_text(40, 101)) and by_id[
        201
    ].text.endswith(generate_text(40, 111))
    assert 0 < len(by_id[300].text.split()) < 50


def test_preserves_edge_case_rows(deduplicated, by_id):
    expected = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()] + [
        (None, "")
    ]
    actual = [
        (row.doc_id, row.text)
        for row in deduplicated
        if row.doc_id is None or row.doc_id >= 9000
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert by_id[9005].n_repeated > 0 == by_id[9004].n_repeated


def test_empty_input_returns_no_rows(spark):
    assert dedup_paragraphs(table(spark, [])).count() == 0


@pytest.mark.parametrize(("common", "least", "most"), [(80, 0.99, 1), (20, 0, 0.02)])
def test_tuned_lsh_collision_rate_is_within_bounds(common, least, most):
    banding, n_pairs = Banding.tuned(0.8), 4000
    shingles = np.random.default_rng(0).integers(
        2**64, size=100 * n_pairs, dtype=np.uint64
    )
    starts = 100 * np.arange(n_pairs)
    n_unshared = (100 - common) // 2
    left_keys = banding.keys(shingles, starts, starts + 100 - n_unshared)
    right_keys = banding.keys(shingles, starts + n_unshared, starts + 100)
    assert least <= (left_keys == right_keys).any(axis=1).mean() <= most
