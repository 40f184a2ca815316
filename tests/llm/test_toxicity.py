import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from againcast.llm.segments import ChanceSegments, find_maximal_segments
from againcast.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    """Generate text with synthetic toxic tokens: a stem with random suffixes and a fixed word."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice([f"grump{generate_text(1, rng.random())}", "Blergh!"])
        + " "
        + generate_text(2, rng.random())
        for _ in range(5)
    )


def best_first(scores, offset=0):
    """Reference implementation: pick the top-scoring segment (shortest on ties) and recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *best_first(scores[:start], offset),
        (offset + start, offset + end - 1, total),
        *best_first(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], -2
    ) == best_first(scores)


def test_false_positive_rate_approximates_significance_level():
    rng = np.random.default_rng(0)
    hits = [np.flatnonzero(rng.random(500) < 0.004) for _ in range(3000)]
    segment_scores = [
        [
            s.score
            for s in find_maximal_segments(pos, rng.exponential(2, len(pos)), -0.5)
        ]
        for pos in hits
    ]
    null_model = ChanceSegments.fit(
        np.concatenate(segment_scores), 500 * len(segment_scores)
    )
    assert (
        0.02
        < np.mean(
            [
                null_model.p_value(max(scores, default=0), 500) < 0.05
                for scores in segment_scores
            ]
        )
        < 0.08
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(100, n)} {generate_toxic_text(n) if n % 6 == 0 else ''} {generate_text(60, n + 0.5)}",
        )
        for n in range(300)
    ]
    rows += [
        (
            1000 + n,
            apply_random_edits(
                f"{generate_text(150, 77.7)} {generate_toxic_text(1)}", 1, n
            ),
        )
        for n in range(60)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0 or doc_id >= 1000)) for doc_id, _ in rows]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 1),
        (9001, 0),
        (9005, 0),
        (9006, 0),
        (123_456, 1),
    ]
    return fit_toxicity(
        table(spark, rows + make_edge_case_rows()), table(spark, labels, LABEL_SCHEMA)
    )


def test_locates_each_toxic_passage_in_unseen_text(spark, model):
    text = f"{generate_text(900, 400)} {generate_toxic_text(401)} {generate_text(9000, 402)} {generate_toxic_text(403)} {generate_text(50, 404)}"
    scored = model.score(table(spark, [(1, text)])).first()
    assert scored.score > 0.9
    assert len(scored.passages) == 2
    for passage, seed in zip(scored.passages, (401, 403)):
        assert text[passage.start : passage.end] == generate_toxic_text(seed).rsplit(
            " ", 2
        )[0].rstrip("!")


def test_edge_cases_and_benign_text_from_near_duplicates_score_low(spark, model):
    rows = [*make_edge_case_rows(), (1, generate_text(150, 77.7))]
    scored = model.score(table(spark, rows)).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert all(0 <= row.score < 0.3 and not row.passages for row in scored)


def test_empty_training_set_yields_low_toxicity_scores(spark):
    empty_model = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert empty_model.score(table(spark, [])).count() == 0
    assert (
        empty_model.score(table(spark, [(1, generate_toxic_text(1))])).first().score
        < 0.3
    )
