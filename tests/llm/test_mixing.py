from collections import Counter

import pytest

from againcast.llm.mixing import MixSettings, mix_documents, plan_mix
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixSettings(weights=(3, 1, 2), share=1.5, max_epochs=2)
SOURCES = ["web"] * 6 + ["Web", "", "\U0001f600", "\U0001f600", "～", None]
ROWS = [
    (n, generate_text(5 + n % 23, n), SOURCES[n % len(SOURCES)]) for n in range(600)
]
ROWS += (
    [(*row, "web") for row in make_edge_case_rows(long_words=2000)]
    + [(1, None, "wordless")]
    + [(7, "a b c", "")] * 40
)


def compute_expected_targets(sizes):
    """Cap sources that exceed the epoch limit and redistribute the remaining budget until none exceeds it."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def sum_by_key(pairs):
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(table(spark, ROWS, SCHEMA), RECIPE).collect()


def test_each_source_is_sampled_to_its_target_size(plan):
    sizes = sum_by_key((source, len(split_words(text))) for _, text, source in ROWS)
    targets = compute_expected_targets(sizes)
    expected = Counter(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in ROWS
    )
    assert Counter((row.doc_id, row.size, row.source_size) for row in plan) == expected
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == pytest.approx(
        targets, abs=0.5
    )


def test_plan_completes_epochs_in_order_and_truncates_at_most_one_document_per_source(
    plan,
):
    for row in plan:
        full_epochs = row.target // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
    assert (
        max(
            Counter(row.source for row in plan if row.taken % max(row.size, 1)).values()
        )
        == 1
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    docs_df = table(session, ROWS[::-1], SCHEMA).repartition(5)
    expected = Counter(map(tuple, plan))
    assert collect_row_counts(plan_mix(docs_df, RECIPE)) == expected
    assert (
        collect_row_counts(plan_mix(docs_df, MixSettings((3, 1, 2), 1.5, 2, seed=1)))
        != expected
    )


def test_mixed_documents_match_planned_word_counts(spark, plan):
    docs_df = table(spark, ROWS, SCHEMA)
    mixed_df = mix_documents(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    planned_counts = sum_by_key(((row.doc_id, row.source), row.taken) for row in plan)
    assert (
        sum_by_key(
            ((row.doc_id, row.source), len(split_words(row.text))) for row in rows
        )
        == planned_counts
    )
    assert all(
        ROWS[row.doc_id][1].startswith(row.text)
        for row in rows
        if row.doc_id in range(8, 600)
    )


def test_named_weights_respect_epoch_cap_when_budget_is_unreachable(spark):
    plan_rows = plan_mix(
        table(spark, ROWS, SCHEMA), MixSettings({"Web": 1, None: 5, "absent": 9})
    ).collect()
    assert all(
        row.taken == row.size * (row.source in ("Web", None)) for row in plan_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(table(spark, [], SCHEMA), RECIPE).count() == 0
