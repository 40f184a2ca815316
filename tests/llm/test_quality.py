import random
from collections import Counter

import pytest

from againcast.llm.quality import QualityRule, assess_quality, keep_good_documents
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

HIGH_QUALITY_TEXT = " ".join(
    f"The {generate_text(5, n)} of {generate_text(4, -n - 0.5)}." for n in range(8)
)

# Each text deliberately violates exactly one quality rule.
FAILING_TEXT_BY_RULE = {
    "n_words": " ".join(HIGH_QUALITY_TEXT.split()[:49]),
    "mean_word_length": HIGH_QUALITY_TEXT.replace(".", "x" * 100),
    "symbols_per_word": HIGH_QUALITY_TEXT.replace(".", " | #"),
    "non_letter_ratio": HIGH_QUALITY_TEXT.replace(".", " 1234567890" * 3),
    "capital_ratio": HIGH_QUALITY_TEXT.upper().replace("THE", "The"),
    "stop_word_ratio": HIGH_QUALITY_TEXT.replace("The ", "").replace(" of", ""),
    "words_per_line": "\n".join(
        f"{word} {n:c}" for n, word in enumerate(HIGH_QUALITY_TEXT.split(), 0x4E00)
    ),
    "duplicate_line_ratio": HIGH_QUALITY_TEXT + "\nmenu" * 9,
    "repeated_word_ratio": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
}


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<é>",
        "\U0001f600",
        "\xa0",
        "\x85",
    ]
    rows = (
        [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
        + make_edge_case_rows()
        + [(1, "a " * 50_000)]
    )
    counts_df = assess_quality(table(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    results = assess_quality(
        table(
            spark, list(enumerate([HIGH_QUALITY_TEXT, *FAILING_TEXT_BY_RULE.values()]))
        )
    ).collect()
    assert [row.failed_rules for row in results] == [
        [],
        *[[name] for name in FAILING_TEXT_BY_RULE],
    ]
    assert [row.doc_id for row in results if row.kept] == [0]


def test_custom_rules_use_inclusive_bounds_and_preserve_columns(spark):
    docs_df = table(
        spark,
        [(1, "a"), (2, "a b"), (2, "a b"), (None, "a b c"), (4, "a b c d"), (5, None)],
    )
    filtered_df = keep_good_documents(
        docs_df, [QualityRule("n_words", least=2, most=3)]
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.where("length(text) IN (3, 5)")
    )
    assert keep_good_documents(docs_df, []).count() == 6
    with pytest.raises(ValueError, match="Unknown measure"):
        keep_good_documents(docs_df, [QualityRule("beauty", least=1)])


def test_assess_quality_avoids_shuffles_and_python_udfs_and_handles_empty_input(spark):
    quality_df = assess_quality(table(spark, []))
    assert not any(
        node in get_query_plan(quality_df)
        for node in ("Exchange", "Generate", "Python", "Arrow")
    )
    assert quality_df.count() == 0
