"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from againcast.llm.secret_scan import (
    fit_markov_models,
    generate_training_samples,
    scan_secrets,
)
from tests.comparing import get_query_plan
from tests.llm.corpora import make_edge_case_rows, generate_text, table

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

UNSEEN_IDENTIFIERS = """
    calculateMonthlyInterest XMLHttpRequestUpload MAXIMUM_RETRY_ATTEMPTS internationalization
    shopping_basket_total usr/share/fonts/truetype holiday-photos-summer-2019 Donaudampfschifffahrt
    ConcurrentSkipListMap utf8_decode_lossy onKeyboardVisibilityChanged straightforwardly
""".split()


@pytest.fixture(scope="module")
def models(spark):
    return fit_markov_models(
        generate_training_samples(table(spark, make_edge_case_rows(long_words=3000)))
    )


def test_regex_findings_match_python_reference(spark, models):
    rng = random.Random(0)
    fragments = [
        "Token",
        "APIkey",
        "paſſwd",
        "=",
        ': "',
        " ",
        "\n",
        "\U0001f600",
        "AKIA",
        "0123456",
        "abcdef012",
        "Q",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n // 2))) for n in range(600)]
    rows += [
        *make_edge_case_rows(),
        (1, "é 0123456789abcdef" * 20_000),
        (2, "f" * 200_000),
    ]
    for (doc_id, text), row in zip(
        rows, scan_secrets(table(spark, rows), models).collect(), strict=True
    ):
        expected = sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        actual = [
            tuple(finding[:3]) for finding in row.findings if finding.kind != "random"
        ]
        assert (row.doc_id, actual) == (
            doc_id,
            [(kind, start, end) for start, _, end, kind in expected],
        )


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, models):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.hexdigits[:16],
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(24, 40)))
        for n in range(300)
    ]
    rows = [
        (n, f"{generate_text(3, n)} ({token}).")
        for n, token in enumerate(keys + UNSEEN_IDENTIFIERS)
    ]
    flagged_tokens = {
        text[finding.start : finding.end]
        for (_, text), row in zip(
            rows, scan_secrets(table(spark, rows), models).collect()
        )
        for finding in row.findings
        if finding.kind == "random"
    }
    assert flagged_tokens <= set(keys) and len(flagged_tokens) >= 0.98 * len(keys)


def test_markov_models_learn_from_labelled_samples(spark):
    samples = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        ("", True),
        (None, False),
        ("ab", None),
        ("é", True),
    ]
    fitted_models = fit_markov_models(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    scores_df = spark.range(1).select(
        *[
            fitted_models.log_likelihood_ratio(F.lit(token))
            for token in ("ababab", "aaa", "aéb", "")
        ]
    )
    alternating_score, repeated_score, non_ascii_score, empty_score = scores_df.first()
    assert alternating_score > non_ascii_score == empty_score == 0 > repeated_score


def test_scan_secrets_avoids_shuffles_and_python_udfs_and_handles_empty_input(spark):
    scanned_df = scan_secrets(
        table(spark, []), fit_markov_models(generate_training_samples(table(spark, [])))
    )
    assert not any(
        node in get_query_plan(scanned_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert scanned_df.count() == 0
