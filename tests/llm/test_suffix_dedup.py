import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from againcast.llm.collection_bwt import CollectionBwt
from againcast.llm.suffix_dedup import WorkloadSettings, remove_duplicate_substrings
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)


def brute_force_dedup(rows, window):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"\x01" * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", mask))
        yield doc_id, len(data), sum(mask), spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def run_suffix_dedup(spark, rows, window, workload=WorkloadSettings()):
    results = remove_duplicate_substrings(
        table(spark, rows), window, workload
    ).collect()
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    )
)
def test_bwt_matches_sorted_suffixes_across_serialization_round_trips(strings):
    strings, max_lcp = sorted(strings, key=len, reverse=True), 4
    state = CollectionBwt.start(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([*map(len, strings)]),
        max_lcp,
    )
    while state.columns_left:
        state.advance(3)
        state = CollectionBwt.from_record(state.to_record(), max_lcp)

    suffixes = sorted(
        (text[offset:], n, offset)
        for n, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    assert state.bwt.tolist() == [
        strings[n][offset - 1] if offset else 0 for _, n, offset in suffixes
    ]
    expected_lcp = [
        min(len(commonprefix([a[0], b[0]])), max_lcp)
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert state.lcp.tolist() == [0, *expected_lcp, 0]
    assert [suffixes[row][1:] for row in state.rows] == [
        (n, 0) for n in range(len(strings))
    ]


def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_texts(spark):
    passage = generate_text(80, 1)
    window_text = "".join(random.Random(2).choices("abcdefgh", k=200))
    texts = [
        f"{generate_text(n * 7, 10 + n)} {passage} {generate_text(50, 30 + n)}"
        for n in range(8)
    ]
    texts += [apply_random_edits(generate_text(300, 3), 3, n) for n in range(5)]
    texts += [
        f"<{window_text}>",
        f"({window_text})",
        f"[{window_text[:199]}]",
        window_text[:100],
        window_text[100:],
        generate_text(40, 4) * 2,
    ]
    texts += ["a" * 200, "b" * 201, "cd" * 700, "ñ" * 150 + "!", "ñ" * 150 + "ö"]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert run_suffix_dedup(spark, rows, 200) == Counter(brute_force_dedup(rows, 200))


@pytest.mark.parametrize("window", [1, 14, 300])
def test_matches_brute_force_with_skewed_anchors_small_collections_and_varied_windows(
    spark, window
):
    rng = random.Random(window)
    passage = generate_text(45, 5)
    noise = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(160)]
    rows = [
        (n, noise[n] + passage * (n % 2) + noise[-n]) for n in range(80)
    ] + make_edge_case_rows(long_words=500)
    workload = WorkloadSettings(collection_bytes=5000, crowd=4, columns_per_pass=window)
    assert run_suffix_dedup(spark, rows, window, workload) == Counter(
        brute_force_dedup(rows, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_suffix_dedup(spark, [], 200)
