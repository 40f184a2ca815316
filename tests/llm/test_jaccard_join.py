import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import pytest

from againcast.llm import linking
from againcast.llm.components import connected_components
from againcast.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from againcast.llm.shingles import SimilaritySettings
from againcast.llm.tiles import verify_tiles
from tests.llm.corpora import (
    collect_row_counts,
    find_connected_components,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    make_shingles,
    table,
)

STRICT_SIMILARITY = SimilaritySettings(shingle_words=3, threshold=0.9)


def brute_force_jaccard_join(rows, similarity):
    shingles = [make_shingles(text, similarity.shingle_words) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    overlaps = {
        pair: len(shingles[pair[0]] & shingles[pair[1]])
        for pair in combinations(range(len(rows)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and n >= threshold * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = find_connected_components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    id_root_pairs = [
        (doc_id, root) for (doc_id, _), root in zip(rows, roots) if doc_id is not None
    ]
    min_id_by_root = {
        root: doc_id for doc_id, root in sorted(id_root_pairs, reverse=True)
    }
    return [
        (row[0], len(shingles[i]), min_id_by_root.get(roots[i]), degrees[i])
        for i, row in enumerate(rows)
    ]


def make_mixed_corpus():
    """Build small clusters, a large loose cluster, a chain of overlapping texts, and short two-token-vocabulary texts."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(40 + 9 * (n % 12), n % 12), n % 3, n)
        for n in range(60)
    ]
    texts += [
        apply_random_edits(generate_text(100, 50), 1 + n % 3, n) for n in range(90)
    ]
    chain_words = generate_text(400, 51).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    texts += ["Two Words", "two\n words", "É x", "é x", generate_text(90, 9009)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = make_mixed_corpus()
    tiled_settings = replace(STRICT_SIMILARITY, slice_weight=3000)
    clusters_df = cluster_by_jaccard(
        table(spark, rows), tiled_settings, count_links=True
    )
    assert collect_row_counts(clusters_df) == Counter(
        brute_force_jaccard_join(rows, STRICT_SIMILARITY)
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), replace(STRICT_SIMILARITY, slice_weight=1000)],
    ids=["whole", "swept"],
)
def test_clusters_match_brute_force(spark, similarity):
    rows = make_mixed_corpus()
    expected = Counter(row[:3] for row in brute_force_jaccard_join(rows, similarity))
    assert (
        collect_row_counts(cluster_by_jaccard(table(spark, rows), similarity))
        == expected
    )


def test_dedup_keeps_smallest_id_at_threshold_and_preserves_other_rows(spark):
    twelve_words = generate_text(12, 1)
    eleven_words = generate_text(11, 2)
    rows = [
        (7, twelve_words),
        (3, twelve_words.rsplit(" ", 1)[0]),
        (None, twelve_words),
        (4, eleven_words),
        (5, eleven_words.rsplit(" ", 1)[0]),
    ]
    docs_df = table(spark, [*rows, (4, eleven_words), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs_df, STRICT_SIMILARITY)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        docs_df.where("doc_id != 7").distinct()
    )


@pytest.mark.parametrize(("own_words", "n_classes"), [(1, 1), (8, 600)])
def test_verification_cost_is_linear_for_many_near_duplicates(
    spark, monkeypatch, own_words, n_classes
):
    verified_counts = []

    def spy_verify_tiles(members_df, similarity):
        verified_counts.append(members_df.count())
        return verify_tiles(members_df, similarity)

    monkeypatch.setattr(linking, "verify_tiles", spy_verify_tiles)
    rows = [
        (
            n,
            " ".join(
                [generate_text(100, 1), *[f"own{n}-{i}" for i in range(own_words)]]
            ),
        )
        for n in range(600)
    ]
    clusters_df = cluster_by_jaccard(
        table(spark, rows), replace(STRICT_SIMILARITY, slice_weight=10_000)
    )
    assert clusters_df.select("component_id").distinct().count() == n_classes
    assert sum(verified_counts) < 2 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    clusters_df = cluster_by_jaccard(table(spark, []), count_links=True)
    assert (clusters_df.columns, clusters_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        0,
    )


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    nodes = random.Random(2).sample(range(400), 400)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *[(max(nodes[40:]), node) for node in nodes[40:]],
        (5, 5),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, root long")
    )
    roots = enumerate(find_connected_components(400, edges))
    assert collect_row_counts(components_df) == Counter(
        (node, root) for node, root in roots if node != root
    )
