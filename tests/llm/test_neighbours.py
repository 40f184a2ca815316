import numpy as np
import pytest

from againcast.llm.multi_index import Coder, IndexSettings, SubstringTables
from againcast.llm.neighbours import VectorIndex
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_probe_finds_all_codes_within_hamming_radius():
    codes = np.random.default_rng(0).integers(32, size=(500, 3), dtype=np.uint16)
    tables = SubstringTables(codes, 5)
    candidate_mask = np.zeros((20, 500), bool)
    distances = np.bitwise_count(codes[:20, None] ^ codes).sum(axis=2)
    for radius in range(16):
        candidate_mask[tables.probe(codes[:20], radius)] = True
        assert candidate_mask[distances <= radius].all()
        assert radius > 2 or candidate_mask.mean() < 0.15


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(1)
    sample = normalize_vectors(
        rng.standard_normal((8, 16))[rng.integers(8, size=600)]
        + 0.2 * rng.standard_normal((600, 16))
    )
    coders = [
        Coder.fit(sample, IndexSettings(substrings=2, substring_bits=4, iterations=n))
        for n in (0, 20)
    ]
    random_score, learned_score = (
        np.abs((sample - coder.mean) @ coder.projection).sum() for coder in coders
    )
    assert learned_score > 1.05 * random_score


@pytest.mark.parametrize(("n_centres", "distance"), [(1, 0), (1, 2), (300, 6)])
def test_recall_against_brute_force_over_shards_and_blocks(spark, n_centres, distance):
    rng = np.random.default_rng(2)
    centres = distance * rng.standard_normal((n_centres, 32))
    vectors = (
        rng.standard_normal((3000, 32)) + centres[rng.integers(n_centres, size=3000)]
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = VectorIndex.build(
        vectors_df, IndexSettings(shard_rows=1500, block_rows=25, sample_rows=500)
    )
    results = index.search(vectors_df.where("vec_id % 50 = 0")).collect()

    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T - 2 * np.eye(
        3000
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 50)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(expected)
    exact_scores = [cosines[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-14)


def test_radius_search_returns_exactly_the_codes_within_hamming_radius(spark):
    vectors = np.random.default_rng(3).standard_normal((400, 8))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = VectorIndex.build(
        vectors_df, IndexSettings(substrings=3, substring_bits=6, shard_rows=150)
    )
    codes = index.coder.encode(normalize_vectors(vectors))
    expected_ids = set(
        np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= 5)
    ) - {0}
    result_df = index.search_within(vectors_df.where("vec_id = 0"), radius=5, k=400)
    assert {row.vec_id for row in result_df.collect()} == expected_ids


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1e300, 1e300]),
        (8, [1e-300, 1e-300]),
        (8, [1e-300, 1e-300]),
        (8, [0.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            (7, [-2.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 100),
        ],
        SCHEMA,
    )
    results = (
        VectorIndex.build(vectors_df)
        .search(vectors_df.where("vec_id = 0 OR vec_id >= 100"))
        .collect()
    )
    assert sorted(row[:3] for row in results) == [(0, 1, 8), (0, 2, 9), (0, 3, 7)]


def test_search_handles_many_identical_vectors(spark):
    vectors_df = table(spark, [(n, [3.0, 4.0]) for n in range(300)], SCHEMA)
    result_df = VectorIndex.build(vectors_df, IndexSettings(shard_rows=100)).search(
        vectors_df.where("vec_id = 2"), k=3
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 1, 3]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    assert VectorIndex.build(empty_df).search(empty_df).count() == 0
