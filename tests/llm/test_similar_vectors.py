from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from plaudit.llm import queries
from plaudit.llm.kernels.product_code import ProductCode, normalize_rows
from plaudit.llm.similar_vectors import SimilarityConfig, link_vectors
from tests.llm.corpora import create_partitioned_df, compute_component_ids

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors_at_cosine(vectors, cosines, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_adjacency_matrix(vectors):
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def collect_vector_links(spark, vectors, config=SimilarityConfig()):
    return sorted(
        link_vectors(
            create_partitioned_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
            config,
        ).collect()
    )


@pytest.mark.parametrize("n_filters", [900, 300_000])
def test_decode_returns_all_filters_above_threshold(n_filters):
    code = ProductCode.design(24, n_filters, 0.9, 0.9, seed=1)
    vectors = normalize_rows(np.random.default_rng(8).standard_normal((20, 24)))
    row_indices, filter_ids = code.decode(vectors)
    for i, vector in enumerate(vectors):
        scores = reduce(
            np.add.outer, (vector @ codebook for codebook in code.codebooks)
        ).ravel()
        expected = np.flatnonzero(
            scores >= min(code.height, scores.max() - code.margin)
        )
        assert np.array_equal(filter_ids[row_indices == i], expected)


def test_finds_pairs_just_above_threshold_and_excludes_pairs_just_below(spark):
    rng = np.random.default_rng(9)
    base_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(
                base_vectors, rng.uniform(0.895, 0.905, (3000, 1)), rng
            ),
        ]
    ).astype(np.float32)
    actual_degrees = np.array(
        [row.n_links for row in collect_vector_links(spark, vectors)]
    )
    exact_degrees = brute_force_adjacency_matrix(vectors).sum(axis=1)
    assert (actual_degrees <= exact_degrees).all()
    assert actual_degrees.sum() >= 0.96 * exact_degrees.sum()


@pytest.mark.parametrize(
    "block_vectors, closeness", [(640, 0.995), (40, 0.995), (40, 0.987)]
)
def test_large_cluster_link_counts_are_exact_as_one_block_one_clique_or_multiple_cliques(
    spark, block_vectors, closeness
):
    rng = np.random.default_rng(10)
    centres = normalize_rows(rng.standard_normal((300, 64)))
    cluster = generate_vectors_at_cosine(
        centres[np.r_[[0] * 200, 1:40]], closeness, rng
    )
    vectors = rng.permutation(
        np.vstack([centres, cluster, cluster[[0] * 50], centres[[99]]])
    ).astype(np.float32)
    adjacency = brute_force_adjacency_matrix(vectors)
    roots = compute_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert (
        list(
            map(
                tuple,
                collect_vector_links(
                    spark, vectors, SimilarityConfig(block_vectors=block_vectors)
                ),
            )
        )
        == expected
    )


def test_handles_edge_case_vectors_and_ids(spark, no_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (20, [3e38, 3e38]),
        (21, [1e-40, 1e-40]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0]),
        (23, [2.0]),
        (24, [-2.0]),
    ]
    result_df = link_vectors(
        create_partitioned_df(
            spark, [*enumerate(invalid_vectors), *rows, (None, [5.0])], VECTORS_SCHEMA
        )
    )
    assert list(map(tuple, result_df.orderBy("vec_id").collect())) == [
        (None, 2, 23, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
        *((23, 2, 23, True), (23, 2, 23, True), (24, 0, 24, True)),
    ]


def test_handles_empty_table(spark):
    assert (
        link_vectors(create_partitioned_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(
        queries.read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = (
        brute_force_adjacency_matrix(np.array([row.embedding for row in rows]))
        .sum(axis=1)
        .tolist()
    )
    assert [
        row.n_links
        for row in sorted(queries.embedding_duplicates(spark, small_dir).collect())
    ] == expected
