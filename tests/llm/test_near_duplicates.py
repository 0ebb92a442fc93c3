from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm import near_duplicates, queries
from plaudit.llm.kernels.bag_minhash import WeightedSets
from plaudit.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    create_partitioned_df,
    compute_component_ids,
)


def bag_of(text):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def weighted_jaccard(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / max(a.total() + b.total() - intersection, 1)


def brute_force_clusters(texts):
    bags = list(map(bag_of, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (texts[a] or "") == (texts[b] or "")
        or weighted_jaccard(bags[a], bags[b]) >= 0.8
    )
    return compute_component_ids(len(texts), edges)


def generate_near_duplicate_texts():
    """Generate variants around the similarity threshold, a transitive chain, and texts differing only in shingle counts."""
    rng = Random(7)
    base_words = generate_random_words(rng, 120)
    long_doc_words = generate_random_words(rng, 60_000)
    chain_words = generate_random_words(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *("ONE ", "ab " * 900, "ab " * 500),
        *(apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)),
        *(apply_random_edits(rng, long_doc_words, 100) for _ in range(2)),
        " ".join(long_doc_words[:30_000] + generate_random_words(rng, 30_000)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "weights",
    [([1] * 40, [1] * 30), ([1, 2, 3], [3, 2, 1]), ([1000, 5, 77], [600, 9, 77])],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(weights):
    set_ids = np.repeat([0, 1], list(map(len, weights)))
    elements = np.concatenate([np.arange(len(bag), dtype=np.uint64) for bag in weights])
    signature_a, signature_b = WeightedSets(
        2, set_ids, elements, np.concatenate(weights)
    ).signatures(20_000)
    similarity = weighted_jaccard(*(Counter(dict(enumerate(bag))) for bag in weights))
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [(text or "").encode() for text in generate_near_duplicate_texts()[:30]]
    )
    unbatched_signatures = [
        WeightedSets.of_shingles(texts[i : i + 1], 5).signatures(64)[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(
        WeightedSets.of_shingles(texts, 5).signatures(64), unbatched_signatures
    )


def test_similarities_are_exact():
    texts = [text or "" for text in generate_near_duplicate_texts()[:40]]
    bags = list(map(bag_of, texts))
    actual = WeightedSets.of_shingles(
        pa.array(texts).cast(pa.binary()), 5
    ).similarities()
    assert actual.tolist() == [[weighted_jaccard(a, b) for b in bags] for a in bags]


@pytest.mark.parametrize("block_texts", [256, 6])
def test_clusters_match_brute_force_with_and_without_group_splitting(
    spark, block_texts
):
    texts = generate_near_duplicate_texts()
    roots = brute_force_clusters(texts)
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), NearDuplicateConfig(block_texts=block_texts)
    )
    expected = [
        (doc_id, root, roots.count(root), doc_id == root)
        for doc_id, root in enumerate(roots)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected


def generate_texts_with_common_prefix(rng, suffix_lengths):
    prefix = generate_random_words(Random(0), 100)
    return [
        prefix + generate_random_words(rng, n_words, 10**9)
        for n_words in suffix_lengths
    ]


def test_common_prefix_causes_no_false_negatives(spark, no_broadcasts):
    rng = Random(8)
    # The last text has a similarity of exactly 96 / 120 to texts with a 20-word suffix, and less to the others.
    word_lists = generate_texts_with_common_prefix(rng, [20, 21, 24, 25, 60] * 30 + [4])
    texts = [
        *map(" ".join, word_lists),
        *(apply_random_edits(rng, words, 1) for words in word_lists[:10]),
    ]
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), NearDuplicateConfig(block_texts=6)
    )
    assert [
        row.class_id for row in sorted(clusters_df.collect())
    ] == brute_force_clusters(texts)


def test_common_prefix_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_verify = near_duplicates._verified_links
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    texts = list(
        map(" ".join, generate_texts_with_common_prefix(Random(9), [20] * 1000))
    )
    assert find_duplicate_clusters(
        documents(spark, texts), NearDuplicateConfig(block_texts=32)
    ).filter("kept").count() == len(texts)
    assert sum(candidate_counts) < 12 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, no_broadcasts
):
    rows = [(5, "same", "a")] * 3 + [
        (6, "SAME", "b"),
        (None, "same", "c"),
        (5, "other", "d"),
        (None, "lone", "e"),
    ]
    docs_df = create_partitioned_df(spark, [*rows, (8, None, "f"), (9, "", "g")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.source for row in deduplicated_df.collect()) == [
        "a",
        "d",
        "e",
        "f",
    ]


def test_handles_empty_table(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    docs = sorted(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        docs[root].doc_id for root in brute_force_clusters([doc.text for doc in docs])
    ]
    assert [
        row.class_id
        for row in sorted(queries.near_duplicate_classes(spark, small_dir).collect())
    ] == expected
