from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from plaudit.llm import queries
from plaudit.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_partitioned_df


def create_sized_documents(spark, sizes_by_source):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_partitioned_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in rows
            if row.size
        )


def test_caps_targets_and_redistributes_excess_iteratively(spark):
    # The weights are 5, 2, 1, 5. "B" is capped first; "a" only hits its cap once the excess from "B" is redistributed.
    plan = plan_mix(
        create_sized_documents(spark, {"a": [60], None: [400], "é": [530], "B": [10]})
    ).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 3950 / 6}
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng, config = Random(11), MixConfig(fan_in=8)
    doc_counts = {"a": 1500, "b": 300, "c": 9, "d": 1}
    docs_df = create_sized_documents(
        spark,
        {
            source: [rng.randint(1, 80) for _ in range(n)]
            for source, n in doc_counts.items()
        },
    )
    plan = sorted(plan_mix(docs_df, config).collect())
    assert_near_targets(plan)
    assert sorted(plan_mix(docs_df.repartition(7, "text"), config).collect()) == plan


def test_sampling_probability_is_independent_of_document_length(spark):
    plan = plan_mix(
        create_sized_documents(spark, {"a": [1, 50] * 3000, "unlisted": [9]}),
        MixConfig({"a": 1}, total_share=0.3),
    ).collect()
    copies_by_size = {
        size: sum(row.copies for row in plan if row.size == size) for size in (1, 50, 9)
    }
    assert copies_by_size == pytest.approx({1: 900, 50: 900, 9: 0}, rel=0.1)


def test_mix_matches_plan_for_edge_case_and_heavily_duplicated_rows(
    spark, no_broadcasts
):
    rows = [
        (doc_id, text, ("a", None, "empty")[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_partitioned_df(
        spark,
        [
            *rows,
            *[(50, "hot row", "b")] * 2500,
            (50, "same id", "b"),
            (None, "no id", None),
        ],
    )
    plan = plan_mix(docs_df).collect()
    mixed_df = mix(docs_df)
    assert len(plan) == docs_df.count()
    assert_near_targets(plan)
    assert [
        row.size for row in sorted(row for row in plan if row.doc_id in range(8))
    ] == [0, 0, 0, 1, 1, 3, 1, 1000]
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": ()},
        {"weights": {"a": 0}},
        {"weights": (1, -1)},
        {"weights": {"a": float("nan")}},
        {"total_share": float("inf")},
        {"max_copies": -1},
        {"fan_in": 1},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)


def test_handles_empty_table_and_null_text(spark):
    assert mix(documents(spark, [])).collect() == []
    assert list(map(tuple, plan_mix(documents(spark, [None])).collect())) == [
        (0, "web", 0, 0, 0.0, 0)
    ]


def test_query_targets_sum_to_corpus_size(spark, small_dir):
    plan = queries.source_mix(spark, small_dir).collect()
    assert_near_targets(plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
