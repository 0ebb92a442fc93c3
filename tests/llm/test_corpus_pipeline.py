from __future__ import annotations

import os
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from plaudit.llm.token_store import read_documents
from plaudit.session import store
from plaudit.sources.tables import table_path
from tests.failures import InjectedFailure, crash_before_marker
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_words,
    create_partitioned_df,
)


def write_tables(spark, data_dir, docs=(), labels=(), benchmark_items=()):
    create_partitioned_df(spark, docs).write.parquet(table_path(data_dir, "documents"))
    create_partitioned_df(spark, labels, "doc_id long, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    create_partitioned_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = Random(15)
    originals = [generate_random_words(rng, rng.randint(100, 200)) for _ in range(60)]
    benchmark_text = " ".join(generate_random_words(rng, 15))
    clean = [
        (doc_id, " ".join(words), "abc"[doc_id % 3])
        for doc_id, words in enumerate(originals)
    ]
    # Synthetic, deliberately corrupted text.
    corrupted = [
        (100 + i, "$$$ ".join(generate_random_words(rng, 150)), "a") for i in range(20)
    ]
    duplicates = [
        clean[1],
        (200, clean[2][1], "a"),
        (201, apply_random_edits(rng, originals[3], 1), None),
    ]
    contaminated_doc = (
        300,
        f"{' '.join(generate_random_words(rng, 150))} {benchmark_text}",
        "a",
    )
    labels = [(row[0], int(row in clean)) for row in clean[::2] + corrupted[::2]]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, *corrupted, *duplicates, contaminated_doc],
        labels,
        [(1, benchmark_text)],
    )

    docs = input_docs = spark.read.parquet(table_path(data_dir, "documents"))
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = store(stage(spark, docs, data_dir), name)
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    filtered, deduplicated, decontaminated, mixed, encoded = id_counts_by_stage
    assert filtered == Counter([*range(60), 1, 200, 201, 300])
    assert deduplicated == Counter([*range(60), 300])
    assert decontaminated == Counter(range(60))
    assert {mixed[doc_id] for doc_id in range(0, 60, 3)} == {1, 2}
    assert {mixed[doc_id] for doc_id in range(2, 60, 3)} == {0, 1}
    assert encoded == mixed


def test_handles_edge_case_rows(spark, tmp_path):
    docs = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", None)
    ]
    encoded = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, [(None, None)], [(None, None)])
    )
    assert [row.doc_id for row in encoded.orderBy("start").collect()] == [
        3,
        4,
        5,
        6,
        7,
        None,
    ]


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []


def test_build_skips_stages_already_completed_for_same_inputs(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def build(data_dir, tokenizer="word_bpe_49k.json"):
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
        return corpus_pipeline.build(
            spark, data_dir, str(tmp_path / "output"), tokenizer_path
        )

    def read_encoded_ids(path):
        return sorted(row.doc_id for row in read_documents(spark, path).collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), corpus_pipeline.STAGES[-1]],
    )
    data_dir = write_tables(
        spark, tmp_path / "data", [(doc_id, "some text", "a") for doc_id in range(4)]
    )
    with crash_before_marker(after=1), pytest.raises(InjectedFailure):
        build(data_dir)
    tokens_dir = build(data_dir)
    assert read_encoded_ids(tokens_dir) == [0, 3]
    assert build(data_dir) == tokens_dir != build(data_dir, "byte_bpe_50k.json")
    assert calls == [1, 2, 2]

    assert read_encoded_ids(
        build(
            write_tables(
                spark, tmp_path / "other", [(2, "gone", "a"), (7, "kept", "a")]
            )
        )
    ) == [7]
