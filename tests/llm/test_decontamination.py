from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from plaudit.llm import queries
from plaudit.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_random_words,
    create_partitioned_df,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, ngram_size=10):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for text in texts:
        words, hits, item_ids = split_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids.update(matched_ids)
        yield len(words), sorted(hits), sorted(
            str(item_id) for item_id in item_ids - {None}
        )


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 700])
def test_hits_match_brute_force_with_single_and_multiple_shards(spark, max_shard_bytes):
    rng = Random(2)
    items = [
        (item_id, " ".join(generate_random_words(rng, rng.randint(3, 25), 3)))
        for item_id in range(25)
    ]
    items += [
        (3, "ONE"),
        (3, "ONE"),
        (None, "naïve"),
        (40, None),
        (41, "?!"),
        (42, "ab " * 12),
        (43, "a" * 3000),
    ]
    texts = [
        rng.choice([" ", ", ", "\n"]).join(
            generate_random_words(rng, rng.randint(0, 300), 3)
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 2999,
        " ".join(generate_random_words(rng, 150_000, 3)) + " " + items[0][1].upper(),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        create_partitioned_df(spark, items, ITEMS_SCHEMA),
        max_shard_bytes=max_shard_bytes,
    )
    assert [tuple(row[1:]) for row in sorted(result_df.collect())] == list(
        brute_force_contamination(texts, items)
    )


def test_finds_long_repetitive_item_in_long_repetitive_document(spark):
    items_df = create_partitioned_df(
        spark, [(1, "la " * 50_000), (2, "la " * 10)], ITEMS_SCHEMA
    )
    actual = find_contamination(documents(spark, ["la " * 100_000]), items_df).first()
    assert (len(actual.hit_words), actual.item_ids) == (100_000, ["1", "2"])


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = (
        documents(spark, ["a b c d e", "f g h i j"] * 20)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        drop_contaminated(
            docs_df,
            create_partitioned_df(spark, [(1, "a b c d e f g h i j")], ITEMS_SCHEMA),
        ).count()
        == 40
    )


def test_drop_contaminated_preserves_schema_duplicates_and_null_ids_without_shuffle(
    spark, tmp_path
):
    create_partitioned_df(
        spark,
        [(1, "clean", "a"), (1, "clean", "a"), (None, None, None), (2, "a Leak!", "a")],
    ).write.parquet(path := str(tmp_path / "docs"))
    docs_df = spark.read.parquet(path)
    clean_df = drop_contaminated(
        docs_df, create_partitioned_df(spark, [(1, "leak")], ITEMS_SCHEMA)
    )
    assert clean_df.schema == docs_df.schema
    assert sorted(str(row.doc_id) for row in clean_df.collect()) == ["1", "1", "None"]
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_tables(spark):
    empty_items_df = create_partitioned_df(spark, [], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), empty_items_df).collect() == []
    assert tuple(
        find_contamination(documents(spark, ["two words"]), empty_items_df).first()
    ) == (0, 2, [], [])


def test_query_matches_brute_force(spark, small_dir):
    docs = sorted(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    reference = brute_force_contamination(
        [doc.text for doc in docs],
        queries.read_table(spark, small_dir, "benchmark").collect(),
    )
    expected = [
        (
            doc.doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc, (n_words, hits, item_ids) in zip(docs, reference)
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, queries.benchmark_contamination(spark, small_dir).collect()))
        == expected
    )
