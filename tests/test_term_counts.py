"""Test that batched term counting produces the same vectors as MLlib's row-wise stages."""

from random import Random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel

from plaudit.functions.term_counts import bucket_counts, vocabulary_counts
from plaudit.models.text_features import CountFeatures, ReviewTokenizer, TfidfFeatures
from plaudit.operators.features import term_hasher
from plaudit.sources.reports import create_small_df
from tests.comparison import physical_plan


@pytest.fixture(scope="module")
def tokenized(spark):
    """Return edge-case rows (no, empty, null or repeated terms), then random terms of varied lengths and scripts."""
    rng = Random(1)
    terms = [
        "".join(rng.choices("abz é語😀", k=length))
        for length in range(40)
        for _ in range(5)
    ]
    edge_cases = [
        [],
        [],
        [""],
        [],
        [None],
        [None],
        ["good"] * 70_000,
        ["bad", None, "", "good", "bad"],
    ]
    token_lists = edge_cases + [
        rng.choices(terms, k=rng.randrange(60)) for _ in range(50)
    ]
    return create_small_df(
        spark, [(tokens,) for tokens in token_lists], "tokens array<string>"
    )


@pytest.fixture(params=["2", "10000"])
def any_batch_size(request, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)


@pytest.mark.parametrize("n_buckets", [1, 7, 10_000, 2**31 - 1])
def test_bucket_counts_match_mllib(tokenized, any_batch_size, n_buckets):
    counts_df = (
        term_hasher(n_buckets)
        .transform(tokenized)
        .withColumn("batched", bucket_counts("tokens", n_buckets))
    )
    rows = counts_df.collect()
    assert [row.batched for row in rows] == [row.term_counts for row in rows]
    assert (
        counts_df.schema["batched"].metadata == counts_df.schema["term_counts"].metadata
    )


def test_vocabulary_counts_match_mllib(tokenized, any_batch_size):
    vocabulary = ["good", "unused", "", "bad", "é", "語", "a"]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tokens", outputCol="expected"
    )
    rows = (
        vectorizer.transform(tokenized)
        .withColumn("batched", vocabulary_counts("tokens", vocabulary))
        .collect()
    )
    assert [row.batched for row in rows] == [row.expected for row in rows]


@pytest.mark.parametrize("features", [CountFeatures(5), TfidfFeatures(5)])
def test_training_counts_terms_in_batches(tokenized, features):
    prepared_df = features.prepare(tokenized)
    assert (
        physical_plan(features.fit(prepared_df).transform(prepared_df)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_count_pipeline_save_load_round_trip(spark, tmp_path):
    texts_df = create_small_df(
        spark, [("Good, good food",), ("bad food",), ("",)], "text string"
    )
    CountFeatures(2).pipeline(ReviewTokenizer()).fit(texts_df).save(
        str(tmp_path / "model")
    )
    rows = PipelineModel.load(str(tmp_path / "model")).transform(texts_df).collect()
    assert [list(row.features.toArray()) for row in rows] == [[1, 2], [1, 0], [0, 0]]
