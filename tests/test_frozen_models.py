import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.models import external
from plaudit.models.batches import LinearHead
from plaudit.models.frozen import FrozenModel, embed
from plaudit.models.heads import HEAD_READERS, linear_head
from plaudit.models.term_weights import predict_from_weights
from plaudit.operators import rollups
from plaudit.plans import scoring
from plaudit.sources.tables import read_table
from tests.comparison import to_sorted_tuples, assert_matches_sql
from tests.made_up import (
    BAD,
    GOOD,
    EDGE_CASE_TEXTS,
    PLAIN,
    TOY_MODELS,
    TOY_VECTORS,
    to_dataframe,
    business,
    review,
)


def create_reviews_df(spark, texts):
    return to_dataframe(
        spark, "reviews", [review(f"r{i:03}", text) for i, text in enumerate(texts)]
    )


def test_scores_match_hand_computed_values(spark, toy_model):
    scored_df = toy_model.score(
        create_reviews_df(spark, [GOOD, "bad, BAD and good", "unheard of", "", None])
    )
    high_confidence = 1 / (1 + math.exp(-3))
    low_confidence = 1 / (1 + math.exp(-2.5 / 3))
    assert scored_df.select("sentiment", "confidence", "prediction").collect() == [
        ("positive", pytest.approx(high_confidence), 2),
        ("neutral", pytest.approx(low_confidence), 1),
        ("neutral", 0.5, 1),
        ("neutral", 0.5, 1),
        (None, None, None),
    ]


def test_model_accepts_any_callable_as_head(spark, empty_dir):
    model = FrozenModel(
        read_table(spark, empty_dir, "word_vectors"),
        lambda x: 1e6 * (x[:, 1] - x[:, 0]),
    )
    scored_df = model.score(create_reviews_df(spark, [GOOD, BAD, PLAIN])).select(
        "sentiment", "confidence"
    )
    assert scored_df.collect() == [
        ("negative", 1.0),
        ("positive", 1.0),
        ("neutral", 0.5),
    ]


@pytest.mark.parametrize(
    "head_table, columns, sql",
    [
        (
            "sentiment_head",
            ["sentiment", "confidence", "prediction"],
            scoring.SCORE_SENTIMENT_SQL,
        ),
        (
            "network_units",
            ["sentiment", "confidence"],
            scoring.NETWORK_HEAD_SCORING_SQL,
        ),
    ],
    ids=["linear", "network"],
)
def test_scores_match_sql_when_vectors_exceed_broadcast_limit(
    spark, awkward_dir, head_table, columns, sql
):
    head = HEAD_READERS[head_table](read_table(spark, awkward_dir, head_table))
    model = FrozenModel(
        read_table(spark, awkward_dir, "word_vectors"), head, max_broadcast_bytes=10
    )
    scored_df = model.score(read_table(spark, awkward_dir, "reviews"))
    assert_matches_sql(scored_df.select("review_id", *columns), sql, awkward_dir)


def test_embeddings_and_margins_match_sql_when_model_exceeds_broadcast_limit(
    spark, awkward_dir
):
    table_names = ("reviews", "word_vectors", "term_weights", "stop_words")
    reviews_df, vectors_df, weights_df, stop_words_df = (
        read_table(spark, awkward_dir, name) for name in table_names
    )
    embeddings_df = embed(reviews_df, vectors_df, max_broadcast_bytes=10).select(
        "review_id", "n_known", "embedding"
    )
    assert_matches_sql(embeddings_df, scoring.SENTENCE_EMBEDDINGS_SQL, awkward_dir)
    predictions_df = predict_from_weights(
        reviews_df, weights_df, stop_words_df, max_broadcast_bytes=10
    )
    assert_matches_sql(
        predictions_df.select("review_id", "margin", "prediction"),
        scoring.LINEAR_PREDICT_SQL,
        awkward_dir,
    )


def test_margin_equals_intercept_when_weights_are_empty(spark):
    weights_df = to_dataframe(spark, "term_weights", [])
    stop_words_df = to_dataframe(spark, "stop_words", [])
    predictions_df = predict_from_weights(
        create_reviews_df(spark, [GOOD, None]), weights_df, stop_words_df, intercept=0.5
    )
    assert predictions_df.select("margin", "prediction").collect() == [
        (0.5, 1),
        (None, None),
    ]


def test_rejects_malformed_heads(spark, empty_dir):
    with pytest.raises(ValueError, match="exactly the classes"):
        linear_head(
            to_dataframe(spark, "sentiment_head", TOY_MODELS["sentiment_head"][:1])
        )
    with pytest.raises(Exception, match="differ in length"):
        FrozenModel(
            read_table(spark, empty_dir, "word_vectors"), LinearHead(np.ones(3), 0.0)
        )


def test_external_encoder_matches_equivalent_table_based_model(spark, toy_model):
    vectors = dict(TOY_VECTORS)

    def load_encoder():
        import re

        def encode(text):
            token_vectors = [
                vectors[word]
                for word in re.findall("[a-z]+", text.lower())
                if word in vectors
            ]
            return np.mean(token_vectors or [[0.0, 0.0]], axis=0)

        return lambda texts: np.array([encode(text) for text in texts])

    reviews_df = create_reviews_df(
        spark, [*EDGE_CASE_TEXTS, GOOD, BAD, PLAIN]
    ).coalesce(2)
    annotated_df = external.annotate(
        reviews_df,
        load_encoder,
        lambda: LinearHead(np.array([1.0, -1.0]), 0.0),
        batch_size=7,
    )
    for row, expected in zip(
        annotated_df.collect(), toy_model.score(reviews_df).collect(), strict=True
    ):
        assert row.document == row.text
        if row.text is None:
            assert row.embedding is None and row.sentiment is None
        else:
            assert len(row.embedding) == 2
            assert row.sentiment == [
                (expected.sentiment, pytest.approx(expected.confidence))
            ]


def test_filter_sentiment_supports_flat_and_nested_columns(spark, toy_model):
    flat_df = toy_model.score(create_reviews_df(spark, [GOOD, BAD, PLAIN, None]))
    nested_df = flat_df.withColumn(
        "sentiment", F.expr("array(struct(sentiment AS result))")
    )
    for scored_df in (flat_df, nested_df):
        assert to_sorted_tuples(
            rollups.filter_sentiment(scored_df, "negative").select("text")
        ) == [(BAD,)]


def test_ranking_leaves_gap_for_unmatched_business_and_breaks_ties_by_id(
    spark, toy_model
):
    ids = ["unlisted"] * 4 + ["b3"] * 3 + ["b2", "b1"] * 2
    reviews_df = to_dataframe(
        spark,
        "reviews",
        [review(f"r{i}", business_id=business_id) for i, business_id in enumerate(ids)],
    )
    businesses_df = to_dataframe(
        spark,
        "businesses",
        [business(business_id) for business_id in ("b1", "b2", "b3")],
    )
    top_df = rollups.top_businesses_for_polarity(
        rollups.count_sentiments_by_business(toy_model.score(reviews_df)),
        businesses_df,
        "positive",
        k=3,
    )
    assert top_df.collect() == [(2, "b3", "Name of b3", 3), (3, "b1", "Name of b1", 2)]
