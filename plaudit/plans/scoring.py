"""Queries that produce model predictions for each review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.labels import has_result
from plaudit.jobs import backfill, edits
from plaudit.models.frozen import FrozenModel, embed
from plaudit.models.term_weights import predict_from_weights
from plaudit.operators.rollups import join_business_columns, filter_sentiment
from plaudit.plans.inputs import load_flattened_annotations
from plaudit.plans.shared_sql import (
    ANNOTATED_CTE,
    CLASSES_CTE,
    CLASSIFICATION_COLUMNS,
    EMBEDDED_CTE,
    POSTED_DAY,
    SCORED_CTE,
    build_scores_cte,
    build_tokens_cte,
)
from plaudit.session import scratch_path
from plaudit.sources.tables import read_table


def sentence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review as the mean of its in-vocabulary word vectors."""
    embedded = embed(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "word_vectors"),
    )
    return embedded.select("review_id", "n_known", "embedding")


SENTENCE_EMBEDDINGS_SQL = (
    f"WITH {EMBEDDED_CTE} SELECT review_id, n_known, embedding FROM embedded"
)


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's sentiment, confidence and class index with the frozen encoder and linear head."""
    scored = FrozenModel.load(spark, data_dir).score(
        read_table(spark, data_dir, "reviews")
    )
    return scored.select("review_id", "sentiment", "confidence", "prediction")


SCORE_SENTIMENT_SQL = f"""
WITH {SCORED_CTE}, {CLASSES_CTE}
SELECT review_id, sentiment, confidence, number AS prediction FROM all_scored LEFT JOIN classes ON name = sentiment
"""


def network_head_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's sentiment and confidence with the frozen encoder and neural network head."""
    model = FrozenModel.load(spark, data_dir, head_table="network_units")
    return model.score(read_table(spark, data_dir, "reviews")).select(
        "review_id", "sentiment", "confidence"
    )


NETWORK_HEAD_SCORING_SQL = f"""
WITH {EMBEDDED_CTE}
SELECT review_id, sentiment, confidence FROM (
    SELECT review_id, {CLASSIFICATION_COLUMNS} FROM (
        SELECT review_id, if(embedding IS NULL, NULL, (
            SELECT sum(greatest(0, list_dot_product(weights, embedding) + bias) * (to_positive - to_negative))
            FROM network_units
        )) AS log_odds
        FROM embedded
    )
)
"""


def scored_reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich scored reviews with business name, state and rating, dropping reviews with no matching business."""
    scored = FrozenModel.load(spark, data_dir).score(
        read_table(spark, data_dir, "reviews")
    )
    joined = join_business_columns(
        scored.selectExpr(
            "review_id", "business_id", "stars AS review_stars", "sentiment"
        ),
        read_table(spark, data_dir, "businesses"),
        ["name AS business_name", "state", "stars AS business_stars"],
    )
    return joined.select(
        "review_id",
        "business_id",
        "business_name",
        "state",
        "review_stars",
        "business_stars",
        "sentiment",
    )


SCORED_REVIEWS_WITH_BUSINESS_SQL = f"""
WITH {SCORED_CTE}
SELECT review_id, business_id, name AS business_name, state, all_scored.stars AS review_stars,
       businesses.stars AS business_stars, sentiment
FROM all_scored JOIN businesses USING (business_id)
"""


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's margin and predicted class with the linear model in ``term_weights``."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("reviews", "term_weights", "stop_words")
    )
    return predict_from_weights(*tables).select("review_id", "margin", "prediction")


LINEAR_PREDICT_SQL = f"""
WITH {build_tokens_cte("(SELECT DISTINCT review_id, text FROM reviews)")},
sums AS (SELECT review_id, sum(weight) AS total FROM uses JOIN term_weights USING (term) GROUP BY review_id)
SELECT review_id, if(text IS NULL, NULL, coalesce(total, 0)) AS margin, CAST(margin > 0 AS INTEGER) AS prediction
FROM reviews LEFT JOIN sums USING (review_id)
"""


def annotation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the external annotator's output into a results array, two polarity flags and a class index."""
    results = F.col("results")
    return load_flattened_annotations(spark, data_dir).select(
        "review_id",
        "results",
        has_result(results, "positive").alias("has_positive"),
        has_result(results, "negative").alias("has_negative"),
        "prediction",
    )


ANNOTATION_PREDICTIONS_SQL = f"""
WITH {ANNOTATED_CTE}, {CLASSES_CTE}
SELECT review_id, results, coalesce(list_contains(results, 'positive'), false) AS has_positive,
       coalesce(list_contains(results, 'negative'), false) AS has_negative, number AS prediction
FROM annotated LEFT JOIN classes ON name = sentiment
"""


def negative_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with at least one negative result from the external annotator, for follow-up."""
    negative_reviews = filter_sentiment(
        read_table(spark, data_dir, "review_annotations"), "negative"
    )
    return negative_reviews.select("review_id", "business_id", "stars")


NEGATIVE_ANNOTATIONS_SQL = """
SELECT review_id, business_id, stars FROM review_annotations
WHERE list_contains([a.result FOR a IN sentiment], 'negative')
"""


def resumable_scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill review scores by month in an initial run and a resumed run, and return the resulting table."""
    path = scratch_path(spark, "history")
    reviews = read_table(spark, data_dir, "reviews")
    model = FrozenModel.load(spark, data_dir)
    backfill.backfill(reviews, model, path, max_months=12)
    backfill.backfill(reviews, model, path)
    return backfill.read_history(spark, path)


RESUMABLE_SCORING_BACKFILL_SQL = f"""
WITH {SCORED_CTE}
SELECT review_id, CAST(date_trunc('month', {POSTED_DAY}) AS DATE) AS month_start, sentiment, confidence
FROM all_scored
"""


def rescore_edits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored reviews into a table, upsert the rescored edits, and return the current reviews."""
    table = edits.open_scored_table(spark, scratch_path(spark, "scored"))
    model = FrozenModel.load(spark, data_dir)
    edits.load_initial(table, read_table(spark, data_dir, "reviews"), model)
    edits.apply_edits(table, read_table(spark, data_dir, "review_edits"), model)
    return edits.get_current_reviews(table)


RESCORE_EDITS_UPSERT_SQL = f"""
WITH versions AS (
    SELECT * FROM review_edits
    UNION ALL BY NAME SELECT review_id, business_id, stars, text, false AS removed FROM reviews
),
deciding AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
),
{build_scores_cte("deciding")}
SELECT review_id, business_id, stars, sentiment, edit_id FROM all_scored WHERE NOT removed
"""
