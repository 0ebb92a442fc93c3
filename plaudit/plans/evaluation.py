"""Queries that evaluate frozen models and annotators against labels derived from star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.labels import NEUTRAL, binary_label
from plaudit.models.frozen import FrozenModel
from plaudit.models.term_weights import predict_from_weights
from plaudit.operators import evaluation
from plaudit.operators.cleaning import (
    label_reviews,
    prepare_training_reviews,
    drop_null_text,
)
from plaudit.plans.inputs import (
    load_flattened_annotations,
    load_scored_reviews,
    load_scored_reviews_with_labels,
)
from plaudit.plans.shared_sql import (
    ANNOTATED_CTE,
    CLASSES_CTE,
    POSTED_DAY,
    RATED_CTE,
    SCORED_CTE,
    TRUE_CLASS,
    USABLE_CTE,
    WEIGHTED_F1,
    build_tokens_cte,
)
from plaudit.sources.tables import read_table


def sentiment_vs_stars_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frozen model's weighted F1 against the three-class star labels."""
    return evaluation.f1_metric(load_scored_reviews_with_labels(spark, data_dir))


SENTIMENT_VS_STARS_F1_SQL = (
    f"WITH {RATED_CTE} SELECT 'f1_score' AS metric, {WEIGHTED_F1} AS value FROM rated"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frozen model's confusion matrix against the star labels."""
    return evaluation.confusion_matrix(load_scored_reviews_with_labels(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {RATED_CTE}, {CLASSES_CTE}
SELECT truth.number AS label, said.number AS prediction, count(review_id) AS n_reviews,
       n_reviews / nullif(sum(n_reviews) OVER (PARTITION BY truth.number), 0) AS row_share
FROM classes AS truth CROSS JOIN classes AS said
LEFT JOIN rated ON true_class = truth.name AND sentiment = said.name
GROUP BY truth.number, said.number
"""


def f1_by_state_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frozen model's accuracy and weighted F1 by state and year."""
    businesses = read_table(spark, data_dir, "businesses")
    return evaluation.f1_by_state_and_year(
        load_scored_reviews_with_labels(spark, data_dir), businesses
    )


F1_BY_STATE_AND_YEAR_SQL = f"""
WITH {RATED_CTE}
SELECT state, CAST(year({POSTED_DAY}) AS INTEGER) AS posted_year, count(*) AS n_reviews,
       count(*) FILTER (sentiment = true_class) / count(*) AS accuracy, {WEIGHTED_F1} AS f1_score
FROM rated JOIN businesses USING (business_id) GROUP BY state, posted_year
"""


def f1_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frozen model's F1 against the star labels, with a 95% bootstrap confidence interval."""
    return evaluation.bootstrap_f1(load_scored_reviews_with_labels(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 across confidence thresholds for the neutral class."""
    return evaluation.threshold_sweep(load_scored_reviews_with_labels(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {RATED_CTE}
SELECT threshold_pct, count(*) FILTER (sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (sentiment = true_class) / count(*) AS accuracy, {WEIGHTED_F1} AS f1_score
FROM (
    SELECT CAST(range AS INTEGER) AS threshold_pct, true_class,
           CASE WHEN probability >= range / 100 THEN 'positive'
                WHEN 1 - probability >= range / 100 THEN 'negative' ELSE 'neutral' END AS sentiment
    FROM rated, range(55, 100, 5)
)
GROUP BY threshold_pct
"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frozen model's predicted probabilities with the observed positive rate in each bin."""
    return evaluation.calibration(
        load_scored_reviews_with_labels(spark, data_dir, binary_label)
    )


CONFIDENCE_CALIBRATION_SQL = f"""
WITH {RATED_CTE}
SELECT CAST(least(floor(10 * probability), 9) AS INTEGER) AS bin_no, count(*) AS n_reviews,
       avg(probability) AS mean_probability, avg(if(stars > 3, 1, 0)) AS positive_rate,
       avg((probability - if(stars > 3, 1, 0)) ** 2) AS brier_score
FROM rated GROUP BY bin_no
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the frozen model's positive-class probability for each star label."""
    return evaluation.probability_quantiles(
        load_scored_reviews_with_labels(spark, data_dir)
    )


def star_text_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reviews whose predicted sentiment is the opposite of their star label."""
    non_neutral = label_reviews(
        drop_null_text(read_table(spark, data_dir, "reviews"))
    ).filter(f"label != {NEUTRAL}")
    conflicts = evaluation.filter_polarity_conflicts(
        FrozenModel.load(spark, data_dir).score(non_neutral)
    )
    return conflicts.select(
        "review_id", "business_id", "stars", "sentiment", "confidence"
    )


STAR_TEXT_CONFLICTS_SQL = f"""
WITH {RATED_CTE}
SELECT DISTINCT ON (review_id) review_id, business_id, stars, sentiment, confidence FROM rated
WHERE sentiment != true_class AND 'neutral' NOT IN (sentiment, true_class)
"""


def annotation_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external annotator's per-class and weighted precision, recall and F1 against the star labels."""
    return evaluation.class_report(
        label_reviews(load_flattened_annotations(spark, data_dir)).filter(
            "prediction IS NOT NULL"
        )
    )


ANNOTATION_CLASS_REPORT_SQL = f"""
WITH {ANNOTATED_CTE}, {CLASSES_CTE},
per_class AS (
    SELECT name AS class_name, count(*) FILTER (true_class = name) AS n_true,
           count(*) FILTER (sentiment = name) AS n_predicted, count(*) FILTER (sentiment = true_class) AS hits,
           hits / greatest(n_predicted, 1) AS precision_score, hits / greatest(n_true, 1) AS recall_score,
           2 * hits / greatest(n_true + n_predicted, 1) AS f1_score
    FROM classes LEFT JOIN (FROM annotated WHERE true_class IS NOT NULL AND sentiment IS NOT NULL)
        ON name IN (true_class, sentiment)
    GROUP BY name
)
SELECT * EXCLUDE (hits) FROM per_class
UNION ALL
SELECT 'weighted', CAST(sum(n_true) AS BIGINT), CAST(sum(n_predicted) AS BIGINT),
       sum(COLUMNS('_score$') * n_true) / greatest(sum(n_true), 1)
FROM per_class
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the frozen model against the external annotator, counting how often each matches the star label."""
    return evaluation.annotator_agreement(
        load_scored_reviews(spark, data_dir),
        load_flattened_annotations(spark, data_dir),
    )


MODEL_AGREEMENT_SQL = f"""
WITH {SCORED_CTE}, {ANNOTATED_CTE}, {CLASSES_CTE},
pairs AS (
    SELECT DISTINCT review_id, scored.sentiment AS ours, annotated.sentiment AS theirs, {TRUE_CLASS} AS truth
    FROM scored JOIN annotated USING (review_id)
)
SELECT model.name AS model_class, annotator.name AS annotator_class, count(review_id) AS n_reviews,
       count(*) FILTER (ours = truth) AS model_right, count(*) FILTER (theirs = truth) AS annotator_right
FROM classes AS model CROSS JOIN classes AS annotator
LEFT JOIN pairs ON ours = model.name AND theirs = annotator.name
GROUP BY model.name, annotator.name
"""


def linear_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision from the margins of the linear model in ``term_weights``."""
    examples = prepare_training_reviews(read_table(spark, data_dir, "reviews"))
    weights = read_table(spark, data_dir, "term_weights")
    stop_words = read_table(spark, data_dir, "stop_words")
    return evaluation.ranking_metrics(
        predict_from_weights(examples, weights, stop_words)
    )


LINEAR_MODEL_AUC_SQL = f"""
WITH {USABLE_CTE}, {build_tokens_cte("usable")},
margins AS (
    SELECT label, coalesce(total, 0) AS margin FROM usable LEFT JOIN (
        SELECT row_id, sum(weight) AS total FROM uses JOIN term_weights USING (term) GROUP BY row_id
    ) USING (row_id)
),
ranked AS (
    SELECT label, (rank() OVER (ORDER BY margin) + count(*) OVER (ORDER BY margin)) / 2 AS mean_rank,
           avg(label) OVER (ORDER BY margin DESC) AS share
    FROM margins
)
SELECT count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(mean_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
       if(n_negative > 0, avg(share) FILTER (label = 1), NULL) AS average_precision
FROM ranked
"""
