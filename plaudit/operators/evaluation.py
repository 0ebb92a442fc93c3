"""Evaluate predictions against labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.dates import utc_year
from plaudit.functions.draws import DEFAULT_SEED
from plaudit.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SENTIMENTS,
    decode_sentiment,
    three_class_label,
    thresholded_class,
)
from plaudit.functions.metrics import accuracy, weighted_f1
from plaudit.operators.ranking import running_totals
from plaudit.sources.reports import create_small_df

N_CLASSES = len(SENTIMENTS)

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


class ClassificationMetrics(NamedTuple):
    """Weighted F1 score and its confusion matrix, with one row per true label."""

    f1: float
    confusion: list[list[int]]


def _confusion_matrix_expr(n_classes: int) -> str:
    """Build a SQL aggregate that returns the confusion matrix as nested arrays, even for empty input."""
    classes = range(n_classes)
    rows = (
        ", ".join(
            f"count_if(label = {label} AND prediction = {pred})" for pred in classes
        )
        for label in classes
    )
    return "array(" + ", ".join(f"array({row})" for row in rows) + ")"


def compute_metrics_by_group(
    predictions: DataFrame, group_col: str, n_classes: int = N_CLASSES
) -> dict[str, ClassificationMetrics]:
    """Compute metrics for each value of a low-cardinality column, such as the split."""
    metrics = predictions.groupBy(group_col).agg(
        weighted_f1(n_classes), F.expr(_confusion_matrix_expr(n_classes))
    )
    return {
        group: ClassificationMetrics(f1, confusion)
        for group, f1, confusion in metrics.collect()
    }


def f1_metric(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the three-class weighted F1 as a single ``(metric, value)`` row."""
    f1 = predictions.agg(weighted_f1(weight=weight).alias("value"))
    return f1.selectExpr("'f1_score' AS metric", "value")


def confusion_matrix(predictions: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return ``(label, prediction, n_reviews, row_share)`` for every class pair, including zero counts."""
    return (
        predictions.selectExpr(f"{_confusion_matrix_expr(n_classes)} AS matrix")
        .selectExpr("posexplode(matrix) AS (label, cells)")
        .selectExpr("*", "posexplode(cells) AS (prediction, n_reviews)")
        .withColumn(
            "row_share",
            F.expr(
                "try_divide(n_reviews, aggregate(cells, 0L, (total, n) -> total + n))"
            ),
        )
        .drop("cells")
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Return per-class counts, precision, recall and F1, plus a ``weighted`` row with support-weighted scores.

    Scores with a zero denominator are 0.
    """
    stack_args = ", ".join(
        f"'{name}', count_if(label = {k}), count_if(prediction = {k}), count_if(label = {k} AND prediction = {k})"
        for k, name in enumerate(SENTIMENTS)
    )
    counts = predictions.selectExpr(
        f"stack({N_CLASSES}, {stack_args}) AS (class_name, n_true, n_predicted, hits)"
    )
    scores = {
        "precision_score": "hits / greatest(n_predicted, 1)",
        "recall_score": "hits / greatest(n_true, 1)",
        "f1_score": "2 * hits / greatest(n_true + n_predicted, 1)",
    }
    report = counts.rollup("class_name").agg(
        F.sum("n_true").alias("n_true"),
        F.sum("n_predicted").alias("n_predicted"),
        *(
            F.expr(f"sum({score} * n_true) / greatest(sum(n_true), 1) AS {name}")
            for name, score in scores.items()
        ),
    )
    return report.fillna("weighted", "class_name")


def f1_by_state_and_year(predictions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``n_reviews``, ``accuracy`` and ``f1_score`` by ``state`` and UTC ``posted_year`` for known businesses."""
    grouped = predictions.groupBy(
        "business_id", utc_year("posted_at").alias("posted_year"), "label", "prediction"
    )
    joined = grouped.count().join(
        businesses.select("business_id", "state"), "business_id"
    )
    return joined.groupBy("state", "posted_year").agg(
        F.sum("count").alias("n_reviews"),
        accuracy("count").alias("accuracy"),
        weighted_f1(weight="count").alias("f1_score"),
    )


def threshold_sweep(
    scored: DataFrame, threshold_pcts: Sequence[int] = range(55, 100, 5)
) -> DataFrame:
    """Return ``(threshold_pct, n_neutral, accuracy, f1_score)`` for each confidence threshold.

    Reviews are pre-aggregated by the number of thresholds they meet, so only the counts are exploded per threshold.
    """
    sorted_pcts = sorted(threshold_pcts)
    bucket_expr = " + ".join(
        f"CAST(confidence >= {pct / 100}D AS int)" for pct in sorted_pcts
    )
    counts = scored.groupBy(
        "label", F.expr("probability > 0.5 AS leans_positive"), F.expr(bucket_expr)
    ).agg(F.min("confidence").alias("confidence"), F.count("*").alias("n_reviews"))
    zero_count_row = scored.sparkSession.range(1, numPartitions=1).toDF("n_reviews")
    prediction = thresholded_class(
        F.col("leans_positive"), F.col("confidence"), F.expr("threshold_pct / 100")
    )
    return (
        counts.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode(F.lit(sorted_pcts)))
        .withColumn("prediction", prediction)
        .groupBy("threshold_pct")
        .agg(
            F.expr(f"sum(if(prediction = {NEUTRAL}, n_reviews, 0)) AS n_neutral"),
            accuracy("n_reviews").alias("accuracy"),
            weighted_f1(weight="n_reviews").alias("f1_score"),
        )
    )


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean probability, positive rate of the binary ``label`` and Brier score per ``probability`` bin."""
    bin_no = F.expr(
        f"CAST(least(floor({n_bins} * probability), {n_bins - 1}) AS int) AS bin_no"
    )
    return scored.groupBy(bin_no).agg(
        F.count("*").alias("n_reviews"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("positive_rate"),
        F.expr("avg(pow(probability - label, 2)) AS brier_score"),
    )


def probability_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate per-class percentiles with mergeable sketches, as ``(true_class, pct, n_reviews, probability)``."""
    fractions = [pct / 100 for pct in percentiles]
    per_class = scored.groupBy("label").agg(
        F.count("*").alias("n_reviews"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("probability", fractions, QUANTILE_ACCURACY).alias(
            "probability"
        ),
    )
    true_class = decode_sentiment(F.col("label")).alias("true_class")
    quantiles = per_class.select(
        true_class, "n_reviews", F.inline(F.arrays_zip("pct", "probability"))
    )
    return quantiles.select("true_class", "pct", "n_reviews", "probability")


def bootstrap_f1(
    predictions: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with ``n_reviews``, ``f1_score`` and the percentile bootstrap interval ``f1_low`` to ``f1_high``.

    F1 depends only on the confusion matrix, and resampling rows is equivalent to a multinomial draw over its
    nine cells. The reviews are therefore scanned once, and the resampling cost is independent of the row count.
    """
    f1, confusion = predictions.agg(
        weighted_f1(), F.expr(_confusion_matrix_expr(N_CLASSES))
    ).first()
    n_reviews = int(np.sum(confusion))
    interval = [None, None]
    if n_reviews:
        samples = np.random.default_rng(seed).multinomial(
            n_reviews, np.ravel(confusion) / n_reviews, n_resamples
        )
        matrices = samples.reshape(n_resamples, N_CLASSES, N_CLASSES)
        n_true = matrices.sum(axis=2)
        n_predicted = matrices.sum(axis=1)
        tp = matrices.diagonal(axis1=1, axis2=2)
        scores = (2 * tp / np.maximum(n_true + n_predicted, 1) * n_true).sum(
            axis=1
        ) / n_reviews
        interval = np.quantile(
            scores, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        ).tolist()
    schema = "n_reviews long, f1_score double, f1_low double, f1_high double"
    return create_small_df(
        predictions.sparkSession, [(n_reviews, f1, *interval)], schema
    )


def ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with class counts, exact ``auc`` and ``average_precision`` of ``margin`` for the binary ``label``.

    Margins are not binned, and tied pairs count as 0.5. Both scores are null if either class has no rows.
    """
    counts = scored.groupBy("margin").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    curve, totals = running_totals(
        counts, [F.desc("margin")], {"tp": F.col("positives"), "fp": F.col("negatives")}
    )
    n_positive = totals["tp"]
    n_negative = totals["fp"]
    auc = average_precision = F.lit(None).cast("double")
    if n_positive and n_negative:
        auc = F.expr("sum(negatives * (tp - positives / 2))") / float(
            n_positive * n_negative
        )
        average_precision = F.expr("sum(tp / (tp + fp) * positives)") / n_positive
    return curve.agg(
        F.lit(n_positive).cast("long").alias("n_positive"),
        F.lit(n_negative).cast("long").alias("n_negative"),
        auc.alias("auc"),
        average_precision.alias("average_precision"),
    )


def filter_polarity_conflicts(predictions: DataFrame) -> DataFrame:
    """Return reviews whose predicted polarity is the opposite of their ``label``, deduplicated by ``review_id``."""
    return predictions.filter(
        f"abs(label - prediction) = {POSITIVE - NEGATIVE}"
    ).dropDuplicates(["review_id"])


def annotator_agreement(model_df: DataFrame, annotator_df: DataFrame) -> DataFrame:
    """Count reviews per model and annotator class pair, and how often each prediction matches the star rating.

    Both inputs need ``review_id`` and ``prediction``, and ``model_df`` also needs ``stars``. They are deduplicated
    before the join, so a heavily duplicated review causes neither skew nor fan-out.
    """
    label = three_class_label(F.col("stars"))
    model_preds = model_df.groupBy("review_id").agg(
        F.max("prediction").alias("ours"), F.max(label).alias("label")
    )
    annotator_preds = annotator_df.groupBy("review_id").agg(
        F.max("prediction").alias("theirs")
    )
    joined = model_preds.join(annotator_preds, "review_id").filter(
        "ours IS NOT NULL AND theirs IS NOT NULL"
    )
    class_pairs = model_df.sparkSession.range(N_CLASSES**2, numPartitions=1).selectExpr(
        f"CAST(id DIV {N_CLASSES} AS int) AS ours",
        f"CAST(id % {N_CLASSES} AS int) AS theirs",
    )
    return (
        joined.unionByName(class_pairs, allowMissingColumns=True)
        .groupBy(
            decode_sentiment(F.col("ours")).alias("model_class"),
            decode_sentiment(F.col("theirs")).alias("annotator_class"),
        )
        .agg(
            F.count("review_id").alias("n_reviews"),
            F.expr("count_if(ours = label) AS model_right"),
            F.expr("count_if(theirs = label) AS annotator_right"),
        )
    )
