"""Score reviews with a frozen model and report sentiment by business and state, plus agreement with star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.labels import (
    POLARITIES,
    SENTIMENTS,
    annotation_class,
    annotation_labels,
    three_class_label,
)
from plaudit.models.frozen import FrozenModel
from plaudit.operators.cleaning import drop_null_text
from plaudit.operators.evaluation import f1_metric
from plaudit.operators.rollups import state_sentiment_pivot, top_businesses
from plaudit.session import materialize
from plaudit.sources.files import Location
from plaudit.sources.reports import create_small_df, write_report

TOP_BUSINESSES_SCHEMA = (
    "rank_no int, business_id string, business_name string, n_reviews long"
)


def score_and_report(
    reviews: DataFrame, businesses: DataFrame, model: FrozenModel, output: str
) -> None:
    """Score reviews with non-null text and write the reports to a new directory (see ``write_reports``)."""
    Location(reviews.sparkSession, output).require_absent()
    write_reports(model.score(drop_null_text(reviews)), businesses, output)


def store_annotations(
    annotated: DataFrame, output: str, businesses: DataFrame | None = None
) -> None:
    """Write the result of ``external.annotate`` to ``annotations`` in a new directory.

    If ``businesses`` is provided, also run ``write_reports``. The reports use the stored annotations to
    avoid running the model again.
    """
    spark = annotated.sparkSession
    Location(spark, output).require_absent()
    columns = [
        "review_id",
        "business_id",
        "stars",
        "document",
        "embedding",
        "sentiment",
    ]
    annotated.select(columns).write.parquet(f"{output}/annotations")
    if businesses is not None:
        prediction = annotation_class(annotation_labels(F.col("sentiment")))
        scored = read_annotations(spark, output).withColumn("prediction", prediction)
        write_reports(scored.filter("prediction IS NOT NULL"), businesses, output)


def read_annotations(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by ``store_annotations``."""
    return spark.read.parquet(f"{output}/annotations")


def write_reports(
    scored: DataFrame, businesses: DataFrame, output: str, k: int = 10
) -> None:
    """Write four reports from one pass over rows with ``business_id``, ``stars`` and ``prediction``.

    - ``top_positive`` and ``top_negative`` (CSV): the top ``k`` businesses by positive or negative review count.
    - ``states`` (Parquet): review counts per state, with a column per sentiment.
    - ``metrics`` (CSV): the weighted F1 against labels derived from star ratings.
    """
    label = three_class_label(F.col("stars")).alias("label")
    confusion_counts = materialize(
        scored.groupBy("business_id", label, "prediction").count()
    )
    sentiment_counts = confusion_counts.groupBy("business_id").agg(
        *(
            F.expr(f"sum(if(prediction = {class_id}, count, 0)) AS {name}")
            for class_id, name in enumerate(SENTIMENTS)
        )
    )
    write_business_reports(sentiment_counts, businesses, output, k)
    write_report(
        f1_metric(confusion_counts.filter("label IS NOT NULL"), weight="count"),
        f"{output}/metrics",
    )


def write_business_reports(
    counts: DataFrame, businesses: DataFrame, output: str, k: int = 10
) -> None:
    """Write the top-``k`` and state reports from the materialized result of ``count_sentiments_by_business``."""
    top_rows = sorted(top_businesses(counts, businesses, k).collect())
    for polarity in POLARITIES:
        ranked = [row[1:] for row in top_rows if row.polarity == polarity]
        write_report(
            create_small_df(counts.sparkSession, ranked, TOP_BUSINESSES_SCHEMA),
            f"{output}/top_{polarity}",
        )
    state_sentiment_pivot(counts, businesses).write.parquet(f"{output}/states")
