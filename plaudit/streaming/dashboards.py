"""Streaming rollups of reviews. None uses a watermark, so late reviews are always counted.

Each batch is scored as a static DataFrame, which allows any model size, and its counts are added to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.dates import is_over_hours_after, utc_date
from plaudit.functions.metrics import sentiment_count_columns, weighted_f1
from plaudit.models.frozen import FrozenModel
from plaudit.operators.cleaning import label_reviews, drop_null_text
from plaudit.operators.rollups import (
    count_sentiments_by_business,
    polarity_counts,
    rank_top_businesses,
    state_sentiment_counts,
)
from plaudit.session import cached
from plaudit.sources.stored import KeyedTable
from plaudit.streaming.runner import (
    SEEN_BEFORE,
    apply_count_deltas,
    start_batch_writer,
    start_deduplicated_writer,
)

LATE_AFTER_HOURS = 24

# Spark aligns windows to the Unix epoch, which falls on a Thursday.
MONDAY_WINDOW_OFFSET = "4 days"


def daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_daily_counts``."""
    schema = "posted_day date, negative long, neutral long, positive long, n_late long"
    return KeyedTable(spark, path, schema, key=["posted_day"])


def start_daily_counts(
    reviews: DataFrame, model: FrozenModel, path: str, interval: str | None = None
) -> StreamingQuery:
    """Count sentiments and late arrivals per UTC posting date. Each batch upserts the days it changes."""
    table = daily_counts_table(reviews.sparkSession, path)
    n_late = F.count_if(
        is_over_hours_after("received_at", "posted_at", LATE_AFTER_HOURS)
    ).alias("n_late")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        by_day = model.score(batch).groupBy(utc_date("posted_at").alias("posted_day"))
        with cached(by_day.agg(*sentiment_count_columns(), n_late)) as daily_counts:
            table.merge(batch_id, apply_count_deltas(table, daily_counts, batch_id))

    valid_reviews = (
        drop_null_text(reviews)
        .filter("posted_at IS NOT NULL")
        .select("text", "posted_at", "received_at")
    )
    return start_batch_writer(valid_reviews, write_batch, table, interval)


def window_f1_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_window_f1``: each window's F1 score and confusion matrix."""
    confusion_field = "confusion array<struct<label int, prediction int, n long>>"
    schema = f"window_start date, n_reviews long, f1_score double, {confusion_field}"
    return KeyedTable(spark, path, schema, key=["window_start"])


def start_window_f1(
    reviews: DataFrame, model: FrozenModel, path: str, interval: str | None = None
) -> StreamingQuery:
    """Track the model's weighted F1 against star ratings over four-week sliding windows starting each Monday."""
    table = window_f1_table(reviews.sparkSession, path)
    window = F.window("posted_at", "28 days", "7 days", MONDAY_WINDOW_OFFSET)
    group_keys = ["window_start", "label", "prediction"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = model.score(batch).groupBy(window, "label", "prediction").count()
        with cached(
            counts.select(
                utc_date("window.start"), "label", "prediction", "count"
            ).toDF(*group_keys, "n")
        ) as deltas:
            stored_counts = table.look_up(deltas.select("window_start")).select(
                "window_start", F.inline("confusion")
            )
            confusion_counts = (
                stored_counts.union(deltas)
                .groupBy(group_keys)
                .agg(F.sum("n").alias("n"))
            )
            window_metrics = confusion_counts.groupBy("window_start").agg(
                F.sum("n").alias("n_reviews"),
                weighted_f1(weight="n").alias("f1_score"),
                F.collect_list(F.struct("label", "prediction", "n")).alias("confusion"),
            )
            table.merge(batch_id, window_metrics)

    labeled = (
        label_reviews(drop_null_text(reviews))
        .filter("posted_at IS NOT NULL")
        .select("text", "label", "posted_at")
    )
    return start_batch_writer(labeled, write_batch, table, interval)


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_state_counts``."""
    return KeyedTable(
        spark,
        path,
        "state string, sentiment string, n_reviews long",
        key=["state", "sentiment"],
    )


def start_state_counts(
    reviews: DataFrame,
    businesses: DataFrame,
    model: FrozenModel,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count sentiments per state for reviews that match ``businesses``. Redelivered reviews are counted once."""
    table = state_table(reviews.sparkSession, path)

    def score_batch(batch: DataFrame) -> DataFrame:
        return model.score(batch).select(
            "review_id", "business_id", "sentiment", SEEN_BEFORE
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            state_sentiment_counts(count_sentiments_by_business(batch), businesses)
        ) as counts:
            table.merge(batch_id, apply_count_deltas(table, counts, batch_id))

    valid_reviews = (
        drop_null_text(reviews)
        .filter("business_id IS NOT NULL")
        .select("review_id", "business_id", "text")
    )
    return start_deduplicated_writer(
        valid_reviews, score_batch, write_batch, table, interval
    )


def read_leaders(
    spark: SparkSession, path: str, before: int | None = None
) -> DataFrame:
    """Return the latest leaderboard, or the last one prior to batch ``before``. Unlisted businesses leave rank gaps."""
    return (
        _leaderboard_table(spark, path)
        .read(before)
        .filter("is_listed")
        .drop("is_listed")
    )


def _leaderboard_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "polarity string, rank_no int, business_id string, business_name string, n_reviews long, is_listed boolean"
    return KeyedTable(spark, f"{path}/leaders", schema, key=["polarity", "rank_no"])


def start_leaderboard(
    reviews: DataFrame,
    businesses: DataFrame,
    model: FrozenModel,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the top ten businesses by positive and by negative review count after each batch.

    Counts never decrease, so only the previous leaders and the businesses updated by the batch need ranking.
    """
    spark = reviews.sparkSession
    key = ["business_id", "polarity"]
    counts = KeyedTable(
        spark,
        f"{path}/counts",
        "business_id string, polarity string, n_reviews long",
        key,
    )
    leaderboard = _leaderboard_table(spark, path)
    listings = businesses.selectExpr(
        "business_id", "name AS business_name", "true AS is_listed"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            polarity_counts(count_sentiments_by_business(model.score(batch)))
        ) as deltas:
            with cached(apply_count_deltas(counts, deltas, batch_id)) as updated_counts:
                counts.merge(batch_id, updated_counts)
                candidates = updated_counts.union(
                    leaderboard.read().select(updated_counts.columns)
                )
                ranked = rank_top_businesses(
                    candidates.groupBy(key).agg(F.max("n_reviews").alias("n_reviews"))
                )
                # Both joins use these rows (at most 20), so collect them to avoid computing the ranking twice.
                ranked = spark.createDataFrame(
                    ranked.toArrow(), ranked.schema
                ).coalesce(1)
                business_names = listings.join(
                    F.broadcast(ranked), "business_id", "left_semi"
                )
                enriched = ranked.join(
                    F.broadcast(business_names), "business_id", "left"
                )
                leaderboard.replace(batch_id, enriched.fillna(False, "is_listed"))

    return start_batch_writer(
        drop_null_text(reviews).select("business_id", "text"),
        write_batch,
        leaderboard,
        interval,
    )
