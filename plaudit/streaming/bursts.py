"""Detect bursts of negative reviews by sessionizing them per business.

A session continues while consecutive negative reviews are at most 24 hours apart. Late reviews can
merge into sessions of any age, which Spark's session windows only support by emitting all state every batch.
Sessions are therefore stored in a table, and each batch rewrites only the ones it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.dates import is_over_hours_after, utc_date
from plaudit.models.frozen import FrozenModel
from plaudit.operators.cleaning import drop_incomplete
from plaudit.session import cached
from plaudit.sources.stored import DELETED, KeyedTable
from plaudit.streaming.runner import SEEN_BEFORE, start_deduplicated_writer

MAX_GAP_HOURS = 24


def runs_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_burst_tracking``: all sessions, even those too short to be a burst."""
    schema = "business_id string, first_at timestamp, last_at timestamp, n_reviews long"
    return KeyedTable(spark, path, schema, key=["business_id", "first_at"])


def read_bursts(spark: SparkSession, path: str, min_reviews: int = 3) -> DataFrame:
    """Return sessions with at least ``min_reviews`` reviews, including sessions that are still open."""
    return runs_table(spark, path).read().filter(F.col("n_reviews") >= min_reviews)


def start_burst_tracking(
    reviews: DataFrame, model: FrozenModel, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the sessions table. Redelivered reviews are counted once."""
    table = runs_table(reviews.sparkSession, path)
    required_columns = ["text", "business_id", "posted_at"]

    def select_complaints(batch: DataFrame) -> DataFrame:
        filtered = model.score(batch).filter(f"sentiment = 'negative' OR {SEEN_BEFORE}")
        return filtered.select("review_id", "business_id", "posted_at", SEEN_BEFORE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_daily_spans(batch)) as new_spans:
            table.merge(
                batch_id,
                _compute_session_changes(
                    table.look_up(new_spans.select("business_id")), new_spans
                ),
            )

    valid_reviews = drop_incomplete(
        reviews.select("review_id", *required_columns), required_columns
    )
    return start_deduplicated_writer(
        valid_reviews, select_complaints, write_batch, table, interval
    )


def _daily_spans(complaints: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per business and day to limit skew. Same-day complaints always share a session."""
    spans = complaints.groupBy("business_id", utc_date("posted_at").alias("day")).agg(
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
        F.count("*").alias("n_reviews"),
    )
    return spans.drop("day")


def _compute_session_changes(sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the sessions that ``new_spans`` start or extend, plus ``DELETED`` rows for those merged into others."""
    spans = sessions.withColumn("is_new", F.lit(False)).unionByName(
        new_spans.withColumn("is_new", F.lit(True))
    )
    business_window = Window.partitionBy("business_id").orderBy("first_at", "is_new")
    max_prior_end = F.max("last_at").over(
        business_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        is_over_hours_after("first_at", max_prior_end, MAX_GAP_HOURS), F.lit(True)
    )
    spans = spans.withColumn("opens_run", is_session_start)
    spans = spans.withColumn(
        "run_start",
        F.max(F.expr("if(opens_run, first_at, NULL)")).over(business_window),
    )

    session_window = Window.partitionBy("business_id", "run_start")
    merged = spans.withColumns(
        {
            "last_at": F.max("last_at").over(session_window),
            "n_reviews": F.sum("n_reviews").over(session_window),
            "changed": F.max("is_new").over(session_window),
            DELETED: F.expr("first_at != run_start"),
        }
    )
    return merged.filter(f"(opens_run AND changed) OR ({DELETED} AND NOT is_new)")
