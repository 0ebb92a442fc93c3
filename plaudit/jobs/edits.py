"""Incrementally maintain a table of scored reviews as reviews are inserted, updated and deleted.

A review's latest edit is the one with the greatest ``edited_at``, with ties broken by the greatest ``edit_id``.
The table tracks it, with tombstones for deleted reviews, so edits may arrive late, duplicated or in any batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.labels import decode_sentiment
from plaudit.models.frozen import FrozenModel
from plaudit.session import materialize
from plaudit.sources.stored import KeyedTable

log = logging.getLogger(__name__)

SCORED_REVIEWS_SCHEMA = (
    "review_id string, business_id string, stars double, sentiment string, "
    "edit_id long, edited_at timestamp, removed boolean"
)


def open_scored_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the scored reviews table, which has one row per review, including deleted reviews."""
    return KeyedTable(spark, path, SCORED_REVIEWS_SCHEMA, key=["review_id"])


def get_current_reviews(table: KeyedTable) -> DataFrame:
    """Return ``(review_id, business_id, stars, sentiment, edit_id)`` for reviews that are not deleted."""
    return table.read().filter("NOT removed").drop("edited_at", "removed")


def load_initial(table: KeyedTable, reviews: DataFrame, model: FrozenModel) -> None:
    """Load a new table with scored, deduplicated reviews without shuffling text. No-op if already initialized."""
    scored = (
        model.score(reviews)
        .select("review_id", "business_id", "stars", "prediction")
        .distinct()
    )
    initial_columns = {
        "sentiment": decode_sentiment(F.col("prediction")),
        "edit_id": F.lit(None).cast("long"),
        "edited_at": F.lit(None).cast("timestamp"),
        "removed": F.lit(False),
    }
    table.replace(0, scored.withColumns(initial_columns))


def apply_edits(table: KeyedTable, edits: DataFrame, model: FrozenModel) -> int:
    """Upsert a batch of edits and return the number of changed reviews. Only those are scored and written."""
    upserts = materialize(build_upserts(table, edits, model))
    n_changed = upserts.count()
    if n_changed:
        table.merge(table.next_number, upserts)
    log.info("the edits changed %d reviews", n_changed)
    return n_changed


def build_upserts(
    table: KeyedTable, edits: DataFrame, model: FrozenModel, before: int | None = None
) -> DataFrame:
    """Build an upsert row for each review whose latest edit is in ``edits``.

    ``replaced`` holds the row of the superseded edit, if any, as stored prior to commit ``before``.
    """
    latest_edit_expr = F.expr(
        "max_by(struct(business_id, stars, text, edit_id, edited_at, removed), (edited_at, edit_id))"
    )
    latest_edits = (
        edits.groupBy("review_id")
        .agg(latest_edit_expr.alias("edit"))
        .select("review_id", "edit.*")
    )
    stored_edits = table.look_up(edits.select("review_id"), before).filter(
        "edit_id IS NOT NULL"
    )
    newer_edits = latest_edits.join(
        stored_edits.selectExpr("review_id", "struct(*) AS replaced"),
        "review_id",
        "left",
    ).filter(
        "replaced IS NULL OR (edited_at, edit_id) > (replaced.edited_at, replaced.edit_id)"
    )
    scored = model.score(
        newer_edits.withColumn("text", F.expr("if(removed, NULL, text)"))
    )
    return scored.select(*table.columns, "replaced")
