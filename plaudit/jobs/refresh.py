"""Ingest raw deliveries of reviews and businesses into stored tables and refresh the sentiment reports.

Reviews are stored even if they have no matching business, so the two may arrive in either order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.labels import SENTIMENTS
from plaudit.jobs.ingest import ingest_businesses, ingest_reviews
from plaudit.jobs.scoring import write_business_reports
from plaudit.models.frozen import FrozenModel
from plaudit.operators.joins import null_safe_semi_join
from plaudit.operators.rollups import count_sentiments_by_business
from plaudit.session import materialize
from plaudit.sources.files import Location
from plaudit.sources.schemas import BUSINESS_LINE
from plaudit.sources.stored import AppendTable, KeyedTable

log = logging.getLogger(__name__)

SCORED_REVIEWS_SCHEMA = (
    "review_id string, business_id string, sentiment string, is_new boolean"
)


class SentimentTables:
    """Business and scored review tables under one directory. ``is_new`` flags reviews added after the initial load."""

    def __init__(self, spark: SparkSession, path: str, model: FrozenModel):
        self.businesses = KeyedTable(
            spark, f"{path}/businesses", BUSINESS_LINE.toDDL(), key=["business_id"]
        )
        self.reviews = AppendTable(spark, f"{path}/reviews", SCORED_REVIEWS_SCHEMA)
        self._model = model

    def load_initial(self, reviews: DataFrame, businesses: DataFrame) -> None:
        """Run the initial load, skipping tables that are already initialized. Review text is not shuffled."""
        self.businesses.replace(0, businesses)
        if not self.reviews.steps:
            self.reviews.append(0, self._scored(reviews, is_new=False).distinct())

    def apply_delivery(
        self, review_lines: DataFrame, business_lines: DataFrame, output: str
    ) -> DataFrame:
        """Merge a delivery and return ``(business_id, business_name, state, negative, neutral, positive, n_new)``.

        Businesses are upserted. Reviews are scored and appended only if their id is new, keeping the first
        line per id. The merge is idempotent, so a delivery can be replayed or retried after an interruption.

        Writes the ingested ``reviews`` and ``businesses`` and the returned ``business_sentiment`` to the new
        directory ``output``, along with ``top_positive``, ``top_negative`` and ``states`` for the merged tables.
        """
        spark = self.reviews.spark
        Location(spark, output).require_absent()
        self._merge_businesses(
            ingest_businesses(business_lines, f"{output}/businesses").accepted
        )
        self._add_reviews(ingest_reviews(review_lines, f"{output}/reviews").accepted)

        scored = self.reviews.read().filter("sentiment IS NOT NULL")
        businesses = self.businesses.read()
        sentiment_counts = materialize(
            count_sentiments_by_business(scored, F.count_if("is_new").alias("n_new"))
        )
        write_business_reports(sentiment_counts, businesses, output)
        business_dim = businesses.selectExpr(
            "business_id", "name AS business_name", "state"
        )
        summary = business_dim.join(sentiment_counts, "business_id", "left").fillna(
            0, [*SENTIMENTS, "n_new"]
        )
        summary.write.parquet(f"{output}/business_sentiment")
        return spark.read.parquet(f"{output}/business_sentiment")

    def _scored(self, reviews: DataFrame, is_new: bool) -> DataFrame:
        return (
            self._model.score(reviews)
            .withColumn("is_new", F.lit(is_new))
            .select(self.reviews.columns)
        )

    def _merge_businesses(self, incoming: DataFrame) -> None:
        table = self.businesses
        changed = materialize(
            incoming.select(table.columns).subtract(
                table.look_up(incoming.select(table.key))
            )
        )
        if n_changed := changed.count():
            table.merge(table.next_number, changed)
        log.info("the delivery added or changed %d businesses", n_changed)

    def _add_reviews(self, incoming: DataFrame) -> None:
        existing_ids = null_safe_semi_join(
            self.reviews.read().select("review_id"), incoming.select("review_id")
        )
        deduplicated = incoming.groupBy("review_id").agg(
            F.expr("min_by(struct(business_id, text), line_id) AS line")
        )
        new_reviews = deduplicated.join(existing_ids, "review_id", "left_anti").select(
            "review_id", "line.*"
        )
        scored = materialize(self._scored(new_reviews, is_new=True))
        if n_added := scored.count():
            self.reviews.append(self.reviews.next_number, scored)
        log.info("the delivery added %d reviews", n_added)
