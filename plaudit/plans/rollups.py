"""Queries that aggregate sentiment by business, state, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.models.frozen import FrozenModel
from plaudit.operators import rollups
from plaudit.operators.cleaning import drop_incomplete
from plaudit.plans.inputs import load_scored_reviews
from plaudit.plans.shared_sql import (
    ANNOTATED_CTE,
    IS_VALID_RATING,
    POSTED_DAY,
    SCORED_CTE,
    SCORED_TOP_TEN_CTE,
    SENTIMENT_COUNTS,
    TOP_TEN_CTE,
)
from plaudit.sources.tables import read_table


def _load_counts_and_businesses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return rollups.count_sentiments_by_business(
        load_scored_reviews(spark, data_dir)
    ), read_table(spark, data_dir, "businesses")


def top_positive_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by count of reviews the frozen model classifies as positive, in rank order."""
    return rollups.top_businesses_for_polarity(
        *_load_counts_and_businesses(spark, data_dir), "positive"
    )


TOP_POSITIVE_BUSINESSES_SQL = f"""
WITH {SCORED_TOP_TEN_CTE} SELECT * EXCLUDE (polarity) FROM top_ten WHERE polarity = 'positive'
"""


def top_negative_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by count of reviews the frozen model classifies as negative, in rank order."""
    return rollups.top_businesses_for_polarity(
        *_load_counts_and_businesses(spark, data_dir), "negative"
    )


TOP_NEGATIVE_BUSINESSES_SQL = f"""
WITH {SCORED_TOP_TEN_CTE} SELECT * EXCLUDE (polarity) FROM top_ten WHERE polarity = 'negative'
"""


def annotated_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses for each polarity, using the external annotator's stored output."""
    sentiment_counts = rollups.count_sentiments_by_business(
        read_table(spark, data_dir, "review_annotations")
    )
    return rollups.top_businesses(
        sentiment_counts, read_table(spark, data_dir, "businesses")
    )


ANNOTATED_TOP_BUSINESSES_SQL = f"""
WITH {ANNOTATED_CTE}, votes AS (SELECT unnest(list_distinct(results)) AS polarity, business_id FROM annotated), {TOP_TEN_CTE}
SELECT * FROM top_ten
"""


def top_businesses_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by review count for each state and polarity."""
    return rollups.top_businesses_per_state(
        *_load_counts_and_businesses(spark, data_dir)
    )


TOP_BUSINESSES_PER_STATE_SQL = f"""
WITH {SCORED_CTE}
SELECT state, sentiment AS polarity,
       CAST(row_number() OVER (PARTITION BY state, sentiment ORDER BY count(*) DESC, business_id) AS INTEGER)
           AS rank_no,
       business_id, name AS business_name, count(*) AS n_reviews
FROM scored JOIN businesses USING (business_id) WHERE sentiment != 'neutral'
GROUP BY state, sentiment, business_id, name QUALIFY rank_no <= 10
"""


def business_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nonzero positive and negative review counts per business ID, including IDs not in ``businesses``."""
    return rollups.polarity_counts(
        rollups.count_sentiments_by_business(load_scored_reviews(spark, data_dir))
    )


BUSINESS_SENTIMENT_COUNTS_SQL = f"""
WITH {SCORED_CTE}
SELECT business_id, sentiment AS polarity, count(*) AS n_reviews FROM scored WHERE sentiment != 'neutral' GROUP BY ALL
"""


def business_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each business's predicted sentiment, listed star rating and mean review rating."""
    return rollups.business_summary(
        load_scored_reviews(spark, data_dir), read_table(spark, data_dir, "businesses")
    )


BUSINESS_SENTIMENT_SUMMARY_SQL = f"""
WITH {SCORED_CTE}
SELECT business_id, business_name, listed_stars, {SENTIMENT_COUNTS},
       (positive - negative) / nullif(count(sentiment), 0) AS net_sentiment,
       avg(stars) FILTER {IS_VALID_RATING} AS mean_stars
FROM (SELECT business_id, name AS business_name, stars AS listed_stars FROM businesses)
LEFT JOIN scored USING (business_id) GROUP BY business_id, business_name, listed_stars
"""


def state_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by state and sentiment, omitting combinations with no reviews."""
    return rollups.state_sentiment_counts(*_load_counts_and_businesses(spark, data_dir))


STATE_SENTIMENT_COUNTS_SQL = f"""
WITH {SCORED_CTE}
SELECT state, sentiment, count(*) AS n_reviews FROM scored JOIN businesses USING (business_id) GROUP BY ALL
"""


def state_sentiment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by state, pivoted to one column per sentiment."""
    return rollups.state_sentiment_pivot(*_load_counts_and_businesses(spark, data_dir))


STATE_SENTIMENT_PIVOT_SQL = f"""
WITH {SCORED_CTE} SELECT state, {SENTIMENT_COUNTS} FROM scored JOIN businesses USING (business_id) GROUP BY state
"""


def sampled_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment shares by scoring a sample of about 1,000 reviews per state."""
    reviews = read_table(spark, data_dir, "reviews")
    businesses = read_table(spark, data_dir, "businesses")
    return rollups.estimate_state_shares(
        reviews, businesses, FrozenModel.load(spark, data_dir).score
    )


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment by business category."""
    return rollups.category_sentiment(*_load_counts_and_businesses(spark, data_dir))


CATEGORY_SENTIMENT_SQL = f"""
WITH {SCORED_CTE}
SELECT category, count(DISTINCT business_id) AS n_businesses, {SENTIMENT_COUNTS}, positive / count(*) AS positive_share
FROM scored JOIN (
    SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category FROM businesses
) USING (business_id)
GROUP BY category
"""


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's share of positive reviews per month and over a trailing three-month window."""
    dated_reviews = drop_incomplete(
        read_table(spark, data_dir, "reviews"), ["text", "business_id", "posted_at"]
    )
    return rollups.monthly_trend(FrozenModel.load(spark, data_dir).score(dated_reviews))


MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {SCORED_CTE}
SELECT business_id, month_start, n_reviews, positive / n_reviews AS positive_share,
       sum(positive) OVER three_months / sum(n_reviews) OVER three_months AS trailing_share
FROM (
    SELECT business_id, CAST(date_trunc('month', {POSTED_DAY}) AS DATE) AS month_start,
           count(*) AS n_reviews, {SENTIMENT_COUNTS}
    FROM scored WHERE business_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
)
WINDOW three_months AS (PARTITION BY business_id ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING)
"""
