"""Queries that profile the review and business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators import profiling
from plaudit.operators.cleaning import drop_incomplete
from plaudit.plans.shared_sql import COMPLETE_CTE
from plaudit.sources.tables import read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct business IDs in the business table and in the complete reviews."""
    businesses = profiling.profile(read_table(spark, data_dir, "businesses"))
    reviews = profiling.profile(drop_incomplete(read_table(spark, data_dir, "reviews")))
    return businesses.selectExpr("'businesses' AS source", "*").union(
        reviews.selectExpr("'reviews'", "*")
    )


TABLE_PROFILE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT 'businesses' AS source, count(*) AS n_rows, count(DISTINCT business_id) AS n_keys FROM businesses
UNION ALL SELECT 'reviews', count(*), count(DISTINCT business_id) FROM complete
"""


def drop_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with a missing value in any column, including columns that are not returned."""
    return drop_incomplete(read_table(spark, data_dir, "reviews")).select(
        "review_id", "business_id", "stars", "text"
    )


DROP_INCOMPLETE_REVIEWS_SQL = (
    f"WITH {COMPLETE_CTE} SELECT review_id, business_id, stars, text FROM complete"
)


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 reviews by ID, with text truncated to 50 characters."""
    reviews = read_table(spark, data_dir, "reviews").selectExpr(
        "review_id", "business_id", "stars", "text AS review"
    )
    return profiling.preview(reviews, "review_id", cut=["review"], n=20, width=50)


REVIEW_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS row_no, review_id, business_id, stars,
       if(length(text) > 50, left(text, 47) || '...', text) AS review
FROM reviews QUALIFY row_no <= 20
"""


def business_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 businesses by ID, with name, city, state and categories truncated to 50 characters."""
    businesses = read_table(spark, data_dir, "businesses").withColumnRenamed(
        "name", "business_name"
    )
    truncate_cols = ["business_name", "city", "state", "categories"]
    return profiling.preview(businesses, "business_id", truncate_cols, n=20, width=50)


BUSINESS_PREVIEW_SQL = """
WITH shortened AS (
    SELECT *, [if(length(s) > 50, left(s, 47) || '...', s) FOR s IN [name, city, state, categories]] AS cut
    FROM businesses
)
SELECT CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS row_no, business_id, cut[1] AS business_name,
       cut[2] AS city, cut[3] AS state, stars, is_open, attributes, cut[4] AS categories, hours
FROM shortened QUALIFY row_no <= 20
"""


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's category string into one row per category, without normalizing the values."""
    return profiling.explode_categories(read_table(spark, data_dir, "businesses"))


EXPLODE_CATEGORIES_SQL = """
SELECT business_id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS piece_no, unnest(pieces) AS category
FROM (SELECT business_id, string_split(categories, ', ') AS pieces FROM businesses)
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category, most frequent first."""
    return profiling.category_counts(read_table(spark, data_dir, "businesses")).orderBy(
        F.desc("count"), "category"
    )


CATEGORY_COUNTS_SQL = (
    f"SELECT category, count(*) AS count FROM ({EXPLODE_CATEGORIES_SQL}) GROUP BY ALL"
)


def businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per state, highest count first."""
    return profiling.businesses_by_state(
        read_table(spark, data_dir, "businesses")
    ).orderBy(F.desc("count"), "state")


BUSINESSES_BY_STATE_SQL = "SELECT state, count(*) AS count FROM businesses GROUP BY ALL"


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star rating distributions of businesses and reviews."""
    return profiling.star_distribution(
        {name: read_table(spark, data_dir, name) for name in ("businesses", "reviews")}
    )


STAR_DISTRIBUTION_SQL = """
SELECT source, stars, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (
    SELECT source, if(isnan(stars), NULL, stars) AS stars
    FROM (SELECT 'businesses' AS source, stars FROM businesses UNION ALL SELECT 'reviews', stars FROM reviews)
)
GROUP BY source, stars
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review, user and business counts over the complete reviews, per year and overall."""
    return profiling.approx_distinct_by_year(
        drop_incomplete(read_table(spark, data_dir, "reviews"))
    )


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each data quality issue that causes jobs to drop, mislabel or duplicate them."""
    return profiling.quality_audit(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )


INPUT_QUALITY_AUDIT_SQL = r"""
UNPIVOT (
    SELECT count(*) AS all_rows,
           count(*) - count(COLUMNS(* EXCLUDE (review_id))) AS "null_\0",
           count(*) - count(DISTINCT review_id) AS repeated_rows,
           count(*) FILTER (isnan(stars) OR stars < 1 OR stars > 5) AS stars_out_of_range,
           count(*) FILTER (stars BETWEEN 1 AND 5 AND stars % 0.5 != 0) AS stars_off_grid,
           count(*) FILTER (NOT regexp_matches(text, '[A-Za-z]')) AS text_without_letters,
           count(business_id) FILTER (business_id NOT IN (SELECT business_id FROM businesses)) AS unlisted_business,
           (SELECT count(*) FROM businesses ANTI JOIN reviews USING (business_id)) AS unreviewed_businesses
    FROM reviews
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""
