"""Aggregate review sentiment by business, state, category and month.

Reviews are pre-aggregated per business before being joined to the business table. The join then has one row
per key on each side, regardless of how many reviews the most popular business has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from plaudit.functions.dates import utc_month
from plaudit.functions.draws import uniform
from plaudit.functions.labels import (
    POLARITIES,
    SENTIMENTS,
    annotation_labels,
    has_result,
    is_valid_rating,
)
from plaudit.functions.metrics import sentiment_count_columns
from plaudit.operators.cleaning import drop_null_text
from plaudit.operators.joins import lookup_join
from plaudit.operators.profiling import split_categories
from plaudit.operators.ranking import top_per_group
from plaudit.session import materialize

N_SCORED = " + ".join(SENTIMENTS)


def _has_sentiment(scored: DataFrame, sentiment: str) -> Column:
    if isinstance(scored.schema["sentiment"].dataType, ArrayType):
        return has_result(annotation_labels(F.col("sentiment")), sentiment)
    return F.col("sentiment") == sentiment


def _sum_sentiment_counts() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in SENTIMENTS]


def _unpivot_counts(
    counts: DataFrame, keys: Sequence[str], classes: Sequence[str], class_col: str
) -> DataFrame:
    # Without the aliases, a plan that uses the cached result twice hits the cache only once and recomputes it.
    aliased_keys = [F.col(name).alias(name) for name in keys]
    return counts.unpivot(aliased_keys, list(classes), class_col, "n_reviews").filter(
        "n_reviews > 0"
    )


def filter_sentiment(scored: DataFrame, sentiment: str) -> DataFrame:
    """Keep reviews of one class. The ``sentiment`` column may hold a class name or an array of annotation structs."""
    return scored.filter(_has_sentiment(scored, sentiment))


def count_sentiments_by_business(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(business_id, negative, neutral, positive)`` and any extra aggregates, as input for the rollups.

    A review with multiple annotations is counted once per distinct class.
    """
    count_aggs = (
        F.count_if(_has_sentiment(scored, name)).alias(name) for name in SENTIMENTS
    )
    return scored.groupBy("business_id").agg(*count_aggs, *extra_aggs)


def polarity_counts(sentiment_counts: DataFrame) -> DataFrame:
    """Unpivot the positive and negative counts into ``(polarity, n_reviews)`` rows, omitting zero counts."""
    id_cols = [name for name in sentiment_counts.columns if name not in SENTIMENTS]
    return _unpivot_counts(sentiment_counts, id_cols, POLARITIES, "polarity")


def rank_top_businesses(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ``polarity_counts`` rows per polarity with ``rank_no``. Break ties by ID, nulls first."""
    return top_per_group(counts, ["polarity"], [F.desc("n_reviews"), "business_id"], k)


def top_businesses(
    sentiment_counts: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(polarity, rank_no, business_id, business_name, n_reviews)`` for the ``k`` most reviewed per polarity.

    Ranking happens before the join, so an ID missing from ``businesses`` leaves a gap in the ranks.
    """
    top_k = rank_top_businesses(polarity_counts(sentiment_counts), k)
    return businesses.join(F.broadcast(top_k), "business_id").selectExpr(
        "polarity", "rank_no", "business_id", "name AS business_name", "n_reviews"
    )


def top_businesses_for_polarity(
    sentiment_counts: DataFrame, businesses: DataFrame, polarity: str, k: int = 10
) -> DataFrame:
    """Return ``top_businesses`` for a single polarity, ordered by rank."""
    top_k = top_businesses(sentiment_counts, businesses, k).filter(
        F.col("polarity") == polarity
    )
    return top_k.drop("polarity").orderBy("rank_no").limit(k)


def top_businesses_per_state(
    sentiment_counts: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Like ``top_businesses``, but per ``state`` and ranking only IDs present in ``businesses``."""
    joined = sentiment_counts.join(
        businesses.select("business_id", "name", "state"), "business_id"
    )
    top_k = top_per_group(
        polarity_counts(joined),
        ["state", "polarity"],
        [F.desc("n_reviews"), "business_id"],
        k,
    )
    return top_k.selectExpr(
        "state",
        "polarity",
        "rank_no",
        "business_id",
        "name AS business_name",
        "n_reviews",
    )


def state_sentiment_pivot(
    sentiment_counts: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return ``(state, negative, neutral, positive)`` for known businesses. States are not normalized."""
    joined = sentiment_counts.join(
        businesses.select("business_id", "state"), "business_id"
    )
    return joined.groupBy("state").agg(*_sum_sentiment_counts())


def state_sentiment_counts(
    sentiment_counts: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return ``(state, sentiment, n_reviews)``, omitting zero counts."""
    return _unpivot_counts(
        state_sentiment_pivot(sentiment_counts, businesses),
        ["state"],
        SENTIMENTS,
        "sentiment",
    )


def category_sentiment(sentiment_counts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return sentiment counts and ``positive_share`` per category. A review counts once per business category."""
    joined = sentiment_counts.join(
        businesses.select("business_id", "categories"), "business_id"
    )
    return (
        joined.withColumn("category", F.explode(F.array_distinct(split_categories())))
        .groupBy("category")
        .agg(F.count("*").alias("n_businesses"), *_sum_sentiment_counts())
        .withColumn("positive_share", F.expr(f"positive / ({N_SCORED})"))
    )


def business_summary(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return sentiment counts, ``net_sentiment``, ``mean_stars`` and ``listed_stars`` per row of ``businesses``."""
    stars = F.col("stars")
    per_business = count_sentiments_by_business(
        scored, F.avg(F.when(is_valid_rating(stars), stars)).alias("mean_stars")
    )
    return businesses.join(per_business, "business_id", "left").selectExpr(
        "business_id",
        "name AS business_name",
        "stars AS listed_stars",
        *(f"coalesce({name}, 0) AS {name}" for name in SENTIMENTS),
        f"try_divide(positive - negative, {N_SCORED}) AS net_sentiment",
        "mean_stars",
    )


def join_business_columns(
    reviews: DataFrame, businesses: DataFrame, columns: Sequence[str] = ("state",)
) -> DataFrame:
    """Add business columns, given as SQL expressions, to each review. Unmatched reviews are dropped."""
    return lookup_join(
        reviews, businesses.selectExpr("business_id", *columns), "business_id"
    )


def monthly_trend(scored: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compute each business's ``positive_share`` per UTC month and over a trailing window of calendar months."""
    monthly_counts = scored.groupBy(
        "business_id", utc_month("posted_at").alias("month_start")
    ).agg(F.count("*").alias("n_reviews"), *sentiment_count_columns())
    month_index = F.expr("12 * year(month_start) + month(month_start)")
    trailing_window = (
        Window.partitionBy("business_id")
        .orderBy(month_index)
        .rangeBetween(1 - trailing_months, 0)
    )
    return monthly_counts.select(
        "business_id",
        "month_start",
        "n_reviews",
        F.expr("positive / n_reviews AS positive_share"),
        (
            F.sum("positive").over(trailing_window)
            / F.sum("n_reviews").over(trailing_window)
        ).alias("trailing_share"),
    )


def estimate_state_shares(
    reviews: DataFrame,
    businesses: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    per_state: int = 1000,
) -> DataFrame:
    """Estimate each state's sentiment shares from a stratified sample of about ``per_state`` of its reviews.

    Sampling uses only IDs, and only the sampled texts are passed to ``score_fn``. Sampling a review's duplicates
    all-or-nothing would let a heavily duplicated review dominate the sample or be missed entirely. Instead, each
    review is weighted by its expected sample count, with stochastic rounding.
    """
    scorable = drop_null_text(reviews)
    # Wrap the state in a struct so that null states still match as join keys.
    review_states = join_business_columns(
        scorable.select("review_id", "business_id"),
        businesses,
        ["struct(state) AS region"],
    )
    id_counts = materialize(
        review_states.groupBy("review_id", "region").agg(F.count("*").alias("copies"))
    )
    state_totals = materialize(
        id_counts.groupBy("region").agg(F.sum("copies").alias("n_reviews"))
    )

    expected_count = F.expr(f"copies * least(1, {per_state} / n_reviews)")
    sample_weight = F.least(
        "copies", F.floor(expected_count + uniform("review_id", "state sample"))
    )
    sampled_ids = (
        lookup_join(id_counts, state_totals, "region")
        .withColumn("places", sample_weight)
        .filter("places > 0")
    )
    sample = lookup_join(
        scorable.select("review_id", "text"), sampled_ids, "review_id"
    ).distinct()
    share_exprs = (
        f"sum(if(sentiment = '{name}', places, 0)) / sum(places) AS {name}_share"
        for name in SENTIMENTS
    )
    by_state = score_fn(sample).groupBy("region.state", "n_reviews")
    return by_state.agg(F.sum("places").alias("n_sampled"), *map(F.expr, share_exprs))
