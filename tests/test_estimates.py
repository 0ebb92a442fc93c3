"""Tests that approximate queries match the exact results within their documented error bounds."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from plaudit.operators import profiling, rollups
from plaudit.operators import terms as term_operators
from plaudit.plans import evaluation, profiles, terms
from plaudit.plans import rollups as rollup_queries
from plaudit.plans.inputs import load_scored_reviews_with_labels
from plaudit.plans.shared_sql import COMPLETE_CTE, POSTED_DAY, RATED_CTE
from tests import brute_force
from tests.comparison import run_sql
from tests.made_up import BAD, GOOD, PLAIN, to_dataframe, business, review


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_distinct_counts_per_year(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        WITH {COMPLETE_CTE}
        SELECT posted_year, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews,
               count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses
        FROM (SELECT *, year({POSTED_DAY}) AS posted_year FROM complete) GROUP BY ROLLUP (posted_year)
    """
    exact_counts = {
        row["posted_year"]: row for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = {
        row.posted_year: row
        for row in profiles.approx_distinct_profile(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for year, row in estimates.items():
        assert row.n_rows == exact_counts[year]["n_rows"]
        assert row[2:] == pytest.approx([*exact_counts[year].values()][2:], rel=0.03)


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    reviews_df = spark.range(600_000).selectExpr(
        "'r' || id AS review_id",
        "'u' || id % 100000 AS user_id",
        "'' AS business_id",
        "now() AS posted_at",
    )
    total = (
        profiling.approx_distinct_by_year(reviews_df)
        .filter("posted_year IS NULL")
        .first()
    )
    assert total[1:] == pytest.approx((600_000, 600_000, 100_000, 1), rel=0.03)


def assert_frequent_terms(rows, exact_counts):
    total_tokens = sum(exact_counts.values())
    estimates = {row.term: row.occurrences for row in rows}
    assert {row.total_tokens for row in rows} == {total_tokens}
    assert {
        term for term, n in exact_counts.items() if n >= total_tokens / 1000
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert (
            exact_counts[term] >= total_tokens / 2000
            and abs(estimate - exact_counts[term]) <= total_tokens / 4000
        )


def test_frequent_terms(spark, medium_dir):
    exact_counts = {
        row.term: row.occurrences
        for row in terms.fit_vocabulary(spark, medium_dir).collect()
    }
    assert_frequent_terms(
        terms.approx_frequent_terms(spark, medium_dir).collect(), exact_counts
    )


def test_frequent_terms_when_rare_terms_exceed_sketch_capacity(spark):
    tokens_df = spark.range(150_000, numPartitions=3).selectExpr(
        "array('rare' || id, 'w' || floor(sqrt(id))) AS tokens"
    )
    exact_counts = Counter(f"w{math.isqrt(i)}" for i in range(150_000))
    exact_counts.update(f"rare{i}" for i in range(150_000))
    assert_frequent_terms(
        term_operators.approx_frequent_terms(tokens_df).collect(), exact_counts
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_score_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"WITH {RATED_CTE} SELECT true_class, list(probability ORDER BY probability) AS ascending FROM rated GROUP BY 1"
    sorted_scores_by_class = {
        row["true_class"]: row["ascending"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    rows = evaluation.approx_score_quantiles(spark, data_dir).collect()
    assert len(rows) == 15
    for true_class, pct, n, probability in rows:
        scores = sorted_scores_by_class[true_class]
        min_rank = max((pct - 1) * n // 100, 1)
        max_rank = math.ceil((pct + 1) * n / 100)
        assert (
            n == len(scores)
            and scores[min_rank - 1] - 1e-9
            <= probability
            <= scores[max_rank - 1] + 1e-9
        )


def test_bootstrap_interval_matches_row_level_resampling(spark, small_dir):
    pairs = [
        tuple(row)
        for row in load_scored_reviews_with_labels(spark, small_dir)
        .select("label", "prediction")
        .collect()
    ]
    rng = random.Random(1)
    bootstrap_scores = [
        brute_force.weighted_f1(rng.choices(pairs, k=len(pairs))) for _ in range(3000)
    ]
    low, high = np.quantile(bootstrap_scores, [0.025, 0.975])

    row = evaluation.f1_bootstrap_interval(spark, small_dir).first()
    assert row[:2] == pytest.approx((len(pairs), brute_force.weighted_f1(pairs)))
    assert row[2:] == pytest.approx((low, high), abs=(high - low) / 20)
    assert row == evaluation.f1_bootstrap_interval(spark, small_dir).first()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_sampled_state_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = {
        state: counts
        for state, *counts in rollup_queries.state_sentiment_pivot(
            spark, data_dir
        ).collect()
    }
    rows = rollup_queries.sampled_state_sentiment(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for state, n_reviews, n_sampled, *shares in rows:
        is_exact = n_reviews <= 1000
        assert n_reviews == sum(exact_counts[state])
        assert n_sampled == n_reviews if is_exact else 880 <= n_sampled <= 1120
        assert shares == pytest.approx(
            [n / n_reviews for n in exact_counts[state]],
            abs=1e-12 if is_exact else 0.06,
        )


def test_sampling_scores_only_sampled_rows_and_is_not_biased_by_duplicates(
    spark, toy_model
):
    rows = [review("copied", BAD)] * 3000 + [
        review(f"r{i}", GOOD if i % 2 else PLAIN) for i in range(6000)
    ]
    scored_row_counts = []

    def score(sample_df):
        scored_row_counts.append(sample_df.count())
        return toy_model.score(sample_df)

    businesses_df = to_dataframe(spark, "businesses", [business("b1", state=None)])
    row = rollups.estimate_state_shares(
        to_dataframe(spark, "reviews", rows), businesses_df, score, per_state=900
    ).first()
    assert (row.state, row.n_reviews) == (None, 9000)
    assert row.n_sampled == pytest.approx(900, abs=90) and scored_row_counts == [
        row.n_sampled - 299
    ]
    assert row[3:] == pytest.approx([1 / 3] * 3, abs=0.05)
