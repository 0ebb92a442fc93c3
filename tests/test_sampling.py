from collections import Counter

import pytest

from plaudit.functions.draws import ticket
from plaudit.operators import sampling
from plaudit.plans import preparation
from tests.brute_force import is_within_binomial_tolerance
from tests.comparison import to_sorted_tuples


def keys(spark, n_negative, n_positive):
    df = spark.range(n_negative + n_positive)
    return df.selectExpr(
        "'r' || id AS review_id", f"CAST(id >= {n_negative} AS int) AS label"
    )


def collect_distinct_outcomes(result_df):
    """Collect the distinct rows, asserting that duplicates of a review have the same outcome."""
    rows = set(result_df.collect())
    assert len(rows) == len({row.review_id for row in rows})
    return rows


def test_bernoulli_sample_keeps_ten_percent(spark, medium_dir):
    rows = collect_distinct_outcomes(preparation.bernoulli_sample(spark, medium_dir))
    assert is_within_binomial_tolerance(sum(row.kept for row in rows), len(rows), 0.1)


def test_samples_are_nested_and_depend_on_seed(spark):
    def collect_sample(fraction, seed):
        return set(
            sampling.sample_rows(
                keys(spark, 0, 2000), "review_id", fraction, seed
            ).collect()
        )

    assert (
        collect_sample(0.0, 1)
        < collect_sample(0.1, 1)
        < collect_sample(0.5, 1)
        != collect_sample(0.5, 2)
    )
    assert len(collect_sample(1.0, 1)) == 2000


def test_splits_and_folds_have_expected_proportions(spark, medium_dir):
    rows = collect_distinct_outcomes(preparation.assign_split(spark, medium_dir))
    counts = Counter((row.split, row.fold) for row in rows)
    fractions = {
        ("validation", None): 0.16,
        ("test", None): 0.2,
        **{("train", fold): 0.64 / 3 for fold in range(3)},
    }
    assert counts.keys() == fractions.keys()
    assert all(
        is_within_binomial_tolerance(counts[key], len(rows), fraction)
        for key, fraction in fractions.items()
    )


def test_splits_are_independent_of_partitioning_and_other_rows(spark):
    baseline = set(sampling.assign_split(keys(spark, 0, 1000)).collect())
    assert baseline < set(
        sampling.assign_split(keys(spark, 0, 3000).repartition(7)).collect()
    )


def test_split_sample_balance_and_fold_assignments_are_independent(spark):
    test_df = sampling.assign_split(keys(spark, 0, 40_000)).filter("split = 'test'")
    sampled_df = test_df.filter(
        sampling.in_sample(0.5)
        & sampling.in_balanced_sample([1, 2])
        & (sampling.fold_number() == 0)
    )
    assert is_within_binomial_tolerance(sampled_df.count(), 40_000, 0.2 * 0.5 * 0.5 / 3)


def test_undersampling_keeps_minority_class_and_logs_class_counts(
    spark, medium_dir, caplog
):
    with caplog.at_level("INFO", "plaudit"):
        result_df = preparation.undersample_majority(spark, medium_dir)
    collect_distinct_outcomes(result_df)
    counts = Counter((row.label, row.kept) for row in result_df.collect())
    n_majority = counts[1, True] + counts[1, False]

    assert counts[0, False] == 0
    assert is_within_binomial_tolerance(
        counts[1, True], n_majority, counts[0, True] / n_majority
    )
    assert (
        f"kept {counts[0, True]} negative and {counts[1, True]} positive" in caplog.text
    )


def test_balanced_classes_are_not_undersampled(spark):
    assert sampling.undersample(keys(spark, 50, 50)).count() == 100
    assert to_sorted_tuples(sampling.class_balance(keys(spark, 50, 50))) == [
        (0, 50, True, 1.0),
        (1, 50, False, 1.0),
    ]


@pytest.mark.parametrize("balance", [sampling.undersample, sampling.mark_exact_balance])
@pytest.mark.parametrize("sizes", [(0, 0), (5, 0)])
def test_balancing_raises_on_empty_class(spark, balance, sizes):
    with pytest.raises(sampling.EmptyClassError, match="has no rows"):
        balance(keys(spark, *sizes))


@pytest.mark.parametrize("sizes", [(1, 9), (40, 40), (30_000, 9_000)])
def test_exact_balance_keeps_rows_with_lowest_hashes(spark, sizes):
    df = keys(spark, *sizes)
    flagged_df = sampling.mark_exact_balance(df.union(df.limit(5)).repartition(5))
    sorted_rows = flagged_df.orderBy(ticket("review_id", "balance")).collect()
    for label, size in enumerate(sizes):
        kept_flags = [row.kept for row in sorted_rows if row.label == label]
        assert kept_flags == [True] * min(sizes) + [False] * (size - min(sizes))


def test_exact_balance_deduplicates_reviews(spark, awkward_dir):
    result_df = preparation.undersample_exact(spark, awkward_dir)
    counts = Counter(
        (row.label, row.kept) for row in collect_distinct_outcomes(result_df)
    )
    assert counts.total() == result_df.count()
    assert counts[0, True] == counts[1, True] and 0 in (
        counts[0, False],
        counts[1, False],
    )
