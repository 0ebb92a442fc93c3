"""Test that queries match their SQL specifications and produce scalable physical plans."""

from unittest import mock

import pytest

from plaudit import operators
from plaudit.plans import (
    deliveries,
    evaluation,
    features,
    preparation,
    profiles,
    rollups,
    scoring,
    terms,
)
from tests.comparison import assert_matches_sql, physical_plan

SQL_SPEC_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (
        deliveries,
        evaluation,
        features,
        preparation,
        profiles,
        rollups,
        scoring,
        terms,
    )
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query, sql", SQL_SPEC_CASES)
def test_query_matches_sql_specification(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    result_df = query(spark, data_dir)
    plan = physical_plan(result_df)

    assert_matches_sql(result_df, sql, data_dir)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan, "no Python call per row"
    assert plan.count("ArrowEvalPython") <= 1, "a model runs once"


@pytest.mark.parametrize(
    "query",
    [preparation.normalize_text, preparation.tokenize_reviews, scoring.score_sentiment],
)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in physical_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query, module, step",
    [
        (terms.polar_terms, operators.terms, "store"),
        (features.idf_weights, operators.features, "materialize"),
    ],
)
def test_text_is_scanned_and_cleaned_once_without_python_udfs(
    spark, small_dir, query, module, step
):
    with mock.patch.object(module, step, wraps=getattr(module, step)) as spy:
        result_df = query(spark, small_dir)
    plan = "".join(
        map(
            physical_plan,
            [result_df, *(call.args[0].select("*") for call in spy.call_args_list)],
        )
    )
    assert (
        plan.count("regexp_extract_all") == plan.count("reviews.parquet") == 1
        and "Python" not in plan
    )


def test_scoring_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = physical_plan(evaluation.confusion_matrix(spark, small_dir))
    assert "ReadSchema: struct<stars:double,text:string>" in plan
    assert "GreaterThanOrEqual(stars,1.0)" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(rollups.top_positive_businesses(spark, small_dir))
    assert "row_number(), 10, Partial" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [profiles.category_counts, profiles.businesses_by_state]
)
def test_frequency_counts_are_sorted_descending(spark, small_dir, query):
    counts = [row["count"] for row in query(spark, small_dir).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (deliveries.infer_dump_schema, 0),
        (deliveries.ingest_business_dump, 0),
        (evaluation.annotation_class_report, 4),
        (evaluation.confusion_matrix, 9),
        (evaluation.f1_bootstrap_interval, 1),
        (evaluation.linear_model_auc, 1),
        (evaluation.model_agreement, 9),
        (evaluation.threshold_sweep, 9),
        (features.count_vectors, 0),
        (features.idf_weights, 10_000),
        (preparation.class_balance, 2),
        (preparation.prepare_training_table, 0),
        (profiles.approx_distinct_profile, 1),
        (profiles.input_quality_audit, 16),
        (rollups.sampled_state_sentiment, 0),
        (scoring.rescore_edits_upsert, 0),
        (scoring.resumable_scoring_backfill, 0),
        (terms.approx_frequent_terms, 0),
        (terms.fit_vocabulary, 0),
    ],
)
def test_reports_have_expected_row_count_on_empty_input(
    spark, empty_dir, query, n_rows
):
    assert len(query(spark, empty_dir).collect()) == n_rows
