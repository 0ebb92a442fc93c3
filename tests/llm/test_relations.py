from __future__ import annotations

import pytest

from plaudit.llm import relations
from plaudit.session import store
from tests.llm.corpora import get_executed_plan


def keys(spark, key_expr, step=1):
    return spark.range(0, 10_000, step).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize(
    "n_words, most_passing", [(1, 10_000), (256, 2_000), (1 << 20, 1_005)]
)
def test_prefilter_has_no_false_negatives_at_any_bitmap_saturation(
    spark, monkeypatch, n_words, most_passing
):
    monkeypatch.setattr(relations, "_BITMAP_WORDS", n_words)
    df = keys(spark, "struct(id, cast(NULL AS string))")
    filtered_df = relations.prefilter(df, df.filter("id % 10 = 0"), "key")
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns
    assert set(range(0, 10_000, 10)) <= set(ids)
    assert len(set(ids)) == len(ids) <= most_passing


@pytest.mark.parametrize("wanted_type", ["int", "double"])
def test_prefilter_coerces_key_types_like_a_join(spark, wanted_type):
    lookup_df = keys(spark, f"cast(id AS {wanted_type})", step=100)
    filtered_df = relations.prefilter(keys(spark, "id"), lookup_df, "key")
    assert sorted(row.id for row in filtered_df.collect()) == list(
        range(0, 10_000, 100)
    )


def test_prefilter_returns_no_rows_for_empty_key_set(spark):
    df = keys(spark, "nullif(id, 0)")
    assert relations.prefilter(df, df.limit(0), "key").isEmpty()


def test_join_on_struct_key_shuffles_each_side_once(spark):
    df = keys(spark, "struct(id, xxhash64(id) AS hash)")
    joined_df = relations.join_one_per_key(df, store(df.select("key"), "keys"), "key")
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 2
