from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from plaudit.operators import joins, ranking
from plaudit.sources.reports import create_small_df
from tests.comparison import to_sorted_tuples, physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical (one hot key); some keys are null or unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'k0' WHEN id % 50 != 1 THEN 'k' || (1 + id % 700) END AS key"
    return spark.range(9000, numPartitions=16).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS fact"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(600).selectExpr("'k' || id AS key", "id AS detail")


@pytest.mark.parametrize(
    "limit, strategy",
    [(joins.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (100, "SortMergeJoin")],
)
def test_lookup_join_matches_inner_join_with_and_without_broadcast(
    facts, dimension, limit, strategy
):
    joined_df = joins.lookup_join(facts, dimension, "key", max_broadcast_bytes=limit)
    assert strategy in physical_plan(joined_df)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(facts.join(dimension, "key"))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_preserves_null_and_unmatched_keys(facts, dimension, how):
    assert to_sorted_tuples(
        joins.salted_join(facts, dimension, "key", how)
    ) == to_sorted_tuples(facts.join(dimension, "key", how))


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_removes_duplicates_with_and_without_broadcast(facts, limit):
    df = facts.select("fact", "key")
    assert to_sorted_tuples(
        joins.deduplicate_by_key(df, "fact", limit)
    ) == to_sorted_tuples(df.distinct())


def test_salting_spreads_identical_hot_key_rows_across_partitions(
    facts, dimension, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = joins.salted_join(facts, dimension, "key").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = [
        row["count"]
        for row in joined_df.filter("key = 'k0'").groupBy("task").count().collect()
    ]
    assert sum(rows_per_partition) == 3000 and max(rows_per_partition) < 1500


@pytest.mark.parametrize(
    "limit, strategy",
    [(joins.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (1, "SortMergeJoin")],
)
def test_null_safe_semi_join_matches_null_keys(spark, facts, limit, strategy):
    matched_df = joins.null_safe_semi_join(
        facts, create_small_df(spark, [("k2",), ("k2",), (None,)], "key string"), limit
    )
    assert strategy in physical_plan(matched_df)
    assert to_sorted_tuples(matched_df) == to_sorted_tuples(
        facts.filter("key = 'k2' OR key IS NULL")
    )


def test_measure_bytes_returns_uncompressed_size(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array_repeat(0D, 100) AS vector", "NULL AS gap"
    )
    assert 18_000 <= joins.measure_bytes(df) <= 19_000


@pytest.mark.parametrize("n_rows", [100, joins.SKEW_SAMPLE_ROWS + 100])
def test_collect_if_small_respects_size_limit(spark, n_rows):
    assert (
        joins.collect_if_small(spark.range(n_rows), max_bytes=n_rows * 20).num_rows
        == n_rows
    )
    assert joins.collect_if_small(spark.range(n_rows), max_bytes=n_rows * 8 - 1) is None


def test_running_totals_accumulate_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 1, id % 17) AS n")
    ranked_df, totals = ranking.running_totals(
        df, [F.desc("n"), "id"], {"place": F.lit(1), "so_far": F.col("n")}
    )
    assert "SinglePartition" not in physical_plan(ranked_df)

    sorted_rows = sorted(ranked_df.collect(), key=lambda row: (-row.n, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 3001))
    assert [row.so_far for row in sorted_rows] == list(
        accumulate(row.n for row in sorted_rows)
    )
    assert totals == {"place": 3000, "so_far": sorted_rows[-1].so_far}
