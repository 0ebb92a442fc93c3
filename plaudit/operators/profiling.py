"""Profile the review and business tables: row counts, frequencies, previews and data quality checks."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.dates import utc_year
from plaudit.functions.json_values import has_non_null_field, get_string_field
from plaudit.functions.sketches import merge_group
from plaudit.functions.text import truncate_text
from plaudit.operators.cleaning import drop_incomplete
from plaudit.operators.ranking import running_totals
from plaudit.operators.validation import parse_json_lines
from plaudit.session import store
from plaudit.sources.reports import create_small_df

log = logging.getLogger(__name__)

CATEGORY_SEPARATOR = ", "

PROFILE_SCHEMA = "section string, item string, value long, rank_no long"

# 2 ** 14 registers give a standard error of 0.8%.
SKETCH_SIZE_BITS = 14

# SQL conditions that flag row-level quality issues other than missing values. NaN compares greater than 5.
REVIEW_QUALITY_CHECKS = {
    "stars_out_of_range": "stars NOT BETWEEN 1 AND 5",
    "stars_off_grid": "stars BETWEEN 1 AND 5 AND stars * 2 != rint(stars * 2)",
    "text_without_letters": "text NOT RLIKE '[A-Za-z]'",
}


def preview(
    df: DataFrame, order_by: str, cut: Sequence[str], n: int = 20, width: int = 20
) -> DataFrame:
    """Return the first ``n`` rows, numbered in ``row_no``, with the ``cut`` columns truncated to ``width``."""
    first_rows = df.orderBy(order_by).limit(n)
    # An unpartitioned window is safe here because it runs after the limit.
    numbered = first_rows.select(
        F.row_number().over(Window.orderBy(order_by)).alias("row_no"), "*"
    )
    return numbered.withColumns(
        {name: truncate_text(F.col(name), width) for name in cut}
    )


def profile(df: DataFrame, key: str = "business_id") -> DataFrame:
    """Return one row with ``n_rows`` and ``n_keys``, the exact number of distinct keys including null."""
    return _count_rows_and_keys(df.groupBy(key).count())


def _count_rows_and_keys(key_counts: DataFrame) -> DataFrame:
    return key_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_keys"),
    )


def split_categories(separator: str = CATEGORY_SEPARATOR) -> Column:
    """Split ``categories`` into an array, preserving whitespace, duplicates and empty strings."""
    return F.split("categories", re.escape(separator))


def explode_categories(
    businesses: DataFrame, separator: str = CATEGORY_SEPARATOR
) -> DataFrame:
    """Explode ``categories`` into one ``(business_id, piece_no, category)`` row per element."""
    return businesses.select(
        "business_id",
        F.posexplode(split_categories(separator)).alias("piece_no", "category"),
    )


def category_counts(businesses: DataFrame) -> DataFrame:
    """Return ``(category, count)``. Duplicate categories within a business are counted each time."""
    return explode_categories(businesses).groupBy("category").count()


def businesses_by_state(businesses: DataFrame) -> DataFrame:
    """Return ``(state, count)``. States are not normalized, and null forms its own group."""
    return businesses.groupBy("state").count()


def dataset_profile(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return table counts and frequency-ranked categories and states as ``(section, item, value, rank_no)``.

    Only complete reviews are counted.
    """
    return _profile_sections(profile(drop_incomplete(reviews)), businesses)


def raw_profile(
    review_lines: DataFrame, business_lines: DataFrame, expected_fields: Sequence[str]
) -> DataFrame:
    """Like ``dataset_profile``, but for raw lines that parse as JSON objects, regardless of field types.

    The ``unfilled`` section counts the reviews missing each of ``expected_fields``. A review is complete if it
    has every expected field that is populated in at least one review. Each line is parsed once.
    """
    record = F.col("record")

    def parse_records(lines: DataFrame) -> DataFrame:
        return parse_json_lines(
            lines.filter(F.col("raw_line").rlike(r"^\s*\{")), "record"
        ).filter(record.isNotNull())

    presence_flags = F.struct(
        *(has_non_null_field(record, name).alias(name) for name in expected_fields)
    ).alias("filled")
    presence_counts = (
        parse_records(review_lines)
        .groupBy(
            get_string_field(record, "business_id").alias("business_id"), presence_flags
        )
        .count()
    )
    presence_counts = store(presence_counts, "field-patterns")
    missing_aggs = (
        F.zeroifnull(F.sum(F.when(~F.col("filled")[name], F.col("count"))))
        for name in expected_fields
    )
    n_records, *missing_counts = presence_counts.agg(
        F.zeroifnull(F.sum("count")), *missing_aggs
    ).first()
    missing_count_rows = [
        ("unfilled", name, n, None) for name, n in zip(expected_fields, missing_counts)
    ]
    if absent_fields := [
        name for name, n in zip(expected_fields, missing_counts) if n == n_records
    ]:
        log.warning("no review fills %s", ", ".join(absent_fields))

    presence_checks = (
        F.col("filled")[name] for name in expected_fields if name not in absent_fields
    )
    complete = presence_counts.filter(reduce(and_, presence_checks, F.lit(True)))
    per_business = complete.groupBy("business_id").agg(F.sum("count").alias("count"))
    business_cols = (
        get_string_field(record, name).alias(name)
        for name in ("business_id", "state", "categories")
    )
    sections = _profile_sections(
        _count_rows_and_keys(per_business),
        store(parse_records(business_lines).select(*business_cols), "listings"),
    )
    return sections.union(
        create_small_df(
            presence_counts.sparkSession, missing_count_rows, PROFILE_SCHEMA
        )
    )


def _profile_sections(review_profile: DataFrame, businesses: DataFrame) -> DataFrame:
    def build_counts_section(
        table_profile: DataFrame, rows_item: str, keys_item: str
    ) -> DataFrame:
        counts = table_profile.toDF(rows_item, keys_item).unpivot(
            [], None, "item", "value"
        )
        return counts.selectExpr(
            "'counts' AS section", "item", "value", "CAST(NULL AS long) AS rank_no"
        )

    categories = category_counts(businesses).select(F.lit("category"), "*")
    states = businesses_by_state(businesses).select(F.lit("state"), "*")
    is_category = F.col("section") == "category"
    ranked, _ = running_totals(
        categories.union(states).toDF("section", "item", "value"),
        [F.desc("value"), "item", "section"],
        {
            "category_no": is_category.cast("int"),
            "state_no": (~is_category).cast("int"),
        },
    )
    rank = F.when(is_category, F.col("category_no")).otherwise(F.col("state_no"))
    return (
        build_counts_section(profile(businesses), "business_rows", "businesses_listed")
        .union(
            build_counts_section(review_profile, "review_rows", "businesses_reviewed")
        )
        .union(ranked.select("section", "item", "value", rank))
    )


def star_distribution(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(source, stars, n_rows, share)`` for each named table. NaN is counted as null."""
    ratings = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(source).alias("source"), F.expr("nanvl(stars, NULL) AS stars")
            )
            for source, df in tables.items()
        ),
    )
    counts = ratings.groupBy("source", "stars").agg(F.count("*").alias("n_rows"))
    source_totals = counts.groupBy("source").agg(F.sum("n_rows").alias("total"))
    return counts.join(F.broadcast(source_totals), "source").selectExpr(
        "source", "stars", "n_rows", "n_rows / total AS share"
    )


def approx_distinct_by_year(reviews: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct review, user and business counts per UTC ``posted_year``.

    Reviews with a null ``posted_at`` are excluded. The row with a null year is the grand total. It merges the
    yearly HyperLogLog sketches, so the reviews are scanned once.
    """
    id_cols = {
        "n_reviews": "review_id",
        "n_users": "user_id",
        "n_businesses": "business_id",
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(column), SKETCH_SIZE_BITS).alias(name)
        for name, column in id_cols.items()
    ]
    per_year = (
        reviews.filter("posted_at IS NOT NULL")
        .groupBy(utc_year("posted_at").alias("posted_year"), merge_group())
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn("posted_year", F.expr("explode(array(posted_year, NULL))"))
    )
    zero_count_row = reviews.sparkSession.range(1, numPartitions=1).toDF("n_rows")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
        for name in id_cols
    ]
    return (
        per_year.unionByName(zero_count_row, allowMissingColumns=True)
        .groupBy("posted_year")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def quality_audit(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``(check_name, n_rows)`` for each quality issue that makes a job drop, mislabel or double-count a row.

    Checks are pre-aggregated per business, so the join with the business table has one row per key.
    """
    row_checks = {
        "all_rows": "true",
        **{
            f"null_{name}": f"`{name}` IS NULL"
            for name in reviews.columns
            if name != "review_id"
        },
        **REVIEW_QUALITY_CHECKS,
    }
    per_business = reviews.groupBy("business_id").agg(
        *(
            F.expr(f"count_if({condition}) AS `{name}`")
            for name, condition in row_checks.items()
        )
    )
    business_keys = businesses.selectExpr("business_id", "true AS listed")
    totals = per_business.join(business_keys, "business_id", "full").selectExpr(
        *(f"coalesce(sum(`{name}`), 0) AS `{name}`" for name in row_checks),
        "coalesce(sum(if(listed IS NULL, all_rows - null_business_id, 0)), 0) AS unlisted_business",
        "count_if(all_rows IS NULL) AS unreviewed_businesses",
    )
    duplicate_check = profile(reviews, "review_id").selectExpr(
        "'repeated_rows'", "n_rows - n_keys"
    )
    return totals.unpivot([], None, "check_name", "n_rows").union(duplicate_check)
