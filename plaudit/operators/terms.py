"""Term statistics for tokenized reviews.

Exploded tokens are always pre-aggregated map-side, so a very common term is shuffled once per task
rather than once per occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plaudit.functions.dates import utc_date
from plaudit.functions.sketches import merge_group
from plaudit.functions.text import extract_raw_words
from plaudit.operators.cleaning import drop_null_text
from plaudit.operators.joins import lookup_join
from plaudit.operators.ranking import running_totals, top_per_group
from plaudit.session import store


def explode_terms(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``tokens`` into one ``term`` row per element, keeping the given columns."""
    # For a plain explode Spark adds a filter on the array's size, which would tokenize the text again.
    return df.select(*columns, F.explode_outer("tokens").alias("term")).filter(
        "term IS NOT NULL"
    )


def _explode_terms_with_first_flag(df: DataFrame, *columns: str) -> DataFrame:
    """Like ``explode_terms``, but add ``is_first`` to flag one occurrence of each term per input row."""
    sorted_tokens = df.select(*columns, F.sort_array("tokens").alias("tokens"))
    exploded = sorted_tokens.select(
        "*", F.posexplode_outer("tokens").alias("place", "term")
    ).filter("term IS NOT NULL")
    return exploded.select(
        *columns, "term", F.expr("NOT term <=> get(tokens, place - 1) AS is_first")
    )


def term_occurrences(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count term occurrences per group, returning ``(*group_cols, term, occurrences)``."""
    return (
        explode_terms(df, *group_cols)
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("occurrences"))
    )


def top_terms(df: DataFrame, size: int) -> list[str]:
    """Return the top ``size`` terms by descending frequency, breaking ties alphabetically."""
    return [
        row.term
        for row in term_occurrences(df)
        .orderBy(F.desc("occurrences"), "term")
        .take(size)
    ]


def ranked_vocabulary(df: DataFrame) -> DataFrame:
    """Return ``(term, term_index, occurrences, doc_freq, coverage)`` for every term, ranked as in ``top_terms``.

    ``coverage`` is the cumulative share of all occurrences, up to and including this term.
    """
    counts = (
        _explode_terms_with_first_flag(df)
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"), F.count_if("is_first").alias("doc_freq")
        )
    )
    ranked, totals = running_totals(
        counts,
        [F.desc("occurrences"), "term"],
        {"term_no": F.lit(1), "covered": F.col("occurrences")},
    )
    coverage = F.try_divide("covered", F.lit(totals["covered"]))
    return ranked.select(
        "term",
        F.expr("term_no - 1 AS term_index"),
        "occurrences",
        "doc_freq",
        coverage.alias("coverage"),
    )


def approx_frequent_terms(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate ``(term, occurrences, total_tokens)`` for terms with at least ``min_share`` of all occurrences.

    Each task builds one frequent-items sketch, so rare terms are never shuffled. A sketch that tracks
    ``n`` terms has an error of at most ``3.5 / n`` of the total. It is sized for an error of
    ``min_share / 4``, so no frequent term is missed and none below ``min_share / 2`` is reported.
    """
    max_error = min_share / 4
    max_tracked = math.ceil(3.5 / max_error)
    max_reported = math.ceil(2 / min_share)
    sketches = (
        explode_terms(df)
        .groupBy(merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
            F.count("*").alias("n_tokens"),
        )
    )
    # Group by a constant so that empty input returns no rows instead of raising an error.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n_tokens").alias("total_tokens"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (term, occurrences)",
        "total_tokens",
    )
    return estimates.filter(
        F.col("occurrences") >= F.col("total_tokens") * (min_share - max_error)
    )


def _count_doc_frequencies(df: DataFrame, *count_exprs: str) -> tuple[DataFrame, Row]:
    """Compute per-term document frequencies and corpus totals in one pass, using the SQL ``count_exprs``."""
    terms = F.explode(
        F.array_append(F.array_distinct("tokens"), F.lit(None).cast("string"))
    )
    doc_freqs = store(
        df.withColumn("term", terms).groupBy("term").agg(*map(F.expr, count_exprs)),
        "term-holders",
    )
    totals = doc_freqs.filter("term IS NULL").agg(
        *(F.zeroifnull(F.sum(name)) for name in doc_freqs.columns[1:])
    )
    return doc_freqs.filter("term IS NOT NULL"), totals.first()


def polar_terms(examples: DataFrame) -> DataFrame:
    """Compute ``(term, n_positive, n_negative, odds_ratio)`` from rows with ``label`` and ``tokens``.

    The ratio compares the odds of the term appearing in a positive versus a negative review, with add-one smoothing.
    """
    count_exprs = (
        "count_if(label = 1) AS n_positive",
        "count_if(label = 0) AS n_negative",
    )
    doc_freqs, (total_positive, total_negative) = _count_doc_frequencies(
        examples, *count_exprs
    )
    positive_odds = (F.col("n_positive") + 1) / (
        total_positive + 1 - F.col("n_positive")
    )
    negative_odds = (F.col("n_negative") + 1) / (
        total_negative + 1 - F.col("n_negative")
    )
    return doc_freqs.withColumn("odds_ratio", positive_odds / negative_odds)


def complaint_terms(examples: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` terms by TF-IDF ``score`` in each business's negative reviews.

    IDF is computed over reviews of both labels to down-weight terms that are common across the corpus.
    """
    examples = store(examples.select("business_id", "label", "tokens"), "tokens")
    doc_freqs, (n_docs,) = _count_doc_frequencies(examples, "count(*) AS n_holders")
    idf_weights = doc_freqs.select(
        "term", F.log((n_docs + 1) / (F.col("n_holders") + 1)).alias("idf")
    )
    negative_counts = term_occurrences(examples.filter("label = 0"), "business_id")
    scored = lookup_join(negative_counts, idf_weights, "term").withColumn(
        "score", F.expr("occurrences * idf")
    )
    return top_per_group(scored, ["business_id"], [F.desc("score"), "term"], k).select(
        "business_id", "rank_no", "term", "occurrences", "score"
    )


def out_of_vocabulary_words(reviews: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return ``(word, occurrences, n_reviews, first_day, last_day)`` for words missing from ``word_vectors``."""
    words = drop_null_text(reviews).select(
        utc_date("posted_at").alias("day"), extract_raw_words("text").alias("tokens")
    )
    term_stats = (
        _explode_terms_with_first_flag(words, "day")
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("is_first").alias("n_reviews"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return term_stats.join(
        word_vectors.select("term"), "term", "left_anti"
    ).withColumnRenamed("term", "word")
