"""Queries that take ``(spark, data_dir)`` and run each operator on that directory with its production settings.

Results contain digests and counts instead of the operators' texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    personal_examples,
    quality,
    repeated_text,
    similar_vectors,
    token_store,
    url_filter,
)
from plaudit.session import scratch_path
from plaudit.sources.tables import table_path

TOKENIZER_FILENAME = "word_bpe_49k.json"

URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its connected component and whether it is kept."""
    return similar_vectors.link_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with source weights cycling through 5, 2, 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster (weighted Jaccard >= 0.8 on five-word shingles) and whether it is kept."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's token offset, count and checksum."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"))


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read it back as ``(doc_id, start, n_tokens, ids_crc32)``.

    ``output_dir`` defaults to a path in the shared scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or scratch_path(spark, "tokens")
    token_store.write_tokens(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME),
    )
    tokenized_docs = token_store.read_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining text."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_text.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strict PII matches, plus all spans including model detections."""

    def format_spans(spans_col: str) -> Column:
        items = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    def count_strict_spans(kind: str) -> Column:
        return _array_size(
            F.filter("strict_spans", lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    detector = personal_data.fit_detector(
        personal_examples.generate_synthetic_examples(spark)
    )
    return detector.find(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("strict_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.KEEP_THRESHOLD).cast("int")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the third held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest match in ``URL_RULES`` and its filter decision, taking its aliases into account."""
    return url_filter.filter_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched license statements, the licenses they name and the most restrictive category."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
