from __future__ import annotations

import zlib
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plaudit.llm import queries
from plaudit.llm.kernels.isotonic import Calibration
from plaudit.llm.kernels.text_statistics import text_statistics
from plaudit.llm.quality import FourierFeatures, fit_quality_model
from plaudit.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    create_partitioned_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(12).standard_normal((10, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.02
    )


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(
        np.arange(4.0), np.array([0, 3, 1, 4]), np.array([2, 4, 4, 4])
    )
    assert calibration(np.array([-5, 0.5, 1, 2, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1]


def test_distributed_fit_matches_ridge_solution_and_scores_edge_case_texts(spark):
    rng = Random(13)
    # Documents with even IDs contain deliberately corrupted synthetic text.
    texts = [
        ("!! ", " ")[doc_id % 2].join(generate_random_words(rng, rng.randint(20, 200)))
        for doc_id in range(80)
    ]
    docs_df = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, " ".join(generate_random_words(rng, 200_000))]
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    model = fit_quality_model(
        docs_df,
        create_partitioned_df(
            spark,
            [*labels, (1, 1), (81, None), (82, 7), (None, 1), (999, 0)],
            LABELS_SCHEMA,
        ),
    )

    features = model.features(text_statistics(pa.array(texts).cast(pa.binary())))
    residuals = np.arange(80) % 2 - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)
    assert all(0 <= score <= 1 for (score,) in docs_df.select(model.score()).collect())
    filtered_df = model.keep_good(docs_df.union(docs_df).filter("doc_id < 80"))
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(1, 80, 2)] * 2
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, ["some words", None, "more"])
    model = fit_quality_model(
        docs_df, create_partitioned_df(spark, labels, LABELS_SCHEMA)
    )
    assert [actual for (actual,) in docs_df.select(model.score()).collect()] == [
        score
    ] * 3
    assert model.keep_good(documents(spark, [])).collect() == []


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out = [label for label in labels_df.collect() if scores[label.doc_id].held_out]
    for quality in (0, 1):
        assert (
            fmean(
                scores[label.doc_id].predicted == quality
                for label in held_out
                if label.quality == quality
            )
            >= 0.9
        )

    is_held_out = F.col("doc_id").isin([label.doc_id for label in held_out])
    flipped_labels_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    queries.read_table(spark, medium_dir, "documents").write.parquet(
        table_path(str(tmp_path), "documents")
    )
    retrained_scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    }
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}
    )
