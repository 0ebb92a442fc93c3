"""Conversion between classifier heads and tables, and training of new linear heads."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.models.batches import LinearHead, NetworkHead
from plaudit.models.fitting import get_fit_partition_count
from plaudit.operators.sampling import count_rows_per_class, require_all_classes
from plaudit.session import materialize
from plaudit.sources.reports import create_small_df
from plaudit.sources.tables import collect_config_table


def linear_head(table: DataFrame) -> LinearHead:
    """Load a linear head from a ``(class_name, weights, bias)`` table.

    A two-class softmax depends only on the difference between the classes' parameters.
    """
    rows = sorted(
        collect_config_table(table, "classes"), key=lambda row: row.class_name
    )
    if [row.class_name for row in rows] != ["negative", "positive"]:
        raise ValueError("a linear head has exactly the classes negative and positive")
    negative, positive = rows
    return LinearHead(
        np.subtract(positive.weights, negative.weights), positive.bias - negative.bias
    )


def network_head(table: DataFrame) -> NetworkHead:
    """Load a network head from a ``(unit_name, weights, bias, to_negative, to_positive)`` table of hidden units."""
    units = sorted(
        collect_config_table(table, "hidden units"), key=lambda row: row.unit_name
    )
    if not units:
        raise ValueError("a network head has at least one hidden unit")
    return NetworkHead(
        np.array([unit.weights for unit in units]),
        np.array([unit.bias for unit in units]),
        np.array([unit.to_positive - unit.to_negative for unit in units]),
    )


HEAD_READERS = {"sentiment_head": linear_head, "network_units": network_head}


def linear_head_to_df(spark: SparkSession, head: LinearHead) -> DataFrame:
    """Convert a linear head to a DataFrame that ``linear_head`` can load."""
    rows = [
        ("negative", [0.0] * len(head.weights), 0.0),
        ("positive", head.weights.tolist(), head.bias),
    ]
    return create_small_df(
        spark, rows, "class_name string, weights array<double>, bias double"
    )


def fit_linear_head(embeddings: DataFrame, max_iter: int = 200) -> LinearHead:
    """Fit an unregularized logistic regression that predicts the binary ``label`` from ``embedding``."""
    examples = materialize(
        embeddings.select(
            "label", array_to_vector(F.col("embedding")).alias("features")
        )
    )
    class_counts = count_rows_per_class(examples)
    require_all_classes(class_counts)
    n_partitions = get_fit_partition_count(examples.sparkSession, sum(class_counts))
    model = LogisticRegression(maxIter=max_iter).fit(examples.coalesce(n_partitions))
    return LinearHead(model.coefficients.toArray(), model.intercept)
