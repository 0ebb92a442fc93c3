"""A fitted linear classifier as a pipeline stage."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.features import sparse_indices, sparse_values


class LinearModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``margin`` (``dot(weights, features) + intercept``) and ``prediction`` (1 if ``margin > 0``, else 0)."""

    weightList = Param(
        Params._dummy(),
        "weightList",
        "one weight per feature",
        TypeConverters.toListFloat,
    )
    offset = Param(Params._dummy(), "offset", "the intercept", TypeConverters.toFloat)

    def __init__(self, weights: Sequence[float] = (), intercept: float = 0.0):
        super().__init__()
        self._set(weightList=weights, offset=float(intercept))

    @property
    def weights(self) -> list[float]:
        return self.getOrDefault(self.weightList)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.offset)

    def margin(self) -> Column:
        """Return the raw score for the sparse or dense vector in ``features``."""
        # A JSON string reaches the JVM in a single call, and Spark constant-folds it into an array.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        indices = F.coalesce(
            sparse_indices("features"),
            F.sequence(F.lit(0), F.lit(len(self.weights) - 1)),
        )
        products = F.zip_with(
            indices,
            sparse_values("features"),
            lambda index, value: weights[index] * value,
        )
        return F.aggregate(products, F.lit(self.intercept), lambda acc, x: acc + x)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("margin", self.margin()).withColumn(
            "prediction", F.expr("CAST(margin > 0 AS int)")
        )
