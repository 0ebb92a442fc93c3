"""Sum pooling of word vectors per text, shared by all table-driven models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import extract_raw_words
from plaudit.models.batches import sum_vectors, to_matrix, to_struct
from plaudit.operators.joins import MAX_BROADCAST_BYTES, collect_if_small, salted_join
from plaudit.operators.terms import explode_terms
from plaudit.session import materialize

# Maps a batch's in-vocabulary word counts and matrix of vector sums to named result columns.
Finalizer = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


class TermVectors:
    """A lookup table that maps each unique ``term`` to a fixed-length ``vector``.

    A table within ``max_broadcast_bytes`` is broadcast and looked up in Arrow batches, since Spark's own
    map lookup is a linear search. This avoids a shuffle and supports streaming. A larger table stays
    distributed and is joined to the exploded words.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._table = table.select("term", "vector")
        arrow_table = collect_if_small(self._table, max_broadcast_bytes)
        if arrow_table is None:
            self._broadcast = None
            self.n_dimensions = len(self._table.first().vector)
        else:
            vectors = arrow_table["vector"].combine_chunks()
            self.n_dimensions = len(vectors[0]) if len(vectors) else 1
            vectors_by_dim = np.ascontiguousarray(
                to_matrix(vectors, self.n_dimensions).T
            )
            sc = table.sparkSession.sparkContext
            self._broadcast = sc.broadcast(
                (pd.Index(arrow_table["term"].to_numpy()), vectors_by_dim)
            )

    def pool(
        self,
        df: DataFrame,
        text: Column,
        finalize: Finalizer,
        result_type: str,
        output_col: str,
    ) -> DataFrame:
        """Apply ``finalize`` to each text's vector sum and add the struct ``output_col``, null for null text."""
        if self._broadcast is None:
            return self._pool_by_join(df, text, finalize, result_type, output_col)
        lookup = self._broadcast

        def pool_texts(texts: pa.Array) -> pa.Array:
            return to_struct(
                finalize(*sum_vectors(texts, *lookup.value)), texts.is_null()
            )

        return df.withColumn(
            output_col, _nondeterministic_udf(pool_texts, result_type)(text)
        )

    def _pool_by_join(
        self,
        df: DataFrame,
        text: Column,
        finalize: Finalizer,
        result_type: str,
        output_col: str,
    ) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "these vectors are too large to broadcast; score the stream in foreachBatch"
            )
        n_dimensions = self.n_dimensions
        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        words = explode_terms(
            indexed.select("_row", extract_raw_words(text).alias("tokens")), "_row"
        )
        sum_exprs = ", ".join(
            f"sum(vector[{dimension}])" for dimension in range(n_dimensions)
        )
        sums = (
            salted_join(words, self._table, "term")
            .groupBy("_row")
            .agg(
                F.count("*").alias("_n_known"), F.expr(f"array({sum_exprs}) AS _totals")
            )
        )

        def finalize_sums(
            n_known: pa.Array, vector_sums: pa.Array, is_null: pa.Array
        ) -> pa.Array:
            return to_struct(
                finalize(n_known.to_numpy(), to_matrix(vector_sums, n_dimensions)),
                is_null,
            )

        result = _nondeterministic_udf(finalize_sums, result_type)(
            F.expr("coalesce(_n_known, 0)"),
            F.expr(f"coalesce(_totals, array_repeat(0D, {n_dimensions}))"),
            text.isNull(),
        )
        return (
            indexed.join(sums, "_row", "left")
            .withColumn(output_col, result)
            .drop("_row", "_n_known", "_totals")
        )


def _nondeterministic_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    # Spark would inline a deterministic UDF into every filter on its result and run inference twice.
    return F.arrow_udf(function, result_type).asNondeterministic()
