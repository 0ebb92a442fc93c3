"""Per-business sentiment counts over a stream of edits, which can retract a review's earlier contribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions.labels import SENTIMENTS
from plaudit.jobs.edits import build_upserts, open_scored_table
from plaudit.models.frozen import FrozenModel
from plaudit.operators.rollups import N_SCORED
from plaudit.session import cached
from plaudit.sources.stored import DELETED, KeyedTable
from plaudit.streaming.runner import apply_count_deltas, start_batch_writer


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_edit_counts``: one row per business with at least one counted review."""
    schema = "business_id string, negative long, neutral long, positive long"
    return KeyedTable(spark, f"{path}/counts", schema, key=["business_id"])


def start_edit_counts(
    edits: DataFrame, model: FrozenModel, path: str, interval: str | None = None
) -> StreamingQuery:
    """Count the latest version of each review per business, excluding deleted reviews and those without text.

    A second table stores the latest versions. Each batch reads that table as it was before the batch, so a
    replay after a failure between the two writes produces the same deltas.
    """
    versions = open_scored_table(edits.sparkSession, f"{path}/versions")
    counts = counts_table(edits.sparkSession, path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(build_upserts(versions, batch, model, before=batch_id)) as upserts:
            versions.merge(batch_id, upserts)
            totals = apply_count_deltas(
                counts, _compute_count_deltas(upserts), batch_id
            )
            counts.merge(
                batch_id, totals.withColumn(DELETED, F.expr(f"{N_SCORED} = 0"))
            )

    return start_batch_writer(edits, write_batch, counts, interval)


def _compute_count_deltas(upserts: DataFrame) -> DataFrame:
    """Emit +1 for each new review version and -1 for the version it replaces."""
    deltas = upserts.selectExpr(
        "stack(2, business_id, sentiment, 1, replaced.business_id, replaced.sentiment, -1)"
        " AS (business_id, sentiment, sign)"
    )
    valid_deltas = deltas.filter("business_id IS NOT NULL AND sentiment IS NOT NULL")
    return valid_deltas.selectExpr(
        "business_id",
        *(f"if(sentiment = '{name}', sign, 0) AS {name}" for name in SENTIMENTS),
    )
