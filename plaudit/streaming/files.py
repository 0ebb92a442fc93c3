"""Score raw review files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaudit.jobs.ingest import BAD_LINE_EXPR
from plaudit.models.frozen import FrozenModel
from plaudit.operators.validation import validate_lines
from plaudit.sources.schemas import SCORABLE_LINE
from plaudit.sources.stored import AppendTable
from plaudit.streaming.runner import start_batch_writer

SCORED_LINES_SCHEMA = "review_id string, sentiment string, confidence double, bad_line string, status string"
STATUS_EXPR = "if(accepted, 'ok', 'bad') AS status"


def start_scoring(
    lines: DataFrame, model: FrozenModel, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a scored row for each ``raw_line`` that has ``review_id`` and ``text``, exactly once.

    Other non-blank lines are quarantined in the ``status=bad`` partition of the same commit.
    """
    table = AppendTable(lines.sparkSession, path, SCORED_LINES_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.score(
            validate_lines(batch, SCORABLE_LINE, required=SCORABLE_LINE.names)
        )
        table.append(
            batch_id,
            scored.selectExpr("*", STATUS_EXPR, BAD_LINE_EXPR),
            partition_by="status",
        )

    return start_batch_writer(lines, write_batch, table, interval)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(review_id, sentiment, confidence)`` for the lines accepted so far."""
    return (
        AppendTable(spark, path, SCORED_LINES_SCHEMA)
        .read()
        .filter("status = 'ok'")
        .drop("status", "bad_line")
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``bad_line`` values rejected so far."""
    return (
        AppendTable(spark, path, SCORED_LINES_SCHEMA)
        .read()
        .filter("status = 'bad'")
        .select("bad_line")
    )
