"""Load raw JSON lines into typed tables and quarantine invalid lines for inspection.

Both jobs take ``(line_id, raw_line)`` rows and write two Parquet tables to a new directory: ``accepted``,
which downstream jobs read directly, and ``quarantine``. Each line is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.validation import validate_lines
from plaudit.session import cached
from plaudit.sources.files import Location
from plaudit.sources.schemas import BUSINESS_LINE, REVIEW_LINE

BAD_LINE_EXPR = "if(accepted, NULL, raw_line) AS bad_line"


class IngestResult(NamedTuple):
    """The accepted and quarantine tables, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_reviews(lines: DataFrame, output: str) -> IngestResult:
    """Write valid lines as ``REVIEW_LINE`` fields plus ``line_id``; quarantine other non-blank lines as ``bad_line``."""
    validated = validate_lines(lines, REVIEW_LINE, required=["review_id"])
    return _write_accepted_and_quarantined(
        validated.selectExpr(*REVIEW_LINE.names, "line_id", BAD_LINE_EXPR),
        output,
        ["bad_line"],
    )


def ingest_businesses(lines: DataFrame, output: str) -> IngestResult:
    """Write one row per business, taking all fields from its accepted line with the greatest ``line_id``.

    ``n_lines`` counts the accepted lines per business or, in the quarantine table, the occurrences of each ``bad_line``.
    """
    validated = validate_lines(lines, BUSINESS_LINE, required=["business_id"])
    latest_listing_expr = F.expr(
        "max_by(struct(name, state, stars, categories), line_id) AS listing"
    )
    deduplicated = validated.groupBy("business_id", F.expr(BAD_LINE_EXPR)).agg(
        latest_listing_expr, F.count("*").alias("n_lines")
    )
    return _write_accepted_and_quarantined(
        deduplicated.select("business_id", "listing.*", "n_lines", "bad_line"),
        output,
        ["bad_line", "n_lines"],
    )


def _write_accepted_and_quarantined(
    df: DataFrame, output: str, quarantine_columns: Sequence[str]
) -> IngestResult:
    def write_and_reload(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{output}/{name}")
        return table.sparkSession.read.schema(table.schema).parquet(f"{output}/{name}")

    Location(df.sparkSession, output).require_absent()
    with cached(df):
        return IngestResult(
            write_and_reload(
                df.filter("bad_line IS NULL").drop("bad_line"), "accepted"
            ),
            write_and_reload(
                df.filter("bad_line IS NOT NULL").select(*quarantine_columns),
                "quarantine",
            ),
        )
