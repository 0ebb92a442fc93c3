"""Explicit schemas for all inputs, so jobs avoid an extra scan for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DOUBLE_ARRAY = ArrayType(DOUBLE)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def record(**fields: DataType) -> StructType:
    """Build a ``StructType`` with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_REVIEW_BASE_FIELDS = dict(
    review_id=STRING,
    user_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    useful=LONG,
    funny=LONG,
    cool=LONG,
    text=STRING,
)

REVIEWS = record(**_REVIEW_BASE_FIELDS, posted_at=TIMESTAMP, received_at=TIMESTAMP)

# Fields required for both profiling and training.
REQUIRED_REVIEW_FIELDS = ("review_id", "business_id", "stars", "text")

BUSINESSES = record(
    business_id=STRING,
    name=STRING,
    city=STRING,
    state=STRING,
    stars=DOUBLE,
    is_open=LONG,
    attributes=record(takeout=BOOLEAN, wifi=STRING, price_range=LONG),
    categories=STRING,
    hours=record(**dict.fromkeys(WEEKDAYS, STRING)),
)

REVIEW_EDITS = record(
    edit_id=LONG,
    review_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    text=STRING,
    removed=BOOLEAN,
    edited_at=TIMESTAMP,
)

REVIEW_ANNOTATIONS = record(
    review_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    sentiment=ArrayType(record(result=STRING, confidence=DOUBLE)),
)

RAW_LINES = record(line_id=LONG, file_name=STRING, raw_line=STRING)

# Schemas used to validate raw input lines.
REVIEW_LINE = record(**_REVIEW_BASE_FIELDS, posted_at=STRING)
SCORABLE_LINE = record(review_id=STRING, text=STRING)
BUSINESS_LINE = record(
    business_id=STRING, name=STRING, state=STRING, stars=DOUBLE, categories=STRING
)

TABLES = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "review_edits": REVIEW_EDITS,
    "review_annotations": REVIEW_ANNOTATIONS,
    "review_lines": RAW_LINES,
    "business_lines": RAW_LINES,
    "word_vectors": record(term=STRING, vector=DOUBLE_ARRAY),
    "sentiment_head": record(class_name=STRING, weights=DOUBLE_ARRAY, bias=DOUBLE),
    "network_units": record(
        unit_name=STRING,
        weights=DOUBLE_ARRAY,
        bias=DOUBLE,
        to_negative=DOUBLE,
        to_positive=DOUBLE,
    ),
    "term_weights": record(term=STRING, weight=DOUBLE),
    "stop_words": record(word=STRING),
}
