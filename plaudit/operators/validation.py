"""Schema validation and inference for raw JSON lines."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.functions.json_values import get_field, json_type_name, parse_json_line
from plaudit.operators.joins import null_safe_semi_join
from plaudit.session import materialize
from plaudit.sources.schemas import BOOLEAN, DOUBLE, LONG, STRING

# JSON value types accepted for each declared field type.
ACCEPTED_JSON_TYPES = {
    STRING: ["string"],
    LONG: ["long"],
    DOUBLE: ["long", "double"],
    BOOLEAN: ["boolean"],
}


def parse_json_lines(lines: DataFrame, output_col: str) -> DataFrame:
    """Parse ``raw_line`` into a variant column, with null for invalid JSON. Duplicate keys keep their last value.

    Spark only allows duplicate keys through a session config, so this enables it on the input's session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    return lines.withColumn(
        output_col, F.explode(F.array(parse_json_line(F.col("raw_line"))))
    )


def validate_lines(
    lines: DataFrame, schema: StructType, required: Collection[str]
) -> DataFrame:
    """Drop blank lines and validate the rest, adding an ``accepted`` flag and a column per schema field.

    A ``raw_line`` is accepted if it is a single JSON object that has every required field and whose declared
    fields are absent, null or of the declared type. Types are not coerced: a quoted number is a string.
    All schema fields are null for rejected lines.
    """
    if not required:
        raise ValueError("name at least one required field")
    parsed = parse_json_lines(
        lines.filter(F.btrim("raw_line", F.lit(" \t")) != ""), "_json"
    )

    checks, values = [], {}
    for field in schema:
        type_matches = json_type_name(get_field(F.col("_json"), field.name)).isin(
            ACCEPTED_JSON_TYPES[field.dataType]
        )
        checks.append(F.coalesce(type_matches, F.lit(field.name not in required)))
        value = get_field(F.col("_json"), field.name, field.dataType.simpleString())
        values[field.name] = F.when(F.col("accepted"), value)
    return (
        parsed.withColumn("accepted", reduce(and_, checks))
        .withColumns(values)
        .drop("_json")
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer ``(source, field_path, data_type, n_filled)`` from all JSON objects in ``(source, raw_line)`` rows.

    Mixed integer and floating-point fields widen to ``double``; other mixed or all-null fields fall back
    to ``string``. Nested fields are listed only if every non-null value of their parent is an object.
    Nesting levels are processed breadth-first, each from the objects found at the previous level.
    """
    objects = parse_json_lines(lines, "value").select(
        "source", F.lit("").alias("prefix"), "value"
    )
    counts_by_level = []
    while True:
        fields = _explode_fields(objects)
        counts_by_level.append(
            materialize(fields.groupBy("source", "field_path", "kind").count())
        )
        if counts_by_level[-1].filter("kind = 'struct'").isEmpty():
            return _merge_field_types(reduce(DataFrame.union, counts_by_level))
        parents = (
            _merge_field_types(counts_by_level[-1])
            .filter("data_type = 'struct'")
            .select("source", "field_path")
        )
        nested = null_safe_semi_join(fields, parents)
        objects = materialize(
            nested.selectExpr("source", "field_path || '.' AS prefix", "value")
        )


def _explode_fields(objects: DataFrame) -> DataFrame:
    entries = F.explode(F.try_variant_get("value", "$", "map<string, variant>"))
    return objects.select("source", "prefix", entries).select(
        "source",
        F.expr("prefix || key AS field_path"),
        "value",
        json_type_name(F.col("value")).alias("kind"),
    )


def _merge_field_types(type_counts: DataFrame) -> DataFrame:
    data_type = """
        CASE WHEN min(kind) = max(kind) THEN min(kind)
             WHEN every(kind IN ('long', 'double')) THEN 'double'
             ELSE 'string' END
    """
    return type_counts.groupBy("source", "field_path").agg(
        F.expr(data_type).alias("data_type"),
        F.expr("sum(if(kind IS NULL, 0, count)) AS n_filled"),
    )
