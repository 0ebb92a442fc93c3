"""Strict JSON parsing using Spark's variant type.

Spark's JSON reader coerces types: it accepts ``7`` as a string and a one-element array as an object. A
variant preserves the original types, so a line can be validated against a schema before it is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the prefix of a variant's Spark type name to its JSON type name.
_TYPE_NAMES = {
    "STRING": "string",
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def parse_json_line(line: Column) -> Column:
    """Parse the line as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in an
    array with its own hash as a sentinel, and is valid only if the sentinel parses as the second element.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "long") == sentinel,
            F.variant_get(pair, "$[0]", "variant"),
        )

    return F.transform(F.array(wrapped), unwrap_if_valid)[0]


def get_field(value: Column, name: str, data_type: str = "variant") -> Column:
    """Return a JSON object's field, or null if it is missing, the cast fails or the value is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', data_type)


def get_string_field(value: Column, name: str) -> Column:
    """Return a JSON object's field if it is a string, otherwise null."""
    return F.when(
        json_type_name(get_field(value, name)) == "string",
        get_field(value, name, "string"),
    )


def has_non_null_field(value: Column, name: str) -> Column:
    """Return whether a JSON object has the given field with a non-null value."""
    field = get_field(value, name)
    return field.isNotNull() & ~F.is_variant_null(field)


def json_type_name(value: Column) -> Column:
    """Return ``string``, ``long``, ``double``, ``boolean``, ``array`` or ``struct``, or null for a null value.

    ``long`` is a 64-bit integer written without a fraction or exponent; any other number is ``double``.
    """
    type_prefix = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    type_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{prefix}:{json_type}" for prefix, json_type in _TYPE_NAMES.items()
            )
        )
    )
    return F.try_element_at(type_map, type_prefix)
