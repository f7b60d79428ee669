"""Parse semi-structured JSON with Spark's VARIANT type.

Each document is parsed once and cast to a nested schema containing only the fields a job needs.
Unlike ``from_json``, this cast nulls only the mismatched element and preserves its siblings.
Leaf fields whose JSON type matters stay ``variant`` and are read with the helpers in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    is_variant_null,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    try_parse_json,
    try_variant_get,
    when,
)

from switchboard.functions.text import trim, strip_bom

# Spark's maximum VARIANT size.
MAX_DOCUMENT_BYTES = 128 << 20
_END_SENTINEL = "switchboard:end-of-text"


def parse_json_envelope(text: Column) -> Column:
    """Wrap ``text`` in a JSON array with a trailing sentinel and parse it.

    Spark's parser ignores anything after the first value, so it would accept concatenated documents.
    The sentinel is the second element only if the text is exactly one JSON value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_single_json_value(envelope: Column) -> Column:
    """Check whether the text wrapped in the envelope was exactly one JSON value."""
    return try_variant_get(envelope, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def unwrap_envelope(envelope: Column, schema: str) -> Column:
    return try_variant_get(envelope, "$[0]", schema)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Otherwise Catalyst would inline the expressions into every downstream filter and parse each file repeatedly.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def with_parsed_document(files_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with ``document`` (null if the body does not match ``schema``) and ``fault``.

    ``fault`` is 'unreadable' or 'too_large' if the body could not be parsed as JSON, and null otherwise.
    """
    envelope = col("body")
    is_valid = is_single_json_value(envelope)
    reason = when(octet_length("body") > MAX_DOCUMENT_BYTES, "too_large").otherwise(
        "unreadable"
    )
    files_df = files_df.withColumns(
        {"fault_if_any": reason, "body": parse_json_envelope(strip_bom(col("body")))}
    )
    return with_columns_evaluated_once(
        files_df,
        fault=when(~is_valid, col("fault_if_any")),
        document=when(is_valid, unwrap_envelope(envelope, schema)),
    ).drop("body", "fault_if_any")


def reshape(value: Column, schema: str) -> Column:
    return try_variant_get(value, "$", schema)


def is_present(value: Column) -> Column:
    """Check that the field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_true(value: Column) -> Column:
    """Return true only for JSON ``true``, not for ``"true"`` or 1. Never returns null."""
    return schema_of_variant(value).eqNullSafe("BOOLEAN") & reshape(value, "boolean")


def as_text(value: Column) -> Column:
    """Return strings and nulls unchanged, and serialize any other value as JSON."""
    return reshape(value, "string")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_id(value: Column) -> Column:
    """Return the value if it is a non-empty JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", nullif(as_text(value), lit("")))


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", reshape(value, "bigint"))


def cast_integer(value: Column) -> Column:
    """Cast a number (truncated toward zero) or digit string (sign and padding allowed) to bigint, otherwise null."""
    variant_type = schema_of_variant(value)
    digits = trim(as_text(value))
    from_string = when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))
    return when(variant_type == "STRING", from_string).when(
        variant_type != "BOOLEAN", reshape(value, "bigint")
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'boolean', 'null', 'array', 'object' or 'number', or SQL null for a missing field."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )


def strip_closing_brace(json_object: Column) -> Column:
    """Strip the closing brace from a serialized JSON object so more fields can be appended."""
    return regexp_replace(json_object, r"\}\z", "")


def merge_objects(left: Column, right: Column) -> Column:
    """Merge two serialized JSON objects into one. Both must be non-empty."""
    return concat(strip_closing_brace(left), lit(","), substr(right, lit(2)))
