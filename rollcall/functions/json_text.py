"""Strict JSON parsing and value-preserving serialization.

Spark's JSON functions stop after the first value, so they would accept `{"id": 1} trailing junk`. The parsers here
therefore wrap the input in an envelope, as the first of two array elements. The second is a random sentinel that the
input cannot spoof, so it appears at the expected index only if the input is exactly one value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rollcall.schemas import BOOL, STRING, extend_schema, build_schema

# Null fields are kept, and timestamps are written like 2011-04-09T17:02:45.310Z.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

_SENTINEL = f"mark{secrets.token_hex(8)}"
_CORRUPT_RECORD_COL = f"{_SENTINEL}_fault"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}

# Variant types for which casting to string gives the same result as parsing into a string field.
_PLAIN_TYPES = ("STRING", "BIGINT", "BOOLEAN", "VOID")
_NON_PLAIN_VALUE_PATTERN = r'"\s*:\s*(?:[\[{]|-?\d+[.eE]|-?\d{19})'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a single flat JSON object; pass the result to `object_fields`.

    This is the fastest parser because it skips keys that aren't in the schema. Declare fields as string or variant,
    which accept any value, so that a type mismatch in one field can't invalidate the others.
    """
    return _parse_with_envelope(
        text, extend_schema(schema, **{_SENTINEL: BOOL}), f'{{"{_SENTINEL}":true}}'
    )


def object_fields(parsed: Column) -> Column:
    """Return the struct parsed by `parse_object`, or null if the input wasn't exactly one object."""
    return _unwrap_envelope(parsed, F.get(parsed[_SENTINEL], 1)[_SENTINEL])


def parse_array(text: Column, element_type: DataType) -> Column:
    """Parse a single JSON array into string or variant elements; pass the result to `array_elements`.

    The array may be of any size, whereas a variant is limited to 128 MiB.
    """
    return _parse_with_envelope(text, ArrayType(element_type), f'["{_SENTINEL}"]')


def array_elements(parsed: Column) -> Column:
    """Return the array parsed by `parse_array`, or null if the input wasn't exactly one array."""
    return _unwrap_envelope(
        parsed, F.get(F.get(parsed[_SENTINEL], 1), 0).cast("string") == _SENTINEL
    )


def parse_document(text: Column) -> Column:
    """Parse a JSON value of any type; pass the result to `is_json` and `extract`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))


def is_json(document: Column) -> Column:
    """Return whether `document` was parsed from exactly one JSON value. Never null."""
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(_SENTINEL)


def extract(document: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at `path`, such as ".results[0]", as `data_type`. Parts that can't be cast are null."""
    return F.when(
        is_json(document),
        F.try_variant_get(document, f"$[0]{path}", data_type.simpleString()),
    )


def variant_to_text(value: Column, source_json: Column, path: str) -> Column:
    """Convert the variant at `path` in `source_json` to the string that `parse_object` would produce for it.

    Variants drop the trailing zero of 7.0 and sort object keys, so those rare values are re-read from `source_json`.
    `source_json` may be null for rows without such values.
    """
    is_plain = source_json.isNull() | F.schema_of_variant(value).isin(*_PLAIN_TYPES)
    return F.when(is_plain, value.cast("string")).when(
        value.isNotNull(), F.get_json_object(source_json, f"${path}")
    )


def may_need_source_text(text: Column) -> Column:
    """Return whether `variant_to_text` may need the source JSON for any field in `text`."""
    return text.rlike(_NON_PLAIN_VALUE_PATTERN)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )


def string_or_null(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def int_or_null(value: Column) -> Column:
    """Return the variant's value if it is a 32-bit JSON integer, otherwise null (including for "41" and 41.0)."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def _parse_with_envelope(
    text: Column, data_type: DataType, sentinel_json: str
) -> Column:
    envelope_schema = build_schema(
        **{_SENTINEL: ArrayType(data_type), _CORRUPT_RECORD_COL: STRING}
    )
    return F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")),
        envelope_schema,
        _READ_OPTIONS,
    )


def _unwrap_envelope(parsed: Column, has_sentinel: Column) -> Column:
    return F.when(
        parsed[_CORRUPT_RECORD_COL].isNull() & has_sentinel, F.get(parsed[_SENTINEL], 0)
    )
