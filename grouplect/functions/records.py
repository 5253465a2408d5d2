"""Strict parsing of lines that should contain exactly one JSON value.

``from_json`` alone is too permissive for a dirty feed: it ignores trailing content after the
first value, and it treats some syntax errors inside a field as type mismatches.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    concat,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

_CORRUPT_RECORD_FIELD = "_flawed"
_SENTINEL_FIELD = "_end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a JSON line into a struct. Fields are only reliable where ``is_valid_record`` is true.

    The line's hash is inserted before its closing brace as a sentinel that the input cannot
    spoof. If the sentinel appears in the result, the object extends to the end of the line.
    """
    # Slice bytes rather than characters: it is a plain copy and avoids counting characters.
    line_prefix = substring(line.cast("binary"), 1, octet_length(line) - 1).cast(
        "string"
    )
    with_sentinel = concat(
        line_prefix,
        lit(f',"{_SENTINEL_FIELD}":'),
        xxhash64(line).cast("string"),
        lit("}"),
    )
    return from_json(
        when(line.endswith("}"), with_sentinel).otherwise(line),
        StructType(list(schema))
        .add(_SENTINEL_FIELD, "long")
        .add(_CORRUPT_RECORD_FIELD, "string"),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def is_valid_record(line: Column, record: Column) -> Column:
    """Return ``is_valid_json`` for a parsed line, reparsing only if it did not parse cleanly."""
    is_clean = record[_CORRUPT_RECORD_FIELD].isNull() & (
        record[_SENTINEL_FIELD] == xxhash64(line)
    )
    return when(is_clean, True).otherwise(is_valid_json(line))


def get_record_field(
    line: Column, record: Column, path: str, is_array: bool = False
) -> Column:
    """Return the parsed field at a dotted path, using the last value of any duplicate key.

    If the last value has the wrong type, the parser keeps an earlier one instead. To detect this,
    records flagged as corrupt are reparsed along the path with values read as raw strings.
    """
    keys = path.split(".")
    value, raw_value = record, line
    for key in keys:
        value = value[key]
        raw_value = from_json(raw_value, f"`{key}` STRING", _STRICT_JSON_OPTIONS)[key]
    if len(keys) == 1 and not is_array:
        return value
    is_last_value = raw_value.startswith("[") if is_array else raw_value.isNotNull()
    return when(record[_CORRUPT_RECORD_FIELD].isNull() | is_last_value, value)


def get_json_integer(line: Column, path: str) -> Column:
    """Return the 32-bit integer at a dotted path in valid JSON, or null for any other value."""

    def get_field(parent: Column, name: str, data_type: str = "STRING") -> Column:
        return from_json(parent, f"`{name}` {data_type}", _STRICT_JSON_OPTIONS)[name]

    *parent_keys, key = path.split(".")
    parent_json = reduce(get_field, parent_keys, line)
    value = get_field(parent_json, key, "INT")
    return when(get_field(parent_json, key).try_cast("int") == value, value)


def is_valid_json(line: Column) -> Column:
    """Check that the line is exactly one standard JSON value, ignoring surrounding whitespace.

    The line is wrapped in an array with its hash appended as a sentinel. It is a single value if
    and only if the sentinel is parsed as the second and last element. Never returns null.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(","), sentinel, lit("]"))
    elements = from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def has_any_key(line: Column, *keys: str) -> Column:
    """Check whether the line is an object with any of these top-level keys, even if set to null."""
    has_key = arrays_overlap(json_object_keys(line), lit(list(keys)))
    return coalesce(has_key, lit(False))
