"""Decode HTML entities in post text."""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    try_element_at,
    unhex,
    when,
)

DECIMAL_ENTITY = "&#[0-9]+;"
NAMED_ENTITY = "&[A-Za-z0-9_]+;"
AMPERSAND = "&amp;"

# HTML 4 named entities as a single JSON literal, which Spark constant-folds into a map.
_HTML4_ENTITIES = json.dumps(
    {f"&{name};": chr(code_point) for name, code_point in name2codepoint.items()}
)


def decode_entities(text: Column) -> Column:
    """Decode decimal entities, then named entities, each in order of first appearance.

    ``&amp;`` is replaced with " and ", but only if the text contains another named entity.
    Hexadecimal, unknown and out-of-range entities are left unchanged.
    """
    decoded = aggregate(
        _extract_entities(text, DECIMAL_ENTITY), text, _replace_decimal, _decode_named
    )
    return when(text.contains("&"), decoded).otherwise(text)


def _extract_entities(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def _replace_decimal(text: Column, entity: Column) -> Column:
    code_point = btrim(entity, lit("&#;")).try_cast("int")
    is_valid_code_point = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Spark's chr() only supports values up to 255. Prepend a BOM so U+FEFF itself still decodes.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return when(
        is_valid_code_point, replace(text, entity, decode(utf32, "UTF-32"))
    ).otherwise(text)


def _decode_named(text: Column) -> Column:
    entities = array_remove(_extract_entities(text, NAMED_ENTITY), AMPERSAND)
    return aggregate(entities, text, _replace_named)


def _replace_named(text: Column, entity: Column) -> Column:
    entity_map = from_json(lit(_HTML4_ENTITIES), "MAP<STRING, STRING>")
    replaced = replace(
        text, entity, coalesce(try_element_at(entity_map, entity), entity)
    )
    return replace(replaced, lit(AMPERSAND), lit(" and "))
