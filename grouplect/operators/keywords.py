"""Matching target keywords against tokens.

A token matches a keyword if it contains it as a literal, case-sensitive substring. The keywords are
configuration and do not grow with the feed, so they are embedded in the plan as a literal, avoiding
a join and a shuffle. More than ``MAX_KEYWORDS`` keywords raise a ``ValueError``.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    from_json,
    inline,
    lit,
    size,
    when,
)

from grouplect.operators.relational import with_column_evaluated_once

MAX_KEYWORDS = 100_000


def with_keyword_matches(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Explode each row by the distinct (``target_name``, ``keyword``) matches of its ``token``."""
    return df.select(
        "*", inline(_filter_matching_keywords(col("token"), _collect_keywords(targets)))
    )


def with_matched_targets(tokenized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``target_names``, the distinct targets matched by any of a post's ``tokens``."""
    keywords = _collect_keywords(targets)
    concatenated = with_column_evaluated_once(
        tokenized, "joined", array_join("tokens", _find_unused_separator(keywords))
    )
    matched_names = array_distinct(
        _filter_matching_keywords(col("joined"), keywords)["target_name"]
    )
    return concatenated.select(
        *tokenized.columns,
        when(size("tokens") > 0, matched_names)
        .otherwise(array())
        .alias("target_names"),
    )


def _collect_keywords(targets: DataFrame) -> list[dict[str, str]]:
    keyword_rows = (
        targets.select("target_name", "keyword").limit(MAX_KEYWORDS + 1).collect()
    )
    if len(keyword_rows) > MAX_KEYWORDS:
        raise ValueError(f"The targets may have at most {MAX_KEYWORDS} keywords")
    return [row.asDict() for row in sorted(set(keyword_rows))]


def _filter_matching_keywords(text: Column, keywords: list[dict[str, str]]) -> Column:
    schema = "ARRAY<STRUCT<target_name: STRING, keyword: STRING>>"
    keyword_array = from_json(lit(json.dumps(keywords)), schema)
    return F.filter(keyword_array, lambda entry: text.contains(entry["keyword"]))


def _find_unused_separator(keywords: list[dict[str, str]]) -> str:
    """Return a character absent from all keywords, so that matches cannot span token boundaries."""
    used_chars = {char for entry in keywords for char in entry["keyword"]}
    return min(
        {chr(code_point) for code_point in range(32, 33 + len(used_chars))} - used_chars
    )
