"""Normalize and tokenize a DataFrame's ``text`` column. Other columns pass through."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from grouplect.functions.entities import decode_entities
from grouplect.functions.tokens import (
    fold_case,
    can_lowercase_before_split,
    split_text,
    token_class,
)
from grouplect.operators.relational import with_column_evaluated_once


def normalize_posts(posts: DataFrame) -> DataFrame:
    """Decode the HTML entities in ``text``."""
    return posts.withColumn("text", _cached_column_expr(decode_entities, "text"))


def tokenize_posts(posts: DataFrame, preserve_case: bool = False) -> DataFrame:
    """Replace ``text`` with ``tokens``, an array of its tokens in order."""
    normalized = normalize_posts(posts)
    tokens = col("tokens")
    if not preserve_case:
        can_lowercase = can_lowercase_before_split(col("text"))
        normalized = normalized.withColumn(
            "text", when(can_lowercase, lower("text")).otherwise(col("text"))
        )
        tokens = when(can_lowercase, tokens).otherwise(transform(tokens, fold_case))
    tokenized = normalized.withColumn("tokens", _cached_column_expr(split_text, "text"))
    return with_column_evaluated_once(tokenized, "tokens", tokens).drop("text")


def fold_token_case(tokenized: DataFrame) -> DataFrame:
    """Lowercase all ``tokens`` except those that contain a URL."""
    return tokenized.withColumn("tokens", transform("tokens", fold_case))


def distinct_post_tokens(tokenized: DataFrame) -> DataFrame:
    """Deduplicate each post's ``tokens``, keeping the first occurrence."""
    return tokenized.withColumn("tokens", array_distinct("tokens"))


def token_rows(posts: DataFrame, with_marker: bool = False) -> DataFrame:
    """Explode posts into one row per occurrence of a case-folded ``token``.

    ``with_marker`` adds a marker row with a null token for every input row. Counting the marker
    like any other token yields the number of posts or authors, including those with no tokens,
    without a second scan of the input.
    """
    tokens = _cached_column_expr(split_text, "text")
    token = _cached_column_expr(fold_case, "token")
    if with_marker:
        tokens = array_append(coalesce(tokens, array()), lit(None).cast("string"))
    else:
        # Make the token non-nullable, or every join on it evaluates the case folding twice.
        token = coalesce(token, lit(""))
    exploded = normalize_posts(posts).withColumn("token", explode(tokens)).drop("text")
    return exploded.withColumn("token", token)


def split_tokens(posts: DataFrame) -> DataFrame:
    """Return one row per case-preserved ``token``, with 1-based ``position`` and ``token_class``."""
    indexed_tokens = posexplode(_cached_column_expr(split_text, "text")).alias(
        "position", "token"
    )
    tokens = normalize_posts(posts).select("*", indexed_tokens).drop("text")
    return tokens.withColumns(
        {
            "position": col("position") + 1,
            "token_class": _cached_column_expr(token_class, "token"),
        }
    )


def extract_bigrams(posts: DataFrame) -> DataFrame:
    """Return one row per bigram in a post, as ``first_token`` and ``second_token``."""
    indexed_tokens = posexplode("tokens").alias("position", "second_token")
    return (
        tokenize_posts(posts)
        .select("*", indexed_tokens)
        .where(col("position") > 0)
        .withColumn("first_token", get("tokens", col("position") - 1))
        .drop("tokens", "position")
    )


@cache
def _cached_column_expr(function: Callable[[Column], Column], name: str) -> Column:
    """Build a column expression once for all plans, as each build takes thousands of JVM calls."""
    return function(col(name))
