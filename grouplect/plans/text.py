"""Queries that tokenize post text."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.operators import text
from grouplect.sources.capture import Capture


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with their HTML entities decoded."""
    return text.normalize_posts(Capture(spark, data_dir).posts())


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens in their original case, with position and token class."""
    return text.split_tokens(Capture(spark, data_dir).posts().drop("user_id"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list of case-folded tokens for each post."""
    return text.tokenize_posts(Capture(spark, data_dir).posts())


def fold_token_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's case-folded tokens alongside the original tokens."""
    tokenized = text.tokenize_posts(
        Capture(spark, data_dir).posts(), preserve_case=True
    )
    return text.fold_token_case(
        tokenized.withColumn("written_tokens", tokenized["tokens"])
    )


def distinct_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct case-folded tokens of each post."""
    return text.distinct_post_tokens(tokenize_posts(spark, data_dir))
