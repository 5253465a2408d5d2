"""Queries over token usage by author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grouplect.defaults import MIN_USERS
from grouplect.operators import groups, text, vocabulary
from grouplect.sources.capture import Capture


def user_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of tokens used by each author."""
    return vocabulary.user_vocabulary(Capture(spark, data_dir).posts())


def user_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author and token, with the author's group."""
    capture = Capture(spark, data_dir)
    return vocabulary.user_mentions(capture.posts(), capture.membership)


def group_slice(spark: SparkSession, data_dir: str, group_id: int = 0) -> DataFrame:
    """Return the author-token rows for a single group."""
    return groups.group_slice(user_mentions(spark, data_dir), group_id)


def frequent_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author and frequent token, with the author's group."""
    return vocabulary.frequent_mentions(user_mentions(spark, data_dir))


def users_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors of each token and flag tokens that meet the frequency threshold."""
    return _load_token_user_counts(spark, data_dir).withColumn(
        "is_frequent", col("n_users") >= MIN_USERS
    )


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent tokens with their author counts."""
    return vocabulary.frequent_tokens(_load_token_user_counts(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tokens."""
    return vocabulary.vocabulary_size(text.token_rows(Capture(spark, data_dir).posts()))


def frequent_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent tokens."""
    return vocabulary.vocabulary_totals(
        _load_token_user_counts(spark, data_dir)
    ).select("n_frequent")


def top_tokens_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tokens by author count, along with the vocabulary size."""
    return vocabulary.vocabulary_report(_load_token_user_counts(spark, data_dir))


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and post count of each token."""
    return vocabulary.token_occurrences(Capture(spark, data_dir).posts())


def token_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from token to authors, with one row per token."""
    return vocabulary.token_user_index(_load_author_tokens(spark, data_dir))


def token_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in bounded-size pages, for feeds too large for one row per token."""
    return vocabulary.token_user_pages(_load_author_tokens(spark, data_dir))


def _load_author_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.distinct_author_tokens(Capture(spark, data_dir).posts())


def _load_token_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.users_per_token(_load_author_tokens(spark, data_dir))
