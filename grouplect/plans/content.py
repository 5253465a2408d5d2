"""Queries about phrases, hashtags, links, trending tokens and token co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.operators import content, cooccurrence
from grouplect.sources.capture import Capture


def top_phrases_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's ten most distinctive bigrams."""
    capture = Capture(spark, data_dir)
    return content.top_phrases_per_group(capture.posts(), capture.membership)


def top_hashtags_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top ten hashtags by distinct author count."""
    capture = Capture(spark, data_dir)
    return content.top_hashtags_per_group(capture.posts("hashtags"), capture.membership)


def top_link_hosts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top ten link hosts by distinct author count."""
    capture = Capture(spark, data_dir)
    return content.top_link_hosts_per_group(capture.posts("urls"), capture.membership)


def most_reposted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posts most reposted by each group."""
    capture = Capture(spark, data_dir)
    posts = capture.posts("created_at", "source_post_id")
    return content.most_reposted_posts(posts, capture.membership)


def trending_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten frequent tokens by growth in author count."""
    return content.trending_tokens(Capture(spark, data_dir).posts("created_at"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring hashtags."""
    return cooccurrence.hashtag_pairs(Capture(spark, data_dir).posts("hashtags"))


def token_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tokens most strongly associated with each frequent token."""
    return cooccurrence.token_associations(Capture(spark, data_dir).posts())
