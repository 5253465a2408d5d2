"""Queries about each group's distinctive vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.operators import contrast, ingest, popularity, vocabulary
from grouplect.plans.vocabulary import user_mentions
from grouplect.sources.capture import Capture


def users_per_group_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct authors per group and token."""
    return popularity.users_per_group_token(user_mentions(spark, data_dir))


def attach_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent token's author count per group, with its total across groups."""
    return popularity.attach_token_totals(users_per_group_token(spark, data_dir))


def relative_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the relative popularity of each frequent token in each group."""
    return popularity.relative_popularity(users_per_group_token(spark, data_dir))


def top_tokens_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's ten most distinctive frequent tokens."""
    return popularity.rank_distinctive_terms(user_mentions(spark, data_dir))


def original_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's ten most distinctive tokens, excluding reposts and duplicate posts."""
    capture = Capture(spark, data_dir)
    original_posts = ingest.filter_original_posts(
        capture.posts("post_id", "source_post_id")
    )
    return popularity.rank_distinctive_terms(
        vocabulary.user_mentions(original_posts, capture.membership)
    )


def log_odds_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's ten most statistically significant tokens, based on log-odds."""
    capture = Capture(spark, data_dir)
    return contrast.log_odds_top_tokens(capture.posts(), capture.membership)


def token_group_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic of each frequent token's usage against author group."""
    capture = Capture(spark, data_dir)
    return contrast.token_group_chi_square(capture.posts(), capture.membership)


def group_vocabulary_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary similarity of each pair of groups."""
    return contrast.group_vocabulary_similarity(user_mentions(spark, data_dir))


def token_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's use of links, hashtags, emoticons and other token classes."""
    capture = Capture(spark, data_dir)
    return contrast.token_class_profile(capture.posts(), capture.membership)
