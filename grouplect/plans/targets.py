"""Queries over posts that mention a target."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.operators import targets
from grouplect.sources.capture import Capture


def target_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and mentioned target."""
    capture = Capture(spark, data_dir)
    return targets.target_posts(_load_tagged_posts(capture), capture.membership)


def target_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's interest in each target, normalized by group size."""
    capture = Capture(spark, data_dir)
    return targets.target_share_by_group(
        _load_tagged_posts(capture), capture.membership, capture.targets
    )


def daily_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's share of voice per day and over a seven-day window."""
    capture = Capture(spark, data_dir)
    return targets.daily_target_share(
        _load_tagged_posts(capture, "created_at"), capture.targets
    )


def target_context_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tokens most strongly associated with each target."""
    capture = Capture(spark, data_dir)
    return targets.target_context_tokens(_load_tagged_posts(capture), capture.targets)


def target_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the author overlap between pairs of targets."""
    capture = Capture(spark, data_dir)
    return targets.target_audience_overlap(_load_tagged_posts(capture), capture.targets)


def target_tone_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance of positive and negative emoticons per group and target."""
    capture = Capture(spark, data_dir)
    return targets.target_tone_by_group(_load_tagged_posts(capture), capture.membership)


def user_top_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target that each author posts about most."""
    capture = Capture(spark, data_dir)
    return targets.user_top_target(_load_tagged_posts(capture), capture.membership)


def _load_tagged_posts(capture: Capture, *extra_fields: str) -> DataFrame:
    return targets.tag_posts(capture.posts(*extra_fields), capture.targets)
