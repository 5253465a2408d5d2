"""Queries about authors and their groups."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.operators import audit, groups, history
from grouplect.sources import lookups
from grouplect.sources.capture import Capture


def load_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the membership table, validating that each user has one group."""
    return lookups.load_membership(spark, Capture(spark, data_dir).path("membership"))


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post with its author's group."""
    capture = Capture(spark, data_dir)
    return groups.assign_groups(capture.posts(), capture.membership)


def mapped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts by authors in the membership table, with their group."""
    capture = Capture(spark, data_dir)
    return groups.mapped_posts(capture.posts(), capture.membership)


def unmapped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts by authors missing from the membership table."""
    capture = Capture(spark, data_dir)
    return groups.unmapped_posts(capture.posts(), capture.membership)


def posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per group, ordered by group."""
    capture = Capture(spark, data_dir)
    return groups.posts_per_group(capture.posts(), capture.membership)


def posts_per_group_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts and authors by each author's group as of the time of posting."""
    capture = Capture(spark, data_dir)
    return history.posts_per_group_as_of(
        capture.posts("created_at"), capture.membership, capture.membership_changes
    )


def membership_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validated membership table's coverage of authors, per group."""
    membership = load_membership(spark, data_dir)
    return groups.membership_coverage(Capture(spark, data_dir).posts(), membership)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity metrics and latest handle, to help identify bots."""
    capture = Capture(spark, data_dir)
    posts = capture.posts("created_at", "screen_name", "source_post_id")
    return audit.user_activity(posts, capture.membership)
