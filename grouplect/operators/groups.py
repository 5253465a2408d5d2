"""Joining authors to their groups.

The membership table grows with the feed, so no join here forces a broadcast. Aggregations
pre-aggregate by author before the join; row-level joins rely on adaptive query execution to handle
skew from high-volume authors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from grouplect.defaults import DEFAULT_GROUP
from grouplect.operators.relational import with_column_evaluated_once, with_totals


def assign_groups(
    df: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Add ``group_id`` by joining on ``user_id``. Unmatched users get ``default_group``."""
    group_id = coalesce("group_id", lit(default_group)).alias("group_id")
    return df.join(membership, "user_id", "left").select(*df.columns, group_id)


def assign_groups_for_aggregation(
    posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """``assign_groups`` for rows that are then aggregated by author and something else.

    Spark would keep the join's partitioning for that aggregation, and so leave all posts of a busy
    author in one task. Recomputing the key frees it to split them.
    """
    labelled = assign_groups(posts, membership, default_group)
    return with_column_evaluated_once(labelled, "user_id", col("user_id"))


def mapped_posts(posts: DataFrame, membership: DataFrame) -> DataFrame:
    """Return posts whose author is in ``membership``, with their ``group_id``."""
    return posts.join(membership, "user_id").select(*posts.columns, "group_id")


def unmapped_posts(posts: DataFrame, membership: DataFrame) -> DataFrame:
    """Return posts whose author is not in ``membership``."""
    return posts.join(membership, "user_id", "left_anti").select(*posts.columns)


def group_slice(df: DataFrame, group_id: int) -> DataFrame:
    """Return the rows with the given ``group_id``."""
    return df.where(col("group_id") == group_id)


def posts_per_group(
    posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Return ``n_posts`` for each group with at least one post, sorted by ``group_id``."""
    per_author = posts.groupBy("user_id").agg(count("*").alias("n_posts"))
    return (
        assign_groups(per_author, membership, default_group)
        .groupBy("group_id")
        .agg(F.sum("n_posts").alias("n_posts"))
        .orderBy("group_id")
    )


def membership_coverage(
    posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Compute ``n_members``, ``n_authors``, ``n_silent`` and ``author_share`` per group.

    ``n_silent`` is the number of members with no posts.
    """
    authors = posts.select("user_id").distinct().withColumn("has_posted", lit(True))
    members = membership.withColumn("is_member", lit(True))
    per_group = (
        authors.join(members, "user_id", "full")
        .groupBy(coalesce("group_id", lit(default_group)).alias("group_id"))
        .agg(
            count("is_member").alias("n_members"),
            count("has_posted").alias("n_authors"),
            count_if(col("has_posted").isNull()).alias("n_silent"),
        )
    )
    return (
        with_totals(per_group, per_group.agg(F.sum("n_authors").alias("all_authors")))
        .withColumn("author_share", try_divide("n_authors", "all_authors"))
        .drop("all_authors")
    )
