"""Queries over the repost and @mention graphs."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.graph import (
    communities,
    components,
    influence,
    mentions,
    reposts,
    spreading,
)
from grouplect.operators.groups import assign_groups
from grouplect.sources.capture import Capture


def repost_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted edges from each user to the users they reposted."""
    return reposts.repost_graph(
        Capture(spark, data_dir).posts("source_post_id", "source_user_id")
    )


def repost_flow_between_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reposts within and between groups."""
    membership = Capture(spark, data_dir).membership
    return reposts.aggregate_reposts_by_group(repost_graph(spark, data_dir), membership)


def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's PageRank and group."""
    scores = influence.compute_repost_influence(repost_graph(spark, data_dir))
    scores_with_group = assign_groups(scores, Capture(spark, data_dir).membership)
    return scores_with_group.select("user_id", "group_id", "influence")


def repost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the repost graph."""
    return components.find_repost_components(repost_graph(spark, data_dir))


def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities using only the repost graph."""
    return communities.repost_communities(repost_graph(spark, data_dir))


def spread_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer groups for unmapped accounts by propagating members' labels along repost edges."""
    membership = Capture(spark, data_dir).membership
    return spreading.propagate_groups(repost_graph(spark, data_dir), membership)


def handle_mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the @mention graph, resolving each handle to its owner as of the time of the post."""
    posts = Capture(spark, data_dir).posts(
        "created_at", "screen_name", "source_post_id"
    )
    return mentions.build_mention_graph(posts)
