"""Build the repost graph and aggregate it by group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from grouplect.defaults import DEFAULT_GROUP
from grouplect.operators.groups import assign_groups
from grouplect.operators.relational import sum_by


def repost_graph(posts: DataFrame) -> DataFrame:
    """Return weighted edges from ``user_id`` to ``source_user_id``.

    ``weight`` is the number of distinct posts reposted. Self-reposts are excluded.
    """
    return (
        posts.where("source_post_id IS NOT NULL AND source_user_id != user_id")
        .groupBy("user_id", "source_user_id")
        .agg(count_distinct("source_post_id").alias("weight"))
    )


def aggregate_reposts_by_group(
    edges: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Aggregate repost edges by reposting group and source group.

    Returns the total ``weight``, the number of reposting users (``n_users``) and each pair's
    ``share`` of the reposting group's total weight.
    """
    source_groups = membership.selectExpr(
        "user_id AS source_user_id", "group_id AS source_group_id"
    )
    user_weights = sum_by(
        edges.join(source_groups, "source_user_id", "left")
        .fillna(default_group, "source_group_id")
        .drop("source_user_id"),
        ["user_id", "source_group_id"],
    )
    return (
        assign_groups(user_weights, membership, default_group)
        .groupBy("group_id", "source_group_id")
        .agg(F.sum("weight").alias("weight"), count("*").alias("n_users"))
        .withColumn(
            "share",
            col("weight") / F.sum("weight").over(Window.partitionBy("group_id")),
        )
    )
