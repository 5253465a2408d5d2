"""Propagate group membership through the repost graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from grouplect.defaults import DEFAULT_GROUP
from grouplect.graph.ties import to_undirected_edges
from grouplect.storage.scratch import materialize, release, create_scratch_folder


def propagate_groups(
    edges: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Return a ``group_id`` and the ``hops`` to the nearest member for each user with an edge.

    Runs a breadth-first search from all members. Each user gets the group with the highest total
    edge weight among their already assigned neighbours, breaking ties by lowest group id, and is
    never reassigned. Unreachable users get the default group and null hops.
    """
    spark = edges.sparkSession
    undirected_edges = materialize(to_undirected_edges(edges), "ties")
    frontier = members = membership.selectExpr(
        "user_id AS node", "group_id", "0 AS hops"
    )
    frontiers_path = create_scratch_folder(spark, "waves")
    reader = spark.read.schema(members.schema)
    unvisited_edges = undirected_edges.select("*")
    for hops in count(1):
        remaining_edges = materialize(
            unvisited_edges.join(frontier, "node", "left_anti"), "open-ties"
        )
        release(unvisited_edges)
        unvisited_edges = remaining_edges
        _expand_frontier(unvisited_edges, frontier, hops).write.parquet(
            f"{frontiers_path}/{hops}"
        )
        frontier = reader.parquet(f"{frontiers_path}/{hops}")
        if frontier.isEmpty():
            break
    release(unvisited_edges)

    assignments = members.union(
        reader.parquet(frontiers_path, recursiveFileLookup=True)
    )
    return (
        undirected_edges.select("node")
        .distinct()
        .join(assignments, "node", "left")
        .fillna(default_group, "group_id")
        .withColumnRenamed("node", "user_id")
    )


def _expand_frontier(
    unvisited_edges: DataFrame, frontier: DataFrame, hops: int
) -> DataFrame:
    """Assign each unvisited neighbour of the frontier the group with the highest total weight."""
    return (
        unvisited_edges.join(
            frontier.selectExpr("node AS neighbour", "group_id"), "neighbour"
        )
        .groupBy("node", "group_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(min_by("group_id", struct(-col("weight"), "group_id")).alias("group_id"))
        .withColumn("hops", lit(hops))
    )
