"""Build and contract the undirected repost graph.

Undirected edge tables have ``node``, ``neighbour`` and ``weight`` columns and list every edge in
both directions. Label tables map each ``node`` to a ``label``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from grouplect.operators.relational import skew_join, sum_by


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions. Mutual reposts give parallel edges with additive weights."""
    both_directions = "stack(2, user_id, source_user_id, source_user_id, user_id) AS (node, neighbour)"
    return edges.selectExpr(both_directions, "weight")


def contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge nodes by label and sum the edge weights. Edges within a label become a self-loop."""
    for endpoint in ("node", "neighbour"):
        relabelled = edges.join(
            labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = relabelled.withColumn(endpoint, col("label")).drop("label")
    return sum_by(edges, ["node", "neighbour"])


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level node to its label at the last contraction level it reached.

    Later levels are smaller, so the joins run from last to first.
    """

    def compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
        label_mapping = later.selectExpr("node AS label", "label AS later_label")
        label = coalesce("later_label", "label").alias("label")
        return earlier.join(label_mapping, "label", "left").select("node", label)

    return reduce(compose_labels, reversed(levels))


def relabel_by_min_user_id(labels: DataFrame, output_col: str) -> DataFrame:
    """Return each ``user_id`` with its cluster's minimum user id (``output_col``) and ``size``."""
    clusters = labels.groupBy("label").agg(
        F.min("node").alias(output_col), count("*").alias("size")
    )
    return skew_join(labels, clusters, "label").selectExpr(
        "node AS user_id", output_col, "size"
    )
