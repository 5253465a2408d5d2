"""Community detection using a parallel Louvain method (Blondel et al. 2008)."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from grouplect.graph.moves import ROUNDING_ERROR, Move, TieBlocks, extract_labels
from grouplect.graph.ties import (
    contract_graph,
    resolve_final_labels,
    relabel_by_min_user_id,
    to_undirected_edges,
)
from grouplect.storage.scratch import release, stored

# Maximum rounds of moves before each contraction. Any remaining are left to user-level refinement.
_MOVES_PER_LEVEL = 2


def repost_communities(edges: DataFrame) -> DataFrame:
    """Assign each user with an edge a ``community_id``: the minimum user ID in their community.

    Nodes move to the neighbouring community with the highest modularity gain, and communities are
    contracted into the nodes of the next level. A refinement phase then moves individual users to
    correct early assignments. The two phases alternate until moving a user or merging a community
    no longer improves modularity. Nodes only move to neighbouring communities, so no community
    spans two connected components. The result is deterministic.
    """
    user_edges = stored(to_undirected_edges(edges), "ties")
    volume = user_edges.agg(F.sum("weight")).first()[0] or 1
    users = stored(_assign_node_ids(user_edges), "users")
    node_id_mapping = users.selectExpr("user_id AS node", "node AS label")
    node_edges = stored(
        contract_graph(user_edges.fillna(0, "weight"), node_id_mapping), "ties"
    )
    release(user_edges)

    move_nodes = partial(
        _run_local_moves, users=users.drop("user_id"), volume=volume, seeds=count()
    )
    labels, community_edges = _init_singleton_labels(node_edges), node_edges.select("*")
    while levels := _build_community_levels(community_edges, move_nodes):
        merged_labels = resolve_final_labels(
            [level.select("node", "label") for level in [labels, *levels]]
        )
        refined_labels, _ = move_nodes(
            node_edges, merged_labels.join(labels.select("node", "strength"), "node")
        )
        release(labels, *levels)
        labels, community_edges = refined_labels, stored(
            contract_graph(node_edges, refined_labels), "ties"
        )
    user_labels = labels.join(users, "node").selectExpr("user_id AS node", "label")
    return relabel_by_min_user_id(user_labels, "community_id").drop("size")


def _assign_node_ids(ties: DataFrame) -> DataFrame:
    """Assign each user a ``rank`` in ID order and a numeric ``node`` ID in hash (``lot``) order."""
    return (
        ties.selectExpr("node AS user_id")
        .distinct()
        .orderBy("user_id")
        .withColumns(
            {"rank": monotonically_increasing_id(), "lot": xxhash64("user_id")}
        )
        .orderBy("lot", "user_id")
        .withColumn("node", monotonically_increasing_id())
    )


def _build_community_levels(
    ties: DataFrame, move_nodes: Callable[..., tuple[DataFrame, int]]
) -> list[DataFrame]:
    """Move and contract until convergence. Return the labels of each level and release ``ties``."""
    levels = []
    while True:
        labels, n_moves = move_nodes(
            ties, _init_singleton_labels(ties), max_moves=_MOVES_PER_LEVEL
        )
        if n_moves == 0:
            release(ties, labels)
            return levels
        levels.append(labels)
        previous_edges = ties
        ties = stored(contract_graph(ties, labels), "ties")
        release(previous_edges)


def _run_local_moves(
    ties: DataFrame,
    labels: DataFrame,
    users: DataFrame,
    volume: int,
    seeds: Iterator[int],
    max_moves=math.inf,
) -> tuple[DataFrame, int]:
    """Move nodes in parallel until convergence. Return the labels and the accepted round count.

    Simultaneous moves can cancel each other's gain or just swap labels. To limit this, a node is
    less likely to move to a smaller community than to a larger one, and a round that does not
    improve modularity is rolled back and retried at half the sampling rate. The node with the
    highest gain always moves, since that move alone is guaranteed to improve modularity.
    """
    with TieBlocks.of(ties, labels.join(users, "node"), volume) as blocks:
        current, sample_rate, n_moves = blocks.choices(), 1.0, 0
        while (
            current.top_gain > ROUNDING_ERROR
            and n_moves < max_moves
            and sample_rate > ROUNDING_ERROR
        ):
            trial = blocks.choices(
                current, Move(sample_rate, next(seeds), current.leader)
            )
            if trial.modularity > current.modularity:
                current, trial, n_moves = trial, current, n_moves + 1
            else:
                sample_rate /= 2
            release(trial.states)
    final_labels = stored(extract_labels(current), "labels")
    release(current.states)
    return final_labels, n_moves


def _init_singleton_labels(ties: DataFrame) -> DataFrame:
    strengths = ties.groupBy("node").agg(F.sum("weight").alias("strength"))
    return strengths.withColumn("label", col("node"))
