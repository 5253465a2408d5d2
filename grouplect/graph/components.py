"""Connected components by randomized contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, min_by, xxhash64

from grouplect.graph.ties import (
    contract_graph,
    resolve_final_labels,
    relabel_by_min_user_id,
    to_undirected_edges,
)
from grouplect.operators.relational import skew_join
from grouplect.storage.scratch import materialize, release

_HOPS_PER_LEVEL = 3


def find_repost_components(edges: DataFrame) -> DataFrame:
    """Return ``component_id`` (its minimum user ID) and component size for each user with an edge."""
    components = relabel_by_min_user_id(
        label_connected_components(to_undirected_edges(edges)), "component_id"
    )
    return components.withColumnRenamed("size", "component_size")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge a ``label`` that identifies its connected component.

    Nodes are contracted into the nearby node with the lowest hash until no edges remain. The graph
    shrinks geometrically, so even a long chain needs only a logarithmic number of levels.
    """
    edges = materialize(edges, "ties")
    levels = []
    for level in count():
        levels.append(
            materialize(_propagate_min_hash_labels(edges, seed=level), "leaders")
        )
        contracted = materialize(
            contract_graph(edges, levels[-1]).where("node != neighbour"), "ties"
        )
        release(edges)
        edges = contracted
        if edges.isEmpty():
            break
    labels = materialize(resolve_final_labels(levels), "labels")
    release(edges, *levels)
    return labels


def _propagate_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node within ``_HOPS_PER_LEVEL`` hops."""
    adjacency = edges.select("node", explode(array("node", "neighbour")).alias("via"))
    min_hash_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
    labels = (
        adjacency.withColumnRenamed("via", "label").groupBy("node").agg(min_hash_label)
    )
    for _ in range(_HOPS_PER_LEVEL - 1):
        candidate_labels = skew_join(adjacency, labels.toDF("via", "label"), "via")
        labels = candidate_labels.groupBy("node").agg(min_hash_label)
    return labels
