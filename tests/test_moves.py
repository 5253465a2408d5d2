"""Test community detection moves on block-partitioned edges."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from grouplect.graph import moves
from grouplect.graph.moves import Move, TieBlocks, extract_labels
from grouplect.graph.ties import to_undirected_edges
from tests import brute_force
from tests.helpers import rows, measure_shuffle_write_rows, make_df


def test_step_shuffles_no_edges_and_is_independent_of_block_count(spark, monkeypatch):
    rng = random.Random(3)
    reposts = Counter(tuple(rng.sample(range(300), 2)) for _ in range(2000))
    edges = [(*endpoints, weight) for endpoints, weight in reposts.items()]
    schema = "user_id BIGINT, source_user_id BIGINT, weight BIGINT"
    undirected_edges = to_undirected_edges(make_df(spark, edges, schema))
    singleton_communities = (
        undirected_edges.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .selectExpr("*", "node AS label", "node AS rank", "xxhash64(node) AS lot")
    )

    def run_step(max_edges):
        monkeypatch.setattr(moves, "_MAX_TIES", max_edges)
        with TieBlocks.of(
            undirected_edges, singleton_communities, volume=4000
        ) as blocks:
            before = blocks.choices()
            move = Move(1.0, 0, before.leader)
            after, n_shuffled = measure_shuffle_write_rows(
                spark, lambda: blocks.choices(before, move)
            )
        assert 0 < n_shuffled <= 2 * blocks.n_blocks**2 <= 50
        assert after.modularity > before.modularity
        return dict(rows(extract_labels(after), "node", "label")), *after[1:]

    labels, modularity, *_ = five_block_result = run_step(800)
    assert five_block_result == run_step(4000)
    assert float(modularity) == pytest.approx(brute_force.modularity(edges, labels.get))


def test_hash_to_uniform_matches_spark_xxhash64(spark):
    uniform_col = xxhash64("id", lit("123")) / 2.0**64 + 0.5
    hashes, expected = zip(*rows(spark.range(100).select(xxhash64("id"), uniform_col)))
    assert tuple(moves._hash_to_uniform(np.array(hashes), 123)) == expected
