"""Test the physical plan properties that determine whether a query scales."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from grouplect.graph.ties import contract_graph
from grouplect.learning.tone import score_tone
from grouplect.operators.groups import assign_groups
from grouplect.operators.relational import salted_join, skew_join, collect_sorted_lists
from grouplect.plans.catalog import QUERIES
from grouplect.sources.capture import Capture

# Queries that use an intermediate result twice and rely on Spark's exchange reuse.
BRANCHING_QUERIES = [
    "approx_corpus_counts",
    "frequent_mentions",
    "membership_coverage",
    "token_user_pages",
    "top_tokens_overall",
]
LINEAR_QUERIES = [
    "original_top_tokens",
    "support_stability",
    "target_posts",
    "target_support",
    "target_tone_by_group",
    "token_occurrences",
    "top_phrases_per_group",
    "top_tokens_per_group",
    "trending_tokens",
]


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture(scope="module")
def plans(spark, odd_capture):
    names = BRANCHING_QUERIES + LINEAR_QUERIES
    with ThreadPoolExecutor(6) as pool:
        executed_plans = pool.map(
            lambda name: get_executed_plan(QUERIES[name](spark, odd_capture)), names
        )
        return dict(zip(names, executed_plans))


@pytest.fixture(scope="module")
def large_cluster(spark):
    """Return a session with lowered size thresholds, so small data gets cluster-scale plans."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.fixture(scope="module")
def skewed_posts(large_cluster):
    """Return posts skewed on user_id, with one author holding a third of the rows."""
    return large_cluster.range(90000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS user_id", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize("name", BRANCHING_QUERIES + LINEAR_QUERIES)
def test_input_is_scanned_parsed_and_tokenized_once(plans, name):
    final_plan = re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==(\n\1 .*)*", "", plans[name]
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*line_text", final_plan)) == 1
    assert final_plan.count("columnNameOfCorruptRecord") == 1
    assert final_plan.count(r"\p{Alpha}") <= 1


@pytest.mark.parametrize("name", BRANCHING_QUERIES + LINEAR_QUERIES)
def test_no_python_udfs_or_cartesian_products(plans, name):
    assert not re.search("Python|Cartesian|NestedLoop", plans[name])


def test_rank_limit_is_applied_before_shuffle(plans):
    assert re.search(r"WindowGroupLimit .*Partial", plans["top_tokens_per_group"])


def test_capture_with_enough_input_splits_is_not_shuffled(spark, odd_capture, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    lines = Capture(spark, odd_capture).lines.repartition(n_cores)
    lines.write.parquet(f"{tmp_path}/raw_lines.parquet")
    assert "Exchange" not in get_executed_plan(Capture(spark, str(tmp_path)).posts())


def test_assign_groups_splits_skewed_author_partition(large_cluster, skewed_posts):
    membership = large_cluster.range(9000).selectExpr(
        "string(id) AS user_id", "1 AS group_id"
    )
    labelled = (
        assign_groups(skewed_posts, membership).groupBy("group_id").agg(F.max("text"))
    )
    assert "skew=true" in get_executed_plan(labelled)


def test_skew_join_splits_partitions_between_aggregations_on_join_key(skewed_posts):
    joined = skew_join(skewed_posts, skewed_posts.groupBy("user_id").count(), "user_id")
    per_author = joined.groupBy("user_id", "count").agg(
        count("text").alias("n"), F.max("text")
    )
    mismatches = per_author.where("n != count")
    assert "skew=true" in get_executed_plan(mismatches)
    assert mismatches.isEmpty()


def test_salted_join_splits_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mentions = session.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "id AS token"
    )
    membership = session.range(100).selectExpr("id AS user_id", "1 AS group_id")
    joined = salted_join(mentions, membership, "user_id", spread_by="token", how="left")
    per_partition = joined.groupBy(spark_partition_id()).agg(
        count("*"), count("group_id")
    )
    _, sizes, n_labelled = zip(*per_partition.collect())
    assert (sum(sizes), sum(n_labelled)) == (9000, 3066) and max(sizes) < 1800


@pytest.mark.parametrize(
    "name", ["top_tokens_per_group", "target_support", "group_slice"]
)
def test_mentions_are_tokenized_after_join_and_shuffled_once(
    large_cluster, odd_capture, name
):
    plan = get_executed_plan(QUERIES[name](large_cluster, odd_capture))
    after_tokenization, before_tokenization = plan.split(r"\p{Alpha}")
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", after_tokenization))
        == 1
    )
    assert "SortMergeJoin" in before_tokenization and "= 0)" not in after_tokenization


def test_collect_sorted_lists_range_partitions_large_lists(skewed_posts):
    lists = collect_sorted_lists(skewed_posts, "user_id", "text")
    assert "rangepartitioning(user_id" in get_executed_plan(lists)
    (texts,) = [texts for _, texts, n_texts in lists.collect() if n_texts == 30000]
    assert texts == sorted(set(texts))


def test_contract_graph_splits_skewed_node_partition(large_cluster, skewed_posts):
    edges = skewed_posts.selectExpr(
        "user_id AS node", "text AS neighbour", "1 AS weight"
    )
    labels = large_cluster.range(9000).selectExpr(
        "explode(array(string(id), md5(string(id)))) AS node", "string(id % 7) AS label"
    )
    assert "skew=true" in get_executed_plan(contract_graph(edges, labels))


def test_score_tone_splits_skewed_token_partition(large_cluster, skewed_posts):
    examples = skewed_posts.selectExpr("text AS line_id", "array(user_id) AS tokens")
    model = large_cluster.range(9000).selectExpr(
        "string(id) AS token", "0.5 AS log_odds"
    )
    assert "skew=true" in get_executed_plan(
        score_tone(examples, model).agg(F.max("score"))
    )
