"""Test that partition counts scale with feed size without changing query results."""

import random

import pytest

from grouplect.learning.group_classifier import build_author_features
from grouplect.operators import dealing
from grouplect.operators.relational import collect_sorted_lists
from grouplect.plans.catalog import QUERIES
from grouplect.sources.capture import Capture
from tests.helpers import (
    assert_same_rows,
    measure_max_shuffle_read,
    make_lines_df,
    make_membership_df,
    make_post_line,
    rows,
    make_targets_df,
)

N_AUTHORS, N_WORDS = 600, 60


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory):
    """Write a synthetic capture with one high-volume author and one author with no tokens."""
    capture_dir = tmp_path_factory.mktemp("feed")
    rng = random.Random(2)
    words = [first + second for first in "abcdefgh" for second in "ijklmnopqr"]
    users = [*map(str, range(N_AUTHORS)), *["0"] * 9]
    lines = [
        make_post_line(user, " ".join(rng.sample(words, N_WORDS)), second=0)
        for user in users
    ]
    for table_name, df in {
        "raw_lines": make_lines_df(
            spark, [*lines, make_post_line("wordless", second=0)]
        ),
        "membership": make_membership_df(
            spark, {str(user): user % 2 for user in range(400)}
        ),
        "targets": make_targets_df(spark, [("Ada", "a")]),
    }.items():
        df.write.parquet(f"{capture_dir}/{table_name}.parquet")
    return capture_dir


def treat_as_large(spark, table_dir, monkeypatch):
    n_bytes = sum(file.stat().st_size for file in table_dir.glob("*.parquet"))
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(dealing, "TASK_BYTES", n_bytes / 1.9 / n_cores)


def test_range_partition_count_scales_with_table_size(spark, capture, monkeypatch):
    treat_as_large(spark, capture / "membership.parquet", monkeypatch)
    membership_df = spark.read.parquet(f"{capture}/membership.parquet")
    lists_df = collect_sorted_lists(membership_df, "group_id", "user_id")
    plan = lists_df._jdf.queryExecution().executedPlan().toString()
    assert f"NULLS FIRST, {2 * spark.sparkContext.defaultParallelism})" in plan
    assert rows(lists_df) == [
        (n, sorted(map(str, range(n, 400, 2))), 200) for n in (0, 1)
    ]


@pytest.fixture
def one_partition(spark):
    """Return a session that runs every join and aggregation in one shuffle partition by default."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def assert_bounded_shuffle_read(spark, capture, monkeypatch, query):
    def run_query():
        return rows(query(spark, str(capture)))

    expected = run_query()
    n_bytes = sum(
        file.stat().st_size for file in capture.glob("raw_lines.parquet/*.parquet")
    )
    monkeypatch.setattr(
        dealing, "TASK_BYTES", n_bytes / 3 / spark.sparkContext.defaultParallelism
    )
    actual, max_shuffle_read = measure_max_shuffle_read(spark, run_query)
    assert_same_rows(actual, expected)
    assert actual and 0 < max_shuffle_read < 2 * N_AUTHORS * N_WORDS


def test_membership_join_has_bounded_shuffle_read(one_partition, capture, monkeypatch):
    def build_features(spark, capture_dir):
        feed = Capture(spark, capture_dir)
        return build_author_features(feed.posts(), feed.membership)

    assert_bounded_shuffle_read(one_partition, capture, monkeypatch, build_features)


def test_token_user_index_has_bounded_shuffle_read(one_partition, capture, monkeypatch):
    query = QUERIES["token_user_index"]
    assert_bounded_shuffle_read(one_partition, capture, monkeypatch, query)


def test_weekly_target_support_has_bounded_shuffle_read(
    one_partition, capture, monkeypatch
):
    query = QUERIES["weekly_target_support"]
    assert_bounded_shuffle_read(one_partition, capture, monkeypatch, query)
