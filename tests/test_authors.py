"""Test that distinct author counts handle skew without shuffling one row per author and term."""

import pytest

from grouplect.operators import authors, content, targets, vocabulary
from tests.helpers import (
    make_membership_df,
    make_posts_df,
    rows,
    measure_shuffle_write_rows,
    make_targets_df,
)

WORDS = [f"w{i:02}" for i in range(50)]


@pytest.fixture
def posts(spark, monkeypatch):
    """Return posts from 400 authors and one high-volume bot, all using the same words."""
    monkeypatch.setattr(authors, "BUSY_POSTS", 5)
    users = [*map(str, range(400)), "0", "0", *["bot"] * 40]
    return make_posts_df(
        spark, [(u, " ".join([*WORDS, f"x{i}"])) for i, u in enumerate(users)]
    )


def test_only_skewed_authors_are_split_across_tasks(spark, posts):
    users = [
        user
        for user, _ in set(rows(authors.partition_by_author(posts), "user_id", "task"))
    ]
    assert len(users) - users.count("bot") == 400
    assert users.count("bot") >= min(2, spark.sparkContext.defaultParallelism)


def test_phrases_are_aggregated_within_author_partitions(spark, posts):
    ranked_df = content.top_phrases_per_group(
        posts, make_membership_df(spark, {"bot": 1}), k=1
    )
    actual, n_shuffled = measure_shuffle_write_rows(
        spark, lambda: rows(ranked_df.drop("popularity"))
    )
    assert actual == [(1, 1, "w00", "w01", 1, 401), (7, 1, "w00", "w01", 400, 401)]
    assert 0 < n_shuffled < 5000


def test_stored_author_tokens_are_shuffled_only_for_skewed_authors(spark, posts):
    actual, n_shuffled = measure_shuffle_write_rows(
        spark, lambda: rows(vocabulary.distinct_author_tokens(posts, stored=True))
    )
    assert actual == rows(vocabulary.distinct_author_tokens(posts))
    assert 0 < n_shuffled < 5000


def test_context_tokens_are_aggregated_within_author_partitions(spark, posts):
    targets_df = make_targets_df(spark, [("Ada", "w00")])
    tagged_df = targets.tag_posts(posts, targets_df)
    actual, n_shuffled = measure_shuffle_write_rows(
        spark, lambda: rows(targets.target_context_tokens(tagged_df, targets_df, k=1))
    )
    assert actual == [("Ada", 1, "w01", 401, 401, 0)]
    assert 0 < n_shuffled < 5000
