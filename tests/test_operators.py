"""Test operator edge cases and invariants that the SQL comparison tests do not cover."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from grouplect.operators import (
    activity,
    cooccurrence,
    groups,
    keywords,
    relational,
    vocabulary,
)
from grouplect.operators.text import tokenize_posts
from grouplect.sources.capture import Capture
from tests.captures import sql_rows
from tests.helpers import at, make_posts_df, rows, make_df, make_targets_df


def test_frequency_threshold_counts_distinct_authors_and_is_inclusive(spark):
    posts = [(str(i), "hundred ninety" if i else "hundred") for i in range(100)]
    mentions = vocabulary.distinct_author_tokens(
        make_posts_df(spark, posts + [("1", "ninety ninety")] * 50)
    )
    assert Counter(rows(vocabulary.frequent_mentions(mentions), "token")) == {
        ("hundred",): 100
    }


def test_post_counts_are_sorted_by_group_id(spark, odd_capture):
    capture = Capture(spark, odd_capture)
    counts = groups.posts_per_group(
        capture.posts(), capture.membership, default_group=-1
    ).collect()
    assert [row.group_id for row in counts] == [-1, 0, 1, 2, 3]


def test_pages_have_bounded_size_and_reconstruct_full_index(spark, odd_capture):
    mentions = vocabulary.distinct_author_tokens(Capture(spark, odd_capture).posts())
    index = defaultdict(list)
    for token, _, user_ids, n_users in rows(
        vocabulary.token_user_pages(mentions, page_size=30)
    ):
        assert n_users == len(user_ids) <= 60
        index[token] += user_ids
    full_index = [(token, sorted(users), len(users)) for token, users in index.items()]
    assert full_index == sql_rows("token_user_index", odd_capture)


@pytest.mark.parametrize("n_more", [0, 3000])
def test_keywords_match_as_literal_substrings(spark, n_more):
    literals = '|a|ada|adams|Ada|a.a|a_a|%|é|😀|a b|e a| |!"'.split("|")
    pairs = [(f"target {word}", word) for word in literals] + [
        ("both", "ada"),
        ("both", "é"),
    ] * 2
    texts = [
        "",
        "Canada adaada",
        "a_a",
        "vote ada",
        "<a b>",
        "é😀 %",
        "http://x.example/Ada",
        '! "',
    ]
    targets = make_targets_df(
        spark, pairs + [("other", f"word{i}") for i in range(n_more)]
    )
    tokenized = tokenize_posts(
        make_posts_df(spark, [("u", text) for text in texts]).select("text")
    )

    tagged = keywords.with_matched_targets(tokenized, targets)
    tagged_rows = rows(tagged, "tokens", "target_names")
    assert len(tagged_rows) == len(texts)
    for tokens, names in tagged_rows:
        assert sorted(names) == sorted(
            {n for n, word in pairs for t in tokens if word in t}
        )

    tokens = tokenized.selectExpr("explode(tokens) AS token").distinct()
    expected = {
        (t, name, word) for (t,) in rows(tokens) for name, word in pairs if word in t
    }
    assert rows(keywords.with_keyword_matches(tokens, targets)) == sorted(expected)


def test_hashtag_pairs_in_long_posts_are_counted_once_per_user(spark):
    tags = [f"t{i:03}" for i in range(200)]
    posts = [
        (1, "a", tags),
        (2, "a", tags),
        (3, "b", tags[::-1] + ["alone"]),
        (4, "c", tags[:2]),
    ]
    df = make_df(spark, posts, "line_id BIGINT, user_id STRING, hashtags ARRAY<STRING>")
    actual = rows(cooccurrence.hashtag_pairs(df), "hashtag_a", "hashtag_b", "n_users")
    assert actual == [(a, b, 3 if b == "t001" else 2) for a, b in combinations(tags, 2)]


def test_merge_sessions_merges_nested_intervals(spark):
    intervals = [(0, 20000), (3000, 3001), (9000, 9000), (21800, 21800), (23601, 23601)]
    sessions = make_df(
        spark,
        [("u", at(start), at(end), 1) for start, end in intervals],
        "user_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, n_posts BIGINT",
    )
    assert rows(activity.merge_sessions(sessions)) == [
        ("u", at(0), at(21800), 4),
        ("u", at(23601), at(23601), 1),
    ]


def test_oversized_dimension_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(relational, "_MAX_AXIS_LENGTH", 3)
    assert (
        len(
            rows(
                relational.cross_join_dimension(
                    spark.range(2), spark.range(3).toDF("day")
                )
            )
        )
        == 6
    )
    with pytest.raises(Exception, match="Too many values of day"):
        relational.cross_join_dimension(
            spark.range(2), spark.range(4).toDF("day")
        ).collect()
