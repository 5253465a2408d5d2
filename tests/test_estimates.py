"""Test approximate aggregations against exact counts."""

import math
from collections import defaultdict
from itertools import product

import pytest

from grouplect.plans import estimates
from tests.captures import sql_rows
from tests.helpers import rows


@pytest.fixture(params=["sample_capture", "odd_capture", "empty_capture"])
def capture(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_corpus_counts(spark, capture):
    group_by_user = dict(sql_rows("author_groups", capture))
    posts_by_scope = defaultdict(list, all=[])
    for _, user, tokens in sql_rows("tokenize_posts", capture):
        for scope in ("all", str(group_by_user[user])):
            posts_by_scope[scope].append((user, tokens))
    assert rows(estimates.approx_corpus_counts(spark, capture)) == [
        (
            scope,
            len(posts),
            approx_count(len({user for user, _ in posts})),
            approx_count(len({token for _, tokens in posts for token in tokens})),
        )
        for scope, posts in sorted(posts_by_scope.items())
    ]


def test_approx_frequent_tokens(spark, capture):
    exact = {
        token: n_users for token, n_users, _ in sql_rows("users_per_token", capture)
    }
    estimated = dict(rows(estimates.approx_frequent_tokens(spark, capture)))
    assert {token for token in exact if exact[token] >= 105} <= estimated.keys()
    assert all(
        100 <= n_users == approx_count(exact[token])
        for token, n_users in estimated.items()
    )


def test_approx_heavy_tokens(spark, capture):
    exact = {token: count for token, count, _ in sql_rows("token_occurrences", capture)}
    total = sum(exact.values())
    estimated = dict(rows(estimates.approx_heavy_tokens(spark, capture)))
    assert {
        token for token in exact if exact[token] > 0.001 * total
    } <= estimated.keys()
    for token, count in estimated.items():
        assert exact[token] >= 0.0005 * total >= abs(count - exact[token])


def test_approx_vocabulary_quantiles(spark, capture):
    group_by_user = dict(sql_rows("author_groups", capture))
    vocab_sizes = defaultdict(list)
    for user, _, n_tokens in sql_rows("user_vocabulary", capture):
        vocab_sizes[group_by_user[user]].append(n_tokens)
    quantiles = rows(estimates.approx_vocabulary_quantiles(spark, capture))

    assert [row[:2] for row in quantiles] == sorted(
        product(vocab_sizes, [25, 50, 75, 90, 99])
    )
    for group, pct, value in quantiles:
        n = len(vocab_sizes[group])
        assert value in vocab_sizes[group]
        assert (
            sum(size < value for size in vocab_sizes[group])
            <= n * (pct + 0.5) / 100 + 1
        )
        assert (
            sum(size <= value for size in vocab_sizes[group])
            >= n * (pct - 0.5) / 100 - 1
        )
