"""Test that token co-occurrence counts are exact without shuffling one row per pair."""

import random
from collections import Counter
from itertools import permutations

from grouplect.operators.cooccurrence import token_associations
from tests.helpers import make_posts_df, rows, measure_shuffle_write_rows


def test_rare_pairs_are_not_shuffled(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(1000)]
    posts = [["the", "a", *rng.sample(words, 100)] for _ in range(60)]
    posts_df = make_posts_df(
        spark, [(str(i), " ".join(post)) for i, post in enumerate(posts)]
    )
    actual, n_shuffled = measure_shuffle_write_rows(
        spark,
        lambda: rows(
            token_associations(posts_df, 1, 5, k=2000),
            "token",
            "other_token",
            "n_posts",
        ),
    )
    pair_counts = Counter(pair for post in posts for pair in permutations(post, 2))
    assert actual == sorted((*pair, n) for pair, n in pair_counts.items() if n >= 5)
    assert 0 < n_shuffled < len(pair_counts) / 8
