"""Test the ML models against brute-force results, held-out data and synthetic ground truth."""

import math
import random
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from grouplect.learning import group_classifier, tone
from grouplect.learning.clustering import cluster_users
from grouplect.learning.token_vectors import (
    find_keyword_neighbours,
    build_token_vectors,
)
from grouplect.operators.vocabulary import distinct_author_tokens
from grouplect.sources.lookups import load_membership
from tests import brute_force
from tests.captures import sql_rows
from tests.helpers import (
    assert_same_rows,
    make_membership_df,
    make_posts_df,
    rows,
    make_targets_df,
)


@pytest.fixture(params=["sample_capture", "odd_capture"])
def capture(request):
    return request.getfixturevalue(request.param)


def load_vocabularies_and_members(capture):
    vocabularies = {
        user: set(tokens) for user, tokens, _ in sql_rows("user_vocabulary", capture)
    }
    membership = dict(sql_rows("load_membership", capture))
    return vocabularies, {
        user: membership[user] for user in vocabularies if user in membership
    }


def words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def test_classifier_handles_tied_scores_and_underflow(spark):
    left = " ".join(words("l", 600))
    right = " ".join(words("r", 600))
    posts = {
        "m1": left,
        "m2": right,
        "both": f"{left} {right}",
        "mute": "",
        "right": right,
    }.items()
    features = group_classifier.build_author_features(
        make_posts_df(spark, posts), make_membership_df(spark, {"m1": 2, "m2": 5})
    )
    model = group_classifier.train_group_model(features, min_users=1)
    assert_same_rows(
        rows(group_classifier.classify_unmapped_users(features, model)),
        [("both", 2, 0.5), ("mute", 2, 0.5), ("right", 5, 1.0)],
    )


def test_classifier_handles_empty_training_set(spark):
    posts = make_posts_df(spark, [("a", "word"), ("b", "word")])
    features = group_classifier.build_author_features(
        posts, make_membership_df(spark, {})
    )
    model = group_classifier.train_group_model(features, min_users=1)
    assert group_classifier.classify_unmapped_users(features, model).isEmpty()

    features = group_classifier.build_author_features(
        posts, make_membership_df(spark, {"a": 3})
    )
    assert rows(group_classifier.cross_validate_groups(features, min_users=1)) == [
        (3, 7, 1, 1.0)
    ]


def assert_clusters_are_tighter(assignments, vocabularies, features, members):
    users, clusters = zip(*assignments)
    vectors = np.array(
        [[token in vocabularies[u] for token in features] for u in users], float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        _, labels = np.unique(labels, return_inverse=True)
        centroids = [
            vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)
        ]
        distances = np.array(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        return distances[labels, np.arange(len(labels))], distances.min(axis=0)

    assigned_dist, nearest_dist = compute_centroid_distances(clusters)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (
        assigned_dist.sum()
        <= compute_centroid_distances([members.get(u, 7) for u in users])[0].sum()
    )
    assert len(set(zip(map(bytes, vectors), clusters))) == len(set(map(bytes, vectors)))


def test_clusters_are_as_tight_as_imbalanced_ground_truth_groups(spark):
    sizes = [1200, 900, 600, 400, 300, 300, 300]
    members = {
        f"{group}-{i}": group for group, size in enumerate(sizes) for i in range(size)
    }

    def check_clustering(seed):
        rng = random.Random(seed)
        vocabularies = {
            user: rng.sample(words(f"g{group}x", 10), 5) + rng.sample(words("s", 20), 4)
            for user, group in members.items()
        }
        posts = make_posts_df(
            spark, [(u, " ".join(tokens)) for u, tokens in vocabularies.items()]
        )
        features = sorted(set().union(*vocabularies.values()))
        assert_clusters_are_tighter(
            rows(cluster_users(posts)), vocabularies, features, members
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_clustering, range(3)))


def assert_good_lookalikes(matches, vocabularies, members):
    eligible = {
        user: tokens for user, tokens in vocabularies.items() if len(tokens) >= 10
    }
    member_vocabularies = [eligible[user] for user in eligible.keys() & members.keys()]
    max_similarity = {
        user: max(
            brute_force.jaccard(eligible[user], tokens)
            for tokens in member_vocabularies
        )
        for user in eligible.keys() - members.keys()
    }
    for user, member, group, similarity in matches:
        assert user in max_similarity and group == members[member]
        assert (
            0.5
            <= similarity
            == pytest.approx(brute_force.jaccard(eligible[user], eligible[member]))
        )
    matched_users = [user for user, *_ in matches]
    similar_users = {user for user in max_similarity if max_similarity[user] >= 0.7}
    assert len(matched_users) == len(set(matched_users))
    assert similar_users and len(similar_users - set(matched_users)) <= 0.05 * len(
        similar_users
    )
    assert {user for user in max_similarity if max_similarity[user] == 1} <= set(
        matched_users
    )


def test_tone_model_excludes_emoticons_from_features(spark):
    texts = [
        "sunny day :D",
        "sunny day :-(",
        "sunny day :) :(",
        "sunny day",
        "rain >:(",
        "",
    ]
    examples = tone.build_tone_examples(
        make_posts_df(spark, [("a", text) for text in texts])
    )
    scored = rows(tone.score_tone(examples, tone.train_tone_model(examples)))
    assert [label for _, label, _, _ in scored] == [1, 0, None, None, None, None]
    assert len({score for *_, score in scored[:4]}) == 1


def test_token_vectors_contain_normalized_positive_pmi(spark):
    rng = random.Random(4)
    vocabulary = words("w", 30)
    texts = [
        " ".join(rng.choices(vocabulary, range(30), k=rng.randrange(9)))
        for _ in range(200)
    ]
    pair_counts, token_counts = Counter(), Counter()
    for tokens in map(str.split, set(texts)):
        for i, token in enumerate(tokens):
            for context in tokens[max(i - 2, 0) : i] + tokens[i + 1 : i + 3]:
                pair_counts[token, context] += 1
                token_counts[token] += 1
    frequent = {token: n for token, n in token_counts.items() if n >= 40}
    vectors = defaultdict(dict)
    for (token, context), n in pair_counts.items():
        if token in frequent and context in frequent:
            lift = n / (
                frequent[token] * frequent[context] / sum(frequent.values()) + 1
            )
            if lift > 1:
                vectors[token][context] = math.log(lift)
    expected = [
        (token, context, weight / math.hypot(*vector.values()))
        for token, vector in vectors.items()
        for context, weight in vector.items()
    ]
    posts = make_posts_df(spark, [("u", text) for text in texts + texts[:50]])
    assert_same_rows(rows(build_token_vectors(posts)), expected)


def test_nickname_is_nearest_neighbour_of_keyword(spark):
    rng = random.Random(6)
    names = {"a": ["ada", "countess"], "b": ["bob", "builder"]}
    fillers = words("x", 9)
    texts = [
        " ".join(
            [
                *rng.sample(words(topic, 9), 2),
                rng.choice(names[topic]),
                rng.choice(fillers),
            ]
        )
        for topic in "ab" * 400
    ]
    vectors = build_token_vectors(make_posts_df(spark, [("u", text) for text in texts]))
    targets = make_targets_df(
        spark, [("Ada", "ada"), ("Ada", "ada"), ("Bob", "bob"), ("Cyd", "cyd")]
    )
    assert rows(find_keyword_neighbours(vectors, targets, k=1).drop("cosine")) == [
        ("Ada", "ada", 1, "countess"),
        ("Bob", "bob", 1, "builder"),
    ]
