"""Brute-force, single-machine reference implementations of logic that SQL cannot express."""

import json
import math
import re
from collections import Counter, defaultdict
from html.entities import name2codepoint

import regex

from grouplect.functions.tokens import TOKEN_CLASSES

_TOKEN_REGEX = regex.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in TOKEN_CLASSES.items())
)


def classify_line(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(record, dict) or not {"text", "id_str"} & set(record):
        return "message"
    user = record.get("user")
    has_author = isinstance(user, dict) and user.get("id_str") is not None
    return "post" if has_author and record.get("text") is not None else "incomplete"


def decode_entities(text):
    for digits in dict.fromkeys(re.findall("&#([0-9]+);", text)):
        if int(digits) < 0xD800 or 0xDFFF < int(digits) <= 0x10FFFF:
            text = text.replace(f"&#{digits};", chr(int(digits)))
    for name in dict.fromkeys(re.findall("&(?!amp;)([A-Za-z0-9_]+);", text)):
        if name in name2codepoint:
            text = text.replace(f"&{name};", chr(name2codepoint[name]))
        text = text.replace("&amp;", " and ")
    return text


def tokenize_with_classes(text):
    return [
        (match[0], match.lastgroup)
        for match in _TOKEN_REGEX.finditer(decode_entities(text))
    ]


def build_adjacency(edges):
    adjacency = defaultdict(Counter)
    for user, source, weight in edges:
        adjacency[user][source] += weight
        adjacency[source][user] += weight
    return adjacency


def page_rank(edges, iterations=20):
    users = set(build_adjacency(edges))
    out_weight = Counter()
    for user, _, weight in edges:
        out_weight[user] += weight
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(iterations):
        dangling_share = sum(
            scores[user] for user in users if not out_weight[user]
        ) / len(users)
        contributions = dict.fromkeys(users, dangling_share)
        for user, source, weight in edges:
            contributions[source] += scores[user] * weight / out_weight[user]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }
    return scores


def connected_components(edges):
    adjacency = build_adjacency(edges)
    component_by_user = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            user = stack.pop()
            if user not in component_by_user:
                component_by_user[user] = root
                stack += adjacency[user]
    return component_by_user


def propagate_labels(edges, membership):
    adjacency = build_adjacency(edges)
    labels, frontier, hops = (
        {},
        {user: membership[user] for user in adjacency if user in membership},
        0,
    )
    while frontier:
        labels |= {user: (group, hops) for user, group in frontier.items()}
        votes = defaultdict(Counter)
        for user in adjacency.keys() - labels.keys():
            for neighbor in adjacency[user].keys() & labels.keys():
                votes[user][labels[neighbor][0]] += adjacency[user][neighbor]
        frontier = {
            user: min(tally, key=lambda g: (-tally[g], g))
            for user, tally in votes.items()
        }
        hops += 1
    return {user: labels.get(user, (7, None)) for user in adjacency}


def modularity(edges, get_community):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight, community_degrees = 0, Counter()
    for user, source, weight in edges:
        internal_weight += weight * (get_community(user) == get_community(source))
        community_degrees[get_community(user)] += weight
        community_degrees[get_community(source)] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )


def find_frequent_tokens(vocabularies, min_users):
    user_counts = Counter(token for tokens in vocabularies.values() for token in tokens)
    return {token for token, n_users in user_counts.items() if n_users >= min_users}


def train_naive_bayes(vocabularies, training_labels, features):
    """Return a function that predicts a vocabulary's most likely group and its probability."""
    group_sizes = Counter(training_labels.values())
    token_counts = defaultdict(Counter)
    for user, group in training_labels.items():
        token_counts[group].update(vocabularies[user] & features)
    smoothed_totals = {
        group: token_counts[group].total() + len(features) for group in group_sizes
    }

    def predict(tokens):
        scores = {
            group: math.log(size)
            + math.fsum(
                math.log((token_counts[group][t] + 1) / smoothed_totals[group])
                for t in tokens & features
            )
            for group, size in sorted(group_sizes.items())
        }
        best_group = max(scores, key=lambda group: round(scores[group], 9))
        return best_group, 1 / sum(
            math.exp(score - scores[best_group]) for score in scores.values()
        )

    return predict


def jaccard(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)
