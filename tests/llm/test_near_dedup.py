"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from grouplect.llm.arrays import Texts
from grouplect.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from grouplect.llm.shingles import ShingleSets, required_band_count
from tests import brute_force
from tests.helpers import rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def make_shingles(text, n_words):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1))
    return {tuple(words[start : start + n_words]) for start in starts} - {()}


def brute_force_clusters(texts, n_words, threshold):
    shingle_sets = [make_shingles(text, n_words) for text in texts]
    edges = [
        (i, j, 1)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    component_ids = brute_force.connected_components(edges)
    return [
        (i, len(s), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, s in enumerate(shingle_sets)
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 0.85, block_shingles=2500)],
    ids=["whole groups", "split groups"],
)
def test_clusters_match_brute_force(spark, similarity):
    rng = random.Random(9)
    base_text = generate_prose(rng, 120)
    passage = generate_prose(rng, 90)
    long_text = generate_prose(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text.upper()] * 30,
        *[apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)],
        *[f"{passage} {generate_prose(rng, rng.randrange(1, 40))}" for _ in range(80)],
        *[make_numbered_words("chain", 6 * step, 6 * step + 100) for step in range(30)],
        *[make_numbered_words("tie", 0, end) for end in (19, 22)],
        *[make_numbered_words("five", 0, end) for end in (20, 24)],
        *[
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[: len(long_text) // 2],
        ],
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(
        texts, similarity.shingle_words, similarity.exact_threshold
    )
    assert (
        rows(find_near_duplicate_clusters(make_documents_df(spark, texts), similarity))
        == expected
    )


def test_spanning_links_match_brute_force_components_with_minimal_edges():
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randrange(12))) for _ in range(150)
    ]
    shingle_sets = ShingleSets.of(
        Texts.from_bytes([text.encode() for text in texts]), 1
    )
    edges = shingle_sets.spanning_links(np.arange(len(texts)), Fraction(4, 5))
    component_ids = brute_force.connected_components([(*edge, 1) for edge in edges])
    expected = brute_force_clusters(texts, 1, Fraction(4, 5))
    assert [component_ids.get(i, i) for i in range(len(texts))] == [
        row[2] for row in expected
    ]
    assert len(edges) == sum(not kept for *_, kept in expected)


def test_min_max_hashes_estimate_jaccard_and_lsh_bands_collide_at_expected_rate():
    paired_texts = [
        make_numbered_words(f"p{n}", s, s + 90).encode()
        for n in range(1000)
        for s in (0, 10)
    ]
    shingle_sets = ShingleSets.of(Texts.from_bytes(paired_texts), 1)
    signatures = shingle_sets.signatures(50)
    buckets = shingle_sets.buckets(40, 6)
    matches = signatures[::2] == signatures[1::2]
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    assert matches.mean(axis=1).var() < 1.15 * 0.8 * 0.2 / 100
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (1 - 0.8**6) ** required_band_count(0.8, 6, 1e-6) <= 1e-6


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    input_rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (5, None),
        (6, None),
    ]
    conflicting_columns = {
        name: lit(1) for name in ("kept", "component_id", "row", "n")
    }
    deduped_df = drop_near_duplicates(
        make_df(spark, input_rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_columns]
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        (2, "A  b"),
        (5, None),
        (6, None),
    ]
