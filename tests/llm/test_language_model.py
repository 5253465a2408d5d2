"""Test the language model against a pure-Python reference implementation and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from grouplect.llm import language_model, queries, sequences
from grouplect.llm.language_model import score_documents, train_language_model
from tests.helpers import assert_same_rows, rows, measure_shuffle_write_rows, make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df


def tokens_of(text):
    return (b"", *(text or "").encode().lower().split(), b"")


def build_reference_model(texts, max_depth=3, min_count=3, prior_weight=10):
    """Train a reference n-gram model and return a function that computes P(word | history)."""
    ngram_counts = Counter(
        tokens[end - size : end]
        for tokens in map(tokens_of, texts)
        for end in range(2, len(tokens) + 1)
        for size in range(1, min(max_depth + 1, end) + 1)
    )
    unigram_counts = [n for ngram, n in ngram_counts.items() if len(ngram) == 1]
    successors = defaultdict(list)
    for ngram, n in ngram_counts.items():
        if len(ngram) > 1 and n >= min_count:
            successors[ngram[:-1]].append(ngram[-1])

    def empirical_prob(context, word):
        if context:
            return ngram_counts[*context, word] / ngram_counts[context]
        return (ngram_counts[word,] + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )

    def diverges_from_backoff(context):
        prob_pairs = [
            (empirical_prob(context, w), empirical_prob(context[1:], w))
            for w in successors[context]
        ]
        outcomes = [*prob_pairs, [1 - sum(probs) for probs in zip(*prob_pairs)]]
        kl_divergence = sum(p * math.log(p / q) for p, q in outcomes if p > 1e-12)
        return ngram_counts[context] * kl_divergence > math.log(
            sum(unigram_counts) + 1
        ) / 2 * len(prob_pairs)

    states = {
        c[start:]
        for c in list(successors)
        if diverges_from_backoff(c)
        for start in range(len(c))
    }

    def probability(history, word):
        if not history:
            return empirical_prob((), word)
        if history not in states:
            return probability(history[1:], word)
        if word in successors[history]:
            prior = prior_weight * probability(history[1:], word)
            return (ngram_counts[*history, word] + prior) / (
                ngram_counts[history] + prior_weight
            )
        remaining_mass, backoff_mass = (
            1 - sum(probability(h, w) for w in successors[history])
            for h in (history, history[1:])
        )
        return remaining_mass / backoff_mass * probability(history[1:], word)

    return probability


@pytest.fixture(scope="module")
def texts():
    """Generate texts in which the word after "of the" depends on the word before it."""
    rng = random.Random(5)
    phrases = [
        "King of the hill",
        "lord of the rings",
        "of",
        "the",
        "hill",
        "so so",
        "and",
    ]

    def random_phrase():
        return rng.choice([*phrases, f"rare{rng.randrange(300)}"])

    return [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(random_phrase() for _ in range(rng.randrange(25)))
            for _ in range(300)
        ],
    ]


def test_scores_match_reference_model(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_AT_ONCE", 1000)
    train_texts = texts[::2]
    model = train_language_model(make_documents_df(spark, train_texts).repartition(3))
    probability = build_reference_model(train_texts)

    def reference_score(tokens):
        histories = [tokens[max(i - 3, 0) : i] for i in range(1, len(tokens))]
        return sum(map(math.log10, map(probability, histories, tokens[1:])))

    assert_same_rows(
        rows(
            score_documents(make_documents_df(spark, texts), model), "doc_id", "score"
        ),
        [(i, reference_score(tokens_of(text))) for i, text in enumerate(texts)],
    )
    vocabulary = {word for text in train_texts for word in tokens_of(text)} | {
        b"unknown"
    }
    for history in [
        (b"",),
        (b"so",),
        (b"and", b"of", b"the"),
        (b"king", b"of", b"the"),
    ]:
        assert sum(probability(history, word) for word in vocabulary) == pytest.approx(
            1
        )
    assert probability((b"king", b"of", b"the"), b"hill") > 0.95
    assert len(model.contexts) == 3
    assert all(
        0 < contexts_df.where("is_state").count() < contexts_df.count()
        for contexts_df in model.contexts
    )


def test_join_scores_match_broadcast_scores_even_with_saturated_filters(
    spark, texts, monkeypatch
):
    docs_df = make_documents_df(spark, texts)
    model = train_language_model(docs_df.where("doc_id % 2 = 0"))
    broadcast_scores = rows(score_documents(docs_df, model, broadcast_share=0))
    assert_same_rows(
        rows(score_documents(docs_df, model, broadcast_share=0.01)), broadcast_scores
    )
    monkeypatch.setattr(sequences, "_MAX_CELLS", 1)
    assert_same_rows(
        rows(score_documents(docs_df, model, broadcast_share=1)), broadcast_scores
    )


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    model = train_language_model(
        make_documents_df(spark, ["a " * 100_000] * 31 + ["hong kong"] * 3)
    )
    scored_row = score_documents(make_documents_df(spark, ["hong kong"]), model).first()
    assert model.n_tokens > 3_000_000
    assert scored_row.mean_depth == 1
    assert scored_row.score > scored_row.base_score + 10


def test_contexts_improve_held_out_scores(spark, sample_capture):
    held_out_df = queries.language_scores(spark, sample_capture).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_edge_case_rows_and_empty_model(spark):
    input_rows = [(None, None), (1, "a b"), (1, "a b"), (2, "a " * 300_000)]
    docs_df = make_df(spark, input_rows, DOCUMENTS_SCHEMA).withColumns(
        {"row": lit(1), "word": lit("x")}
    )
    scored_df = score_documents(docs_df, train_language_model(docs_df))
    assert rows(scored_df, "doc_id", "n_tokens", "n_known") == [
        (None, 1, 1),
        *[(1, 3, 3)] * 2,
        (2, 300_001, 300_001),
    ]
    empty_model_scores_df = score_documents(
        docs_df, train_language_model(docs_df.limit(0))
    )
    assert rows(empty_model_scores_df, "n_known", "score") == [(0, 0.0)] * 4


def test_scoring_does_not_shuffle_a_row_per_token(spark):
    rng = random.Random(7)
    words = ["x" * size + suffix for size in range(40) for suffix in "ab\0"]
    docs_df = make_documents_df(
        spark, [" ".join(rng.choices(words, k=5000)) for _ in range(4)]
    )
    model = train_language_model(docs_df, max_depth=1)
    known_counts, n_shuffled = measure_shuffle_write_rows(
        spark,
        lambda: rows(score_documents(docs_df, model, broadcast_share=1), "n_known"),
    )
    assert model.n_distinct == len(words) + 1
    assert known_counts == [(5001,)] * 4 and 0 < n_shuffled < 10_000


def test_large_join_runs_in_batches_without_changing_scores(spark, texts, monkeypatch):
    docs_df = make_documents_df(spark, texts)
    model = train_language_model(docs_df, max_depth=1)
    expected = rows(score_documents(docs_df, model, broadcast_share=0))
    known_per_batch = []
    original_stored = language_model.stored

    def spy_stored(df, label):
        stored_df = original_stored(df, label)
        if label == "joined":
            known_per_batch.append(stored_df.agg(F.sum("n_known")).first()[0])
        return stored_df

    monkeypatch.setattr(language_model, "stored", spy_stored)
    monkeypatch.setattr(language_model, "_JOINED_AT_ONCE", 1000)
    assert_same_rows(rows(score_documents(docs_df, model, broadcast_share=1)), expected)
    assert max(known_per_batch) < sum(known_per_batch) == model.n_tokens


def test_training_does_not_shuffle_a_row_per_word(spark):
    docs_df = make_documents_df(
        spark,
        [" ".join(f"w{n}" for n in range(start, 20_000, 4)) for start in range(4)],
    )
    model, n_shuffled = measure_shuffle_write_rows(
        spark, lambda: train_language_model(docs_df, max_depth=1)
    )
    assert (model.n_tokens, model.n_distinct) == (20_004, 20_001)
    assert 0 < n_shuffled < 1000


def test_filter_built_in_chunks_has_no_false_negatives(spark, monkeypatch):
    sequences_df = spark.range(30_000).select(xxhash64("id").alias("sequence"))
    hashes = sequences_df.toArrow()["sequence"].to_numpy().view("u8")
    baseline_filter, n_shuffled = measure_shuffle_write_rows(
        spark, lambda: sequences.SequenceFilter.of(sequences_df)
    )
    assert 0 < n_shuffled < 1000
    assert (
        baseline_filter.may_hold(hashes).all()
        and baseline_filter.may_hold(~hashes).mean() < 0.02
    )
    monkeypatch.setattr(sequences, "_MARKED_AT_ONCE", 1000)
    assert (
        sequences.SequenceFilter.of(sequences_df).cells == baseline_filter.cells
    ).all()


@pytest.mark.parametrize("n_turns", [2, 3])
def test_small_batch_counts_still_join_every_sequence(
    spark, texts, monkeypatch, n_turns
):
    docs_df = make_documents_df(spark, texts)
    model = train_language_model(docs_df, max_depth=0)
    expected = rows(score_documents(docs_df, model, broadcast_share=0))
    n_sequences = model.n_tokens + model.n_distinct
    monkeypatch.setattr(language_model, "_JOINED_AT_ONCE", n_sequences // n_turns + 1)
    assert_same_rows(rows(score_documents(docs_df, model, broadcast_share=1)), expected)
