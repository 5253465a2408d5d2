"""Score documents with a variable-length n-gram language model trained on the corpus.

Texts are split on ASCII whitespace and ASCII-lowercased, and each gets one end-of-text token.
The vocabulary and the suffix tree built on it grow with the corpus, so they remain DataFrames that
each text's n-grams are joined to. Only the most common n-grams are broadcast to the executors.
N-grams are identified by 64-bit hashes, so two with colliding hashes would be counted as one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    zeroifnull,
)

from grouplect.llm.arrays import Texts, mix64, owners
from grouplect.llm.parcels import (
    RECORD_BUCKET_SCHEMA,
    to_binary_array,
    pack_records,
    unpacked,
)
from grouplect.llm.runtime import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    slice_by_bytes,
    stored,
)
from grouplect.llm.sequences import SequenceFilter, Tokens, combine_ngram_hashes
from grouplect.llm.suffix_tree import SuffixTree
from grouplect.operators.relational import get_shuffle_partitions
from grouplect.storage.scratch import release

# Additive smoothing applied to every token, plus one extra token for out-of-vocabulary words.
PSEUDO_COUNT = 0.1

# Number of tokens whose n-grams a task counts at a time.
_TOKENS_AT_ONCE = 1 << 20

# Number of n-grams that one task joins, counting both the text side and the model side.
_JOINED_AT_ONCE = 1 << 22

# Large joins run in up to this many passes, with only one pass's shuffle data on disk at a time.
_MAX_JOIN_PASSES = 4

# Score terms that each occurrence of an n-gram contributes to a text.
_TERM_TYPES = {"n_known": "int", "due": "double", "gain": "double", "depth": "int"}
_TERM_FIELDS = [
    (name, "<i4" if type_name == "int" else "<f8")
    for name, type_name in _TERM_TYPES.items()
]
_TERM_SUMS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in _TERM_TYPES)

_WORD_COUNT_DTYPE = np.dtype([("sequence", "<u8"), ("count", "<i4")])
_NGRAM_COUNT_DTYPE = np.dtype([("context", "<u8"), ("tail", "<u8"), ("count", "<i4")])
_ENTRY_DTYPE = np.dtype([("sequence", "<i8"), *_TERM_FIELDS])
_REQUEST_DTYPE = np.dtype([("sequence", "<i8"), ("row", "<i8")])
_RESPONSE_DTYPE = np.dtype([("row", "<i8"), *_TERM_FIELDS])

# A text's rare n-grams, which need a join, split into columns by hash modulo the maximum number of
# passes. Each pass reads only its own columns.
_RARE_NGRAM_COLUMNS = [f"others_{remainder}" for remainder in range(_MAX_JOIN_PASSES)]
_RARE_NGRAMS_SCHEMA = ", ".join(f"{name} BINARY" for name in _RARE_NGRAM_COLUMNS)

_PARTIAL_SCORES_SCHEMA = f"doc_id BIGINT, n_tokens BIGINT, {_TERM_SUMS_SCHEMA}, n_others BIGINT, {_RARE_NGRAMS_SCHEMA}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained variable-length n-gram model.

    ``terms`` holds the score terms, ``length`` and ``count`` of each n-gram (``sequence``). An
    n-gram has at most two rows, which are summed: one as a word or successor, and one as a state.
    ``contexts`` holds, per depth, each candidate ``context`` and its ``is_state`` flag.
    """

    terms: DataFrame
    contexts: list[DataFrame]
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, max_depth: int = 3, min_count: int = 3, prior_weight: float = 10.0
) -> LanguageModel:
    """Train a model on all tokens of all texts, with contexts of up to ``max_depth`` words.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    A context is retained if its divergence from its suffix outweighs the penalty for its
    parameters under the Bayesian information criterion.

    A null or empty text counts as one end-of-text token. Long texts are not truncated, and rows are
    not deduplicated. Empty input returns an empty model. Only the ``text`` column is read.
    """
    texts = docs.select("text")
    vocabulary = _build_vocabulary(texts)
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    count = col("count")
    levels = [vocabulary.where(count >= min_count)]
    for length in range(2, max_depth + 2):
        levels.append(_count_next_level(texts, levels[-1], length, min_count))

    probability = (count + PSEUDO_COUNT) / _smoothed_total(n_tokens, n_distinct)
    root = levels[0].withColumn("probability", probability)
    tree = SuffixTree.grow(root, levels[1:], math.log(n_tokens + 1) / 2, prior_weight)
    release(*levels)

    # Every word is first scored as unknown. `due` is the log10 correction for in-vocabulary words.
    unigram_terms = vocabulary.withColumns(
        {"length": lit(1), "n_known": lit(1), "due": log10(count / PSEUDO_COUNT + 1)}
    ).withColumns({"gain": lit(0.0), "depth": lit(0)})
    term_columns = [
        zeroifnull(name).cast(type_name).alias(name)
        for name, type_name in _TERM_TYPES.items()
    ]
    terms = stored(
        tree.gains(unigram_terms).select("sequence", "length", "count", *term_columns),
        "terms",
    )
    release(vocabulary, *tree.successors)
    return LanguageModel(terms, tree.contexts, n_tokens, n_distinct)


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_share: float = 1e-6
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its entire text.

    Each token is predicted from the longest state that ends immediately before it. The output also
    includes ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the score without
    context), ``perplexity`` and ``mean_depth`` (of the states used).

    N-grams that account for at least ``broadcast_share`` of the training tokens are broadcast, at
    most ``1 / broadcast_share`` of them per length. The rest are joined, with identical results.

    A null or empty text counts as one end-of-text token. Each row is scored independently, even if
    its ``doc_id`` is null or duplicated. Empty input returns no rows; other columns are ignored.
    """
    is_common = col("count") >= math.ceil(broadcast_share * model.n_tokens)
    lookups = [
        _build_lookup(model.terms, n, is_common)
        for n in range(1, len(model.contexts) + 2)
    ]
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(lookups)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    partial_scores = map_slices(
        texts,
        lambda batch: _score_batch(batch, broadcast_lookups.value),
        _PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )

    rare_sums = _join_rare_terms(partial_scores, model.terms.where(~is_common))
    rare_sums = rare_sums.select("row", struct(*_TERM_TYPES).alias("more"))
    unknown_log_prob = math.log10(
        PSEUDO_COUNT / _smoothed_total(model.n_tokens, model.n_distinct)
    )
    base_score = col("due") + col("n_tokens") * unknown_log_prob
    score = base_score + col("gain")
    return (
        partial_scores.join(rare_sums, "row", "left")
        .withColumns(
            {name: col(name) + zeroifnull(col("more")[name]) for name in _TERM_TYPES}
        )
        .select(
            "doc_id",
            "n_tokens",
            col("n_known").cast("bigint"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
            (col("depth") / col("n_tokens")).alias("mean_depth"),
        )
    )


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + PSEUDO_COUNT * (n_distinct + 1)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each token's ``sequence`` hash and ``count``. Each input split adds a hash bucket."""
    n_ranges = max(texts.rdd.getNumPartitions(), get_shuffle_partitions(texts))

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["text"])
        words, counts = np.unique(tokens.hashes(1)[tokens.ends(1)], return_counts=True)
        return pack_records(_WORD_COUNT_DTYPE, [words, counts], words, n_ranges)

    def merge_counts(parcels: pa.Table) -> Columns:
        words, counts = unpacked(_WORD_COUNT_DTYPE, parcels)
        codes, words = pd.factorize(words)
        return words.view(np.int64), np.bincount(codes, counts).astype(np.int64)

    schema = "sequence BIGINT, count BIGINT"
    partial_counts = map_slices(
        texts, count_tokens, RECORD_BUCKET_SCHEMA, max_bytes=8 << 20
    )
    return stored(
        map_groups(partial_counts, ["range"], merge_counts, schema), "vocabulary"
    )


def _count_next_level(
    texts: DataFrame, previous_level: DataFrame, length: int, min_count: int
) -> DataFrame:
    """Return the frequent n-grams one token longer than ``previous_level``, with full counts.

    An n-gram's prefix (``context``) and suffix (``tail``) must both be in ``previous_level``. Tasks
    pre-aggregate their counts and shuffle them as packed records.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        SequenceFilter.of(previous_level)
    )
    n_ranges = (
        previous_level.agg(F.sum("count")).first()[0] or 0
    ) // _TOKENS_AT_ONCE + 1

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens(batch["text"])
        hashes = tokens.hashes(length - 1)
        has_tail = broadcast_filter.value.may_hold(hashes)
        positions = np.flatnonzero(
            tokens.ends(length) & has_tail & np.roll(has_tail, 1)
        )
        ngrams, *fields = _sum_ngram_counts(hashes[positions - 1], hashes[positions])
        return pack_records(_NGRAM_COUNT_DTYPE, fields, ngrams, n_ranges)

    def merge_counts(parcels: pa.Table) -> Columns:
        *hashes, counts = _sum_ngram_counts(*unpacked(_NGRAM_COUNT_DTYPE, parcels))
        frequent = np.flatnonzero(counts >= min_count)
        return [values[frequent].astype(np.int64) for values in (*hashes, counts)]

    schema = "sequence BIGINT, context BIGINT, tail BIGINT, count BIGINT"
    partial_counts = map_slices(
        texts, count_ngrams, RECORD_BUCKET_SCHEMA, max_bytes=4 * _TOKENS_AT_ONCE
    )
    return stored(map_groups(partial_counts, ["range"], merge_counts, schema), "level")


def _sum_ngram_counts(
    contexts: np.ndarray, tails: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams with their contexts, tails and total counts."""
    codes, ngrams = pd.factorize(combine_ngram_hashes(contexts, tails))
    positions = np.empty(len(ngrams), np.int64)
    positions[codes] = np.arange(len(codes))
    return ngrams, contexts[positions], tails[positions], np.bincount(codes, counts)


@dataclass(frozen=True)
class _Entries:
    """Lookup table for a subset of n-grams. ``terms`` is keyed by index, without all-zero terms."""

    sequences: pd.Index
    terms: dict[int, np.ndarray]

    @classmethod
    def of(cls, ngrams: np.ndarray, *terms: np.ndarray) -> "_Entries":
        """Build the lookup table from model rows, summing the rows of each n-gram."""
        codes, distinct_ngrams = pd.factorize(ngrams)
        totals = {
            n: np.bincount(codes, values)
            for n, values in enumerate(terms)
            if values.any()
        }
        return cls(pd.Index(distinct_ngrams), totals)

    def add_to(
        self, totals: np.ndarray, rows: np.ndarray, ngrams: np.ndarray
    ) -> np.ndarray:
        """Add each n-gram's terms to its row's totals, and return a mask of the n-grams found."""
        indices = self.sequences.get_indexer(ngrams)
        is_found = indices >= 0
        rows = rows.compress(is_found)
        indices = indices.compress(is_found)
        for term, values in self.terms.items():
            totals[term] += np.bincount(rows, values[indices], totals.shape[1])
        return is_found


def _build_lookup(
    terms: DataFrame, length: int, is_common: Column
) -> tuple[SequenceFilter, _Entries]:
    """Build a filter of the rare n-grams and a lookup table of the common ones for one length."""
    level_terms = terms.where(col("length") == length)
    common_terms = (
        level_terms.where(is_common).select("sequence", *_TERM_TYPES).toArrow()
    )
    entries = _Entries.of(*[values.to_numpy() for values in common_terms.columns])
    return SequenceFilter.of(level_terms.where(~is_common)), entries


def _score_batch(
    batch: pa.RecordBatch, lookups: list[tuple[SequenceFilter, _Entries]]
) -> Columns:
    """Sum the terms of each text's common n-grams, and collect the rare ones that may have terms.

    An n-gram has terms only if its tail does, and is common only if its tail is. Each length is
    therefore looked up only at the positions that the previous length did not prune.
    """
    tokens = Tokens(batch["text"])
    totals = np.zeros((len(_TERM_TYPES), len(batch)))
    token_rows = owners(tokens.bounds)
    is_common, has_terms = np.ones((2, len(token_rows)), bool)
    rows, rare_ngrams = [], []
    for length, (rare_filter, common_entries) in enumerate(lookups, 1):
        hashes = tokens.hashes(length)
        has_terms &= tokens.ends(length)
        positions = np.flatnonzero(has_terms & is_common)
        is_common[positions] = common_entries.add_to(
            totals, token_rows[positions], hashes[positions].view(np.int64)
        )
        positions = np.flatnonzero(has_terms & ~is_common)
        has_terms[positions] = passes_filter = rare_filter.may_hold(hashes[positions])
        positions = positions.compress(passes_filter)
        rows.append(token_rows[positions])
        rare_ngrams.append(hashes[positions])
    rare_columns = _bucket_rare_ngrams(
        np.concatenate(rows), np.concatenate(rare_ngrams), len(batch)
    )
    return batch["doc_id"], np.diff(tokens.bounds) - 1, *totals, *rare_columns


def _bucket_rare_ngrams(
    rows: np.ndarray, rare_ngrams: np.ndarray, n_rows: int
) -> Columns:
    """Return each row's rare n-gram count, and one column of packed n-grams per hash remainder."""
    bucket_ids = (rare_ngrams % _MAX_JOIN_PASSES).view(np.int64) * n_rows + rows
    sizes = np.bincount(bucket_ids, minlength=_MAX_JOIN_PASSES * n_rows)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    packed = to_binary_array(rare_ngrams[order], sizes).cast(pa.binary())
    columns = [packed.slice(start, n_rows) for start in range(0, len(packed), n_rows)]
    return sizes.reshape(_MAX_JOIN_PASSES, n_rows).sum(axis=0), *columns


def _join_rare_terms(partial_scores: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum the terms of the rare n-grams for each ``row``.

    Each n-gram is joined in exactly one pass, and the per-pass sums are added in a fixed order.
    """
    n_ngrams = (partial_scores.agg(F.sum("n_others")).first()[0] or 0) + terms.count()
    n_tasks = n_ngrams // _JOINED_AT_ONCE + 1
    n_passes = min(n_tasks, _MAX_JOIN_PASSES)
    n_cores = partial_scores.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(math.ceil(n_tasks / n_passes), n_cores)
    pass_results = [
        _join_rare_terms_pass(
            partial_scores, terms, pass_id, n_passes, n_ranges
        ).withColumn("turn", lit(pass_id))
        for pass_id in range(n_passes)
    ]

    def sum_passes(name: str) -> Column:
        pass_sums = [
            F.max(when(col("turn") == pass_id, col(name)))
            for pass_id in range(n_passes)
        ]
        return sum(map(zeroifnull, pass_sums)).alias(name)

    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("row")
        .agg(*map(sum_passes, _TERM_TYPES))
    )


def _join_rare_terms_pass(
    partial_scores: DataFrame,
    terms: DataFrame,
    pass_id: int,
    n_passes: int,
    n_ranges: int,
) -> DataFrame:
    """Sum each row's terms over the rare n-grams whose hash remainder belongs to this pass.

    Each task holds the model entries for one hash bucket in memory and streams the texts' lookup
    requests against them.
    """

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            fields = [values.to_numpy() for values in batch.columns]
            yield pack_records(
                _ENTRY_DTYPE, fields, fields[0].view(np.uint64), n_ranges
            )

    def pack_requests(batch: pa.RecordBatch) -> Columns:
        packed_ngrams = Texts.of(batch["others"])
        ngrams = np.frombuffer(packed_ngrams.data, np.int64)
        rows = (
            batch["row"]
            .to_numpy()
            .repeat(np.diff(packed_ngrams.bounds) // ngrams.itemsize)
        )
        return pack_records(
            _REQUEST_DTYPE, [ngrams, rows], ngrams.view(np.uint64), n_ranges
        )

    pass_terms = terms.where(pmod("sequence", _MAX_JOIN_PASSES) % n_passes == pass_id)
    pass_terms = pass_terms.select("sequence", *_TERM_TYPES)
    pass_ngrams = partial_scores.select(
        "row", concat(*_RARE_NGRAM_COLUMNS[pass_id::n_passes]).alias("others")
    )
    # Coalesce because one pass's share of a split is too small to justify starting a Python task.
    entries = map_partitions(
        pass_terms.coalesce(n_ranges), pack_entries, RECORD_BUCKET_SCHEMA
    )
    requests = map_slices(
        pass_ngrams.coalesce(n_ranges),
        pack_requests,
        RECORD_BUCKET_SCHEMA,
        "others",
        8 << 20,
    )
    join_input = (
        entries.withColumn("is_question", lit(False))
        .union(requests.withColumn("is_question", lit(True)))
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("is_question")
    )
    responses = map_partitions(
        join_input,
        partial(_look_up_terms, n_ranges=n_ranges),
        f"{RECORD_BUCKET_SCHEMA}, origin INT",
    )
    responses = responses.repartitionById(n_ranges, "range")
    return stored(
        map_groups(
            responses, ["range"], _sum_responses, f"row BIGINT, {_TERM_SUMS_SCHEMA}"
        ),
        "joined",
    )


def _look_up_terms(
    batches: Iterator[pa.RecordBatch], n_ranges: int
) -> Iterator[Columns]:
    entry_chunks, entries = [], None
    for batch in batches:
        if entries is None:
            entry_chunks.append(
                unpacked(_ENTRY_DTYPE, batch.filter(pc.invert(batch["is_question"])))
            )
        requests = batch[len(batch) - batch["is_question"].true_count :]
        for request_slice in slice_by_bytes(requests["records"], 8 << 20):
            entries = entries or _Entries.of(*map(np.concatenate, zip(*entry_chunks)))
            ngrams, rows = unpacked(_REQUEST_DTYPE, requests[request_slice])
            codes, rows = pd.factorize(rows)
            totals = np.zeros((len(_TERM_TYPES), len(rows)))
            entries.add_to(totals, codes, ngrams)
            bucket_ids, records = pack_records(
                _RESPONSE_DTYPE, [rows, *totals], mix64(rows.view(np.uint64)), n_ranges
            )
            yield bucket_ids, records, pa.repeat(batch["range"][0], len(bucket_ids))


def _sum_responses(parcels: pa.Table) -> Columns:
    """Sum per row in ``origin`` order, so shuffle order cannot affect floating-point rounding."""
    rows, *terms = unpacked(_RESPONSE_DTYPE, parcels.sort_by("origin"))
    codes, rows = pd.factorize(rows)
    return rows, *[np.bincount(codes, values) for values in terms]
