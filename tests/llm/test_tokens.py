"""Test token counts and token shards against the reference tokenizer libraries."""

import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from grouplect.llm import queries, token_shards, tokenizer
from grouplect.llm.arrays import Texts
from grouplect.llm.token_counts import count_tokens, find_single_token_strings
from grouplect.llm.wavelet import Shard, WaveletMatrix
from tests.helpers import rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    tokenizer_path,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


@cache
def library_encoder(name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: model.encode(text or "")
    model = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    fragments = [
        *" \n  \t\r\xa0▁'",
        "the",
        "The",
        "s",
        ".",
        "é",
        "\u0301",
        "7",
        "語",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(rng, 30_000),
        "x" * 20_000,
        " " * 5000,
        "a",
        "a",
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_library(spark, texts, name):
    counts_df = count_tokens(make_documents_df(spark, texts), tokenizer_path(name))
    encode = library_encoder(name)
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        (i, len((text or "").encode()), len(encode(text)))
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splits_words_and_limits_fast_path_to_single_token_strings(spark, name):
    loaded_tokenizer = tokenizer.load_tokenizer(spark, tokenizer_path(name))
    encode = library_encoder(name)
    assert len(loaded_tokenizer.cut(Texts.from_bytes([b"one two three"])).starts) == 3
    single_token_strings = {
        text.decode()
        for text in find_single_token_strings(loaded_tokenizer).to_pylist()
    }
    vocabulary = loaded_tokenizer.vocabulary_strings()
    assert 10_000 < len(single_token_strings) < len(set(vocabulary))
    assert all(
        (len(encode(text)) == 1) == (text in single_token_strings)
        for text in vocabulary[::20]
    )


def test_skips_word_splitting_when_tokens_span_words(spark, tmp_path):
    vocabulary = {"x": 0, "y": 1, " ": 2, "x ": 3, "x y": 4}
    model = tokenizers.models.BPE(vocabulary, [("x", " "), ("x ", "y")])
    tokenizers.Tokenizer(model).save(f"{tmp_path}/spanning.json")
    counts_df = count_tokens(
        make_documents_df(spark, ["x y y"]), f"{tmp_path}/spanning.json"
    )
    assert rows(counts_df, "n_tokens") == [(3,)]


def test_full_cache_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_SLOTS", 64)
    loaded_tokenizer = tokenizer.load_tokenizer(
        spark, tokenizer_path(TOKENIZER_FILES[0])
    )
    rng = random.Random(1)
    stems = ["international" * 3, "1234567890" * 3, "\0" * 30]
    words = [
        stem[:size] + suffix
        for stem in stems
        for size in range(28)
        for suffix in ("a", "\0")
    ]
    for _ in range(30):
        sampled_words = rng.choices(words, k=50)
        merged = loaded_tokenizer.merge(
            Texts.from_bytes([" ".join(sampled_words).encode()]).words()
        )
        assert all(
            map(np.array_equal, merged, loaded_tokenizer.encode_each(sampled_words))
        )


def test_count_tokens_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = make_documents_df(spark, ["the qzxv the"]).withColumns(
        {"N_Tokens": lit("x"), "a.b": lit(1)}
    )
    counts_df = count_tokens(docs_df, tokenizer_path(TOKENIZER_FILES[0]))
    assert counts_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "n_bytes",
        "n_tokens",
        "n_whole_tokens",
    ]
    assert counts_df.first().n_whole_tokens == 2
    assert count_tokens(docs_df.limit(0), tokenizer_path(TOKENIZER_FILES[0])).isEmpty()


@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1), max_size=200),
    st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_plain_array(values, token_id):
    ids = np.array(values, np.uint32)
    serialized = Shard(
        [None, 7], np.array([0, 0, len(ids)]), WaveletMatrix.of(ids)
    ).to_bytes()
    shard = Shard.from_bytes(serialized)
    matrix = shard.matrix
    positions = np.arange(len(ids) + 1)
    assert shard.doc_ids == [None, 7]
    assert matrix.decode().tolist() == matrix.access(positions[:-1]).tolist() == values
    assert matrix.rank(token_id, positions).tolist() == [0, *np.cumsum(ids == token_id)]
    assert (
        matrix.occurrences(token_id).tolist()
        == np.flatnonzero(ids == token_id).tolist()
    )


def test_rejects_corrupt_shard():
    content = Shard(
        [1], np.array([0, 999]), WaveletMatrix.of(np.arange(999))
    ).to_bytes()
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])


def test_shards_round_trip_in_order_and_support_search(spark, texts, tmp_path):
    input_rows = [
        (None, "unnamed"),
        (-5, "the a"),
        (-5, "the b"),
        (-5, "the b"),
        *enumerate(texts),
    ]
    docs_df = (
        make_df(spark, input_rows[::-1], DOCUMENTS_SCHEMA)
        .withColumn("start", lit("x"))
        .repartition(3)
    )
    output_path = f"{tmp_path}/a corpus"
    name = TOKENIZER_FILES[2]
    token_shards.write_token_shards(
        docs_df, output_path, tokenizer_path(name), 1, shard_tokens=2000
    )

    encoded = [[*library_encoder(name)(text), 1] for _, text in input_rows]
    starts = list(accumulate(map(len, encoded), initial=0))
    assert rows(token_shards.read_token_shards(spark, output_path)) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(input_rows, starts, encoded)
    ]

    token_id = encoded[1][0]
    all_ids = [token for ids in encoded for token in ids]
    matching_docs = [
        (d, start, ids)
        for (d, _), start, ids in zip(input_rows, starts, encoded)
        if token_id in ids
    ]
    assert rows(token_shards.count_token(spark, output_path, token_id)) == [
        (doc_id, ids.count(token_id)) for doc_id, _, ids in matching_docs
    ]
    assert rows(token_shards.find_token(spark, output_path, token_id)) == [
        (d, pos, start + pos)
        for d, start, ids in matching_docs
        for pos, t in enumerate(ids)
        if t == token_id
    ]
    range_df = token_shards.read_token_range(spark, output_path, 1500, 6500)
    assert rows(range_df) == list(enumerate(all_ids))[1500:6500]
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(docs_df, output_path, tokenizer_path(name), 1)


def test_null_id_rows_are_distributed_across_tasks_and_stay_ordered(spark, tmp_path):
    rng, name = random.Random(4), TOKENIZER_FILES[2]
    shared_prefix_texts = [f"{'long ' * 20}{i}" for i in range(50)]
    sorted_texts = sorted(
        [*shared_prefix_texts, *(generate_prose(rng, 30) for _ in range(800))],
        key=str.encode,
    )
    docs_df = make_df(
        spark, [(None, text) for text in sorted_texts[::-1]], DOCUMENTS_SCHEMA
    ).repartition(3)
    token_shards.write_token_shards(
        docs_df, f"{tmp_path}/corpus", tokenizer_path(name), 1
    )

    assert (
        max(pq.read_table(f"{tmp_path}/corpus/index")["n_documents"].to_pylist()) < 250
    )
    actual = rows(
        token_shards.read_token_shards(spark, f"{tmp_path}/corpus"), "start", "ids"
    )
    assert [ids for _, ids in actual] == [
        np.array([*library_encoder(name)(text), 1], "<u4").tobytes()
        for text in sorted_texts
    ]


@pytest.mark.parametrize("corpus", ["sample_capture", "empty_corpus"])
def test_token_queries_match_reference_library(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    counts = [len(library_encoder(TOKENIZER_FILES[0])(doc["text"])) for doc in docs]
    assert rows(
        queries.token_counts(spark, corpus_dir), "doc_id", "n_tokens", "over_limit"
    ) == [(doc["doc_id"], n, n > 4096) for doc, n in zip(docs, counts)]
    encoded = [
        np.array([*library_encoder(TOKENIZER_FILES[2])(doc["text"]), 1], "<u4")
        for doc in docs
    ]
    assert rows(queries.sharded_tokens(spark, corpus_dir)) == [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(
            docs, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
