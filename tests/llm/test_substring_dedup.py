"""Test suffix arrays against naive sorting and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from grouplect.llm import queries, substring_dedup
from grouplect.llm.substring_dedup import remove_repeated_substrings
from grouplect.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.helpers import rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def assert_valid_suffix_and_lcp_arrays(text):
    text += b"\0"
    symbols = np.frombuffer(text, np.uint8).astype(np.int16)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp_lengths = compute_permuted_lcp(symbols, suffixes)
    for start, predecessor in enumerate(predecessors[:-1]):
        assert lcp_lengths[start] == len(
            commonprefix([text[start:], text[predecessor:]])
        )


@given(
    st.text("abc", max_size=80)
    | st.text("ab", min_size=1, max_size=6).map(lambda t: t * 9)
)
def test_suffix_array_of_short_texts(text):
    assert_valid_suffix_and_lcp_arrays(text.encode())


def test_suffix_array_with_large_buckets_and_deep_recursion():
    fibonacci = [b"\1", b"\1\2"]
    while len(fibonacci[-1]) < 1000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    noise = bytes(random.Random(0).choices(range(1, 6), k=3000))
    assert_valid_suffix_and_lcp_arrays(
        fibonacci[-1] + noise + b"\3" * 300 + noise[:500]
    )


def brute_force_dedup(texts, width):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[pos : pos + width]) for t in texts for pos in range(len(t) - width + 1)
    )
    for text in texts:
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if window_counts[hash(text[pos : pos + width])] > 1:
                removed_mask[pos : pos + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


@pytest.mark.parametrize(
    "width, shard_bytes",
    [(200, 1 << 20), (50, 1500)],
    ids=["roomy shards", "crowded anchors"],
)
def test_dedup_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(4)
    base_text = generate_prose(rng, 300)
    boilerplate = generate_prose(rng, 45)
    exact, short, left, right = (rng.randbytes(width).hex() for _ in range(4))
    texts = [
        *EDGE_CASE_TEXTS,
        *[apply_random_edits(rng, base_text, n) for n in (0, 3, 30)],
        *[
            f"{generate_prose(rng, 20)}{boilerplate[: rng.choice([30, 300])]}{generate_prose(rng, 20)}"
            for _ in range(90)
        ],
        *[
            f"<{exact[:width]}>",
            f"[{exact[:width]}]",
            f"<{short[1:width]}>",
            f"[{short[1:width]}]",
        ],
        *[left[1:width], right[1:width], left[1:width] + right[1:width]],
        *["k" * width, "m" * (width + 1), "ab" * 40_000, "é" * 300 + "è", "\0" * 500],
        generate_prose(rng, 15_000) + base_text[500:900],
    ]
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, texts).repartition(3), width, shard_bytes
    )
    expected = [
        (i, *result) for i, result in enumerate(brute_force_dedup(texts, width))
    ]
    assert rows(deduped_df, "doc_id", "removed_spans", "kept_bytes") == expected


def test_dedup_handles_edge_case_rows_and_split_multibyte_characters(spark):
    input_rows = [
        (None, "same text!"),
        (1, "twice over"),
        (1, "twice over"),
        (1, "same text?"),
    ]
    docs_df = make_df(
        spark,
        [*input_rows, (2, "x12345678é"), (3, "y12345678è"), (4, None)],
        DOCUMENTS_SCHEMA,
    )
    conflicting_columns = {
        name: lit("x") for name in ("key", "spans", "removed_spans", "clean_text")
    }
    deduped_df = remove_repeated_substrings(
        docs_df.withColumns(conflicting_columns), min_bytes=8
    )
    assert rows(
        deduped_df, "doc_id", "n_removed", "kept_bytes", "clean_text", "key"
    ) == [
        (None, 9, b"!", "!", "x"),
        (1, 9, b"?", "?", "x"),
        *[(1, 10, b"", "", "x")] * 2,
        (2, 9, b"x\xa9", "x", "x"),
        (3, 9, b"y\xa8", "y", "x"),
        (4, 0, b"", None, "x"),
    ]


@pytest.mark.parametrize("corpus", ["sample_capture", "empty_corpus"])
def test_repeated_substrings_query_matches_brute_force(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    sizes = [len((text or "").encode()) for text in docs["text"]]
    expected = brute_force_dedup(docs["text"], 200)
    assert rows(queries.repeated_substrings(spark, corpus_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(docs["doc_id"], sizes, expected)
    ]


def test_non_repeating_bytes_are_pruned_before_suffix_sorting(monkeypatch):
    rng, input_sizes = random.Random(1), []
    passage = rng.randbytes(60)
    texts = [
        rng.randbytes(500) + delimiter + passage + delimiter
        for delimiter in (b"a", b"b")
    ]
    shard = pa.Table.from_pylist(
        [
            {
                "key": {"high": 1, "low": low},
                "copies": 1,
                "n_bytes": len(text),
                "text": text,
            }
            for low, text in enumerate([*texts, rng.randbytes(500)])
        ]
    )

    def suffix_array_spy(symbols):
        input_sizes.append(len(symbols))
        return suffix_array(symbols)

    monkeypatch.setattr(substring_dedup, "suffix_array", suffix_array_spy)
    _, starts, ends = substring_dedup._search_shard(shard, 50)
    assert list(zip(starts, ends)) == [(501, 561)] * 2
    assert input_sizes == [2 * 61 + 1]
