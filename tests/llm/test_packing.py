"""Test sequence packing against a brute-force best-fit-decreasing reference."""

import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql.functions import lit

from grouplect.llm.packing import pack_documents
from grouplect.llm.queries import packed_sequences
from tests.helpers import rows, make_df
from tests.llm.corpora import generate_prose

LENGTHS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster INT"


def random_lengths(n_docs, max_length):
    """Generate skewed document rows: about a third share one source and a fifth one cluster."""
    rng = random.Random(6)
    return [
        (
            doc_id,
            rng.randint(1, max_length),
            rng.choice(["hot", None, f"s{rng.randrange(9)}"]),
            rng.choice([0, None, *rng.sample(range(200), 3)]),
        )
        for doc_id in range(n_docs)
    ]


def test_assigns_each_chunk_to_best_fit_compatible_bin(spark):
    docs = random_lengths(600, 70)
    bins = []
    expected = []
    for doc_id, size, source, cluster in sorted(docs, key=lambda doc: -doc[1]):
        conflict_keys = {("source", source), ("cluster", cluster)} - {
            ("source", None),
            ("cluster", None),
        }
        candidate_bins = [
            b
            for b in bins
            if b["used"] + size <= 100 and not b["marks"] & conflict_keys
        ]
        if not candidate_bins:
            bins.append({"number": len(bins), "used": 0, "marks": set()})
        best_bin = max(candidate_bins or bins[-1:], key=lambda b: b["used"])
        expected.append((best_bin["number"], best_bin["used"], doc_id))
        best_bin["used"] += size
        best_bin["marks"] |= conflict_keys
    packed_df = pack_documents(make_df(spark, docs, LENGTHS_SCHEMA), 100)
    assert rows(packed_df, "bin_id", "bin_offset", "doc_id") == sorted(expected)


def test_pooled_packing_preserves_tokens_and_constraints_regardless_of_partitioning(
    spark,
):
    docs = [*random_lengths(3000, 130), (-1, 100_001, "hot", 0)]
    docs_df = make_df(spark, docs, LENGTHS_SCHEMA)
    packed_rows = rows(pack_documents(docs_df, 100, pool_pieces=500))
    assert packed_rows == rows(
        pack_documents(docs_df.repartition(7), 100, pool_pieces=500)
    )

    bins = defaultdict(list)
    chunks_by_doc = defaultdict(list)
    for bin_id, offset, doc_id, start, size, source, cluster in packed_rows:
        bins[bin_id].append((offset, size, source, cluster))
        chunks_by_doc[doc_id].append((start, size))
    for offsets, sizes, *conflict_keys in (
        zip(*bin_rows) for bin_rows in bins.values()
    ):
        assert list(offsets) == [0, *accumulate(sizes)][:-1] and sum(sizes) <= 100
        assert all(
            values.count(value) == 1
            for values in conflict_keys
            for value in values
            if value
        )
    for doc_id, length, *_ in docs:
        assert sorted(chunks_by_doc[doc_id]) == [
            (s, min(100, length - s)) for s in range(0, length, 100)
        ]
    single_pool_bins_df = (
        pack_documents(docs_df, 100, pool_pieces=10**6).select("bin_id").distinct()
    )
    assert len(bins) <= 1.02 * single_pool_bins_df.count()


def test_handles_edge_case_rows(spark):
    docs = [(None, 4, None, None), (1, None, None, None), (2, -3, None, None)]
    docs += [(3, 2, "a", 1)] * 2
    docs_df = make_df(spark, docs, LENGTHS_SCHEMA).withColumns(
        {"pool": lit("x"), "count": lit(9)}
    )
    assert rows(pack_documents(docs_df, 10), "doc_id", "bin_id", "n_tokens") == [
        (None, 0, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 2),
        (3, 1, 2),
    ]
    assert pack_documents(docs_df.limit(0), 10).isEmpty()


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    base_text = generate_prose(random.Random(3), 40)
    duplicates = [
        (1, base_text),
        (2, base_text.replace("a", "A")),
        (3, base_text.replace(" ", "  ")),
    ]
    duplicates += [
        (4, f"{base_text} more"),
        (4, f"{base_text} more"),
        (None, f"{base_text} again"),
    ]
    other_docs = [(5, "something else"), (6, ""), (7, "")]
    docs = [(*doc, f"source{i}") for i, doc in enumerate(duplicates + other_docs)]
    docs_df = make_df(spark, docs, "doc_id BIGINT, text STRING, source STRING")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    _, bin_ids = zip(*rows(packed_sequences(spark, str(tmp_path)), "source", "bin_id"))
    assert len(bin_ids) == len(docs)
    assert len(set(bin_ids[: len(duplicates)])) == len(set(bin_ids)) == len(duplicates)
    assert bin_ids[-1] != bin_ids[-2]
