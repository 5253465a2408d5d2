"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import random

from pyspark.sql.functions import col, lit

import corpus_pipeline
from grouplect.llm.queries import read_table
from grouplect.storage.scratch import materialize
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    write_corpus,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_text, page_body, original, prefix_a, prefix_b, short_text = (
        generate_prose(rng, 120) for _ in range(6)
    )
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 20_000)
    benchmark_items = [generate_prose(rng, 20), "qq " * 12 + "qq"]
    texts = [
        clean_text,
        f"Home | News | Shop\n{page_body}",
        generate_prose(rng, 120).replace(" ", "### "),
        original,
        apply_random_edits(rng, original, 1),
        f"{prefix_a}1{passage}",
        f"{prefix_b}2{passage}",
        passage,
        f"{short_text} {benchmark_items[0]}",
        f"{long_text} {benchmark_items[1]}.",
        *EDGE_CASE_TEXTS,
    ]
    corpus_dir = write_corpus(tmp_path, texts, benchmark_items)
    conflicting_columns = {
        name: lit("mine") for name in ("kept", "clean_text", "others", "n_tokens")
    }
    docs_df = read_table(spark, corpus_dir, "documents").withColumns(
        conflicting_columns
    )
    docs_df = docs_df.union(docs_df.where("doc_id = 0"))

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    doc_ids_by_stage = []
    for name, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    assert doc_ids_by_stage == [
        [0, 0, 1, 3, 4, 5, 6, 7, 8, 9],
        [0, 1, 3, 5, 6, 7, 8, 9],
        [0, 1, 3, 5, 6, 8, 9],
        [0, 1, 3, 5, 6, 9],
    ]
    expected_texts = [
        clean_text,
        page_body,
        original,
        f"{prefix_a}1",
        f"{prefix_b}2",
        f"{long_text} .",
    ]
    assert rows(docs_df, "doc_id", "text", "n_chars", "clean_text") == [
        (doc_id, text, len(text), "mine")
        for doc_id, text in zip(doc_ids_by_stage[-1], expected_texts)
    ]
    packed_rows = rows(pack(spark, docs_df, corpus_dir))
    assert sorted({row[2] for row in packed_rows}) == doc_ids_by_stage[-1]
    assert rows(corpus_pipeline.run(spark, corpus_dir)) == packed_rows


def test_downstream_stages_keep_null_and_empty_texts(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents").where(
        col("doc_id") < len(EDGE_CASE_TEXTS)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES[1:]
    assert all(
        rows(stage(spark, docs_df, odd_corpus)) == rows(docs_df)
        for _, stage in filter_stages
    )
    assert rows(pack(spark, docs_df, odd_corpus), "doc_id", "n_tokens")[:2] == [
        (0, 1),
        (1, 1),
    ]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
