"""Tests for line- and document-level quality filters. All menus, notices and spam are synthetic."""

import random
import re

from pyspark.sql.functions import avg, col, lit

from grouplect.llm import quality, queries
from grouplect.llm.quality import QualityRules, assess_quality
from tests.helpers import rows, make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents_df, generate_prose

LINE_CASES = {
    "A plain sentence stays.": None,
    "“So does a quoted one!”": None,
    "One sentence ends. The next is cut of": None,
    "これは文です。": None,
    "We need 5% more, or x > y, as follows:": None,
    " \t": None,
    "A heading without an end": "punctuation",
    "buy### now$$$ cheap%%% pills.": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "Home | About us | Contact.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "Click HERE to see our terms of use.": "navigation",
    "© Example Ltd. All rights reserved.": "boilerplate",
    "The privacy policy was debated " + "on and " * 10 + "on.": None,
}


def test_classifies_each_line_by_first_failed_rule(spark):
    rules = ["punctuation", "navigation", "boilerplate"]
    assessed_df = assess_quality(
        make_documents_df(spark, [*LINE_CASES, "\n".join(LINE_CASES)])
    )
    *single_line_rows, multiline_row = rows(
        assessed_df, "doc_id", "clean_text", *[f"n_{rule}_lines" for rule in rules]
    )
    assert [row[2:] for row in single_line_rows] == [
        tuple(int(rule == failed_rule) for rule in rules)
        for failed_rule in LINE_CASES.values()
    ]
    assert multiline_row[1:] == (
        "\n".join(line for line in LINE_CASES if not LINE_CASES[line]),
        3,
        3,
        1,
    )


def test_rejects_document_when_removed_text_exceeds_threshold(spark):
    texts = [
        "kept on.\nabc",
        "kept on.\nabcd",
        "a b c. a b c. d e f g h i.",
        "a b c. a b c. d.",
    ]
    assessed_df = assess_quality(
        make_documents_df(spark, texts), QualityRules(min_words=3)
    )
    assert rows(assessed_df, "doc_id", "lost_chars", "base_failed", "kept") == [
        (0, 3, False, True),
        (1, 4, False, False),
        (2, 0, False, True),
        (3, 0, True, False),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(random.Random(1), 150_000)
    repetitive_text = "and again.\n" * 50_000
    input_rows = [(None, None), (1, ""), (1, ""), (2, long_text), (3, repetitive_text)]
    docs_df = make_df(spark, input_rows, DOCUMENTS_SCHEMA).withColumns(
        {"kept": lit("x"), "line": lit(7)}
    )
    assessed_df = assess_quality(docs_df)
    assert rows(
        assessed_df, "doc_id", "n_words", "n_dup_lines", "kept", "line", "clean_text"
    ) == [
        (None, 0, 0, False, 7, ""),
        *[(1, 0, 0, False, 7, "")] * 2,
        (2, 150_000, 0, True, 7, long_text),
        (3, 100_000, 49_999, False, 7, repetitive_text),
    ]
    assert assess_quality(docs_df.limit(0)).isEmpty()


def test_quality_report_matches_labels_without_python_udfs_or_shuffle(
    spark, sample_capture
):
    report_df = queries.quality_report(spark, sample_capture)
    assert not re.search(
        "Python|Arrow|Exchange", report_df._jdf.queryExecution().toString()
    )
    labels_df = queries.read_table(spark, sample_capture, "labels")
    labeled_df = report_df.where("NOT base_failed").join(labels_df, "doc_id")
    pass_rate_by_label = dict(
        rows(labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.1


def test_word_and_noise_counts_match_reference_regexes(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a!!??#=\t\n\v\f\r \x1c\x85\xa0\u2003", k=40))
        for _ in range(200)
    ]
    count_cols = [
        quality._count_matches("text", pattern)
        for pattern in (quality._WORD, quality._PUNCTUATION_NOISE)
    ]
    reference_patterns = [r"[^\x20\x09-\x0D]+", r"[#*$%&<>{}^~=]|!!|\?\?"]
    assert rows(make_documents_df(spark, texts), "doc_id", *count_cols) == [
        (i, *[len(re.findall(pattern, text)) for pattern in reference_patterns])
        for i, text in enumerate(texts)
    ]
