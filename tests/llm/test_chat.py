"""Tests for quotation linking and conversation formatting. All chat turns are synthetic."""

import re

from pyspark.sql.functions import col, explode, lit, posexplode, sequence, sort_array

from grouplect.llm import chat, queries
from grouplect.llm.chat import format_conversations, link_quotations
from grouplect.llm.runtime import stored
from tests.helpers import rows, make_df

MESSAGES_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

CODE_MESSAGE = "Try this:\n```\n>>> boil(egg)\n```\n  Done."

# Per turn: (text, content after quote removal or None if unchanged, parent turn, quote level).
THREAD_CASES = [
    ("How long do I boil an egg? It is for lunch.", None, None, None),
    ("> how long do i\r\n> boil an EGG\r\n\r\nSix minutes.", "Six minutes.", 0, 1),
    ("Bo wrote:\n> > It is for lunch.\n> Six minutes.\nToo soft!", "Too soft!", 1, 1),
    (">It is for lunch.\nbuy bread\nbuy salt", "buy bread\nbuy salt", 0, 1),
    (CODE_MESSAGE, None, 3, None),
    ("> A saying from elsewhere.\n> Not said yet.\nIndeed.", "Indeed.", 4, None),
    ("> A lost message.\n>> buy salt\nNot said yet.", "Not said yet.", 3, 2),
    ("> Too soft!\nNo.\n> How long do I boil an egg?\nTen.", "No.\nTen.", 0, 1),
    ("> Indeed.", "", 5, 1),
]


def make_thread_df(spark):
    turns = [
        (1, turn, "ab"[turn % 2], text) for turn, (text, *_) in enumerate(THREAD_CASES)
    ]
    return make_df(
        spark, [*turns[::-1], (0, 0, "a", "A saying from elsewhere.")], MESSAGES_SCHEMA
    )


def test_strips_quotes_and_resolves_parent_turn(spark):
    linked_df = link_quotations(make_thread_df(spark)).where("id.conv_id = 1")
    actual = rows(
        linked_df,
        "id.turn",
        "content",
        col("parent.turn").alias("parent"),
        "quote_level",
    )
    assert actual == [
        (turn, text if content is None else content, parent, level)
        for turn, (text, content, parent, level) in enumerate(THREAD_CASES)
    ]


def test_additional_replies_start_new_branches(spark):
    formatted_df = format_conversations(
        make_thread_df(spark), template="%s: %s\n"
    ).where("conv_id = 1")
    assert rows(formatted_df, "first_turn", "messages.turn", "messages.reply_to") == [
        (0, [0, 1, 2], [None, 0, 1]),
        (3, [3, 4, 5, 8], [0, 3, 4, 5]),
        (6, [6], [3]),
        (7, [7], [0]),
    ]
    text = formatted_df.where("first_turn = 0").first().text
    assert text == f"a: {THREAD_CASES[0][0]}\nb: Six minutes.\na: Too soft!\n"
    assert not re.search("Python|Arrow", formatted_df._jdf.queryExecution().toString())


def test_splits_long_conversation_into_parts(spark):
    turns = [7 * i - 300 for i in range(700)]
    messages_df = make_df(
        spark, [(1, turn, "a", "Ok.") for turn in turns], MESSAGES_SCHEMA
    )
    assert rows(
        format_conversations(messages_df, part_messages=300), "part", "messages.turn"
    ) == [(part, turns[300 * part : 300 * part + 300]) for part in range(3)]


def test_short_conversations_are_excluded_from_later_iterations(spark, monkeypatch):
    stored_calls = []

    def spy_stored(df, label):
        stored_calls.append((set(df.inputFiles()), stored(df, label)))
        return stored_calls[-1][1]

    monkeypatch.setattr(chat, "stored", spy_stored)
    lengths = [17, *[1, 2, 3, 4] * 50]
    turns = [
        (conv_id, turn, "a", "Ok.")
        for conv_id, n in enumerate(lengths)
        for turn in range(n)
    ]
    formatted_df = format_conversations(make_df(spark, turns, MESSAGES_SCHEMA))
    expected = [(conv_id, list(range(n))) for conv_id, n in enumerate(lengths)]
    assert rows(formatted_df, "conv_id", "messages.turn") == expected
    (_, previous_df), (last_input_files, _) = stored_calls[-2:]
    assert (
        last_input_files == set(previous_df.inputFiles()) and previous_df.count() == 17
    )


def test_deduplicates_messages_before_shuffling_text(spark):
    messages_df = make_thread_df(spark).withColumn(
        "repeat", explode(sequence(lit(1), lit(50)))
    )
    linked_df = link_quotations(messages_df)
    assert len(linked_df.collect()) == len(THREAD_CASES) + 1
    plan = linked_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Exchange hashpartitioning\(id#.*\n.*partial_first\(content", plan
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000 + "%s"
    input_rows = [
        (None, 1, None, None),
        (None, None, "a", long_text),
        *[(1, 0, "a", "x")] * 2,
    ]
    input_rows += [(1, 0, "a", "y"), (2, 0, "a", ">" * 50_000)]
    messages_df = make_df(spark, input_rows, MESSAGES_SCHEMA).withColumns(
        {"id": lit(1), "lines": lit(1)}
    )
    formatted_df = format_conversations(messages_df)
    assert rows(
        formatted_df, "conv_id", "messages.role", sort_array("messages.content")
    ) == [
        (None, ["a", "unknown"], ["", long_text]),
        (1, ["a", "a"], ["x", "y"]),
        (2, ["a"], [""]),
    ]
    assert format_conversations(messages_df.limit(0)).isEmpty()


def test_conversations_without_quotes_keep_their_order_and_text(spark, sample_capture):
    transcripts_df = queries.chat_transcripts(spark, sample_capture)
    entries_df = transcripts_df.select(
        "conv_id", posexplode("messages").alias("place", "entry")
    )
    input_rows = rows(queries.read_table(spark, sample_capture, "conversations"))
    assert (
        rows(entries_df, "conv_id", "place", "entry.role", "entry.content")
        == input_rows
    )
