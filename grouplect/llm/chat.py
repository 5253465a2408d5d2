"""Build training conversations from messages that quote each other, using native Spark operations.

Messages have ``conv_id``, an integer ``turn``, ``role`` and ``text``. A line's quote level is the
number of leading ``>`` markers. Lines in a fenced code block are never treated as quotes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    format_string,
    inline,
    lag,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from grouplect.functions.tokens import lower_case
from grouplect.llm.runtime import let, stored
from grouplect.operators.relational import skew_join, with_column_evaluated_once

# Format string for one message. The placeholders are its role and its content.
TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_PREFIX = r"\A[ \t>]*"
_ATTRIBUTION = r"(?m)^.*+(?<=\b(?:wrote|writes|said): {0,9})\n(?=\s*>)"
_SENTENCE_ENDS = ".!?。！？"

# Number of turns of a conversation that are sorted in one window partition.
_TURNS_PER_BLOCK = 256


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return each distinct message's ``id``, ``role``, ``content`` without quotes, and ``parent``.

    Quoted sentences and lines are matched to the earlier message in the conversation that first
    contained them, ignoring case, punctuation and line wrapping. The parent is the message that
    accounts for the most text at the shallowest matched level, with ties going to the later
    message. ``quote_level`` is that level. A message with no matched quote is treated as a reply
    to the previous one. ``n_quoted_lines`` counts the removed lines, excluding attribution lines
    such as "Ann wrote:".

    IDs are structs of ``conv_id``, ``turn`` and a hash that breaks ties within a turn.
    """
    parsed = stored(_parse_messages(messages), "messages")
    return _deduplicate_messages(parsed).join(_resolve_parents(parsed), "id")


def format_conversations(
    messages: DataFrame, template: str = TEMPLATE, part_messages: int = 128
) -> DataFrame:
    """Format reply chains, with quotes removed, as a ``messages`` array and a single ``text``.

    The replies found by ``link_quotations`` form a tree. A message's first reply continues its
    branch and each later reply starts a new one, so every message appears once, and directly
    follows its parent within a branch. A branch is identified by ``conv_id`` and ``first_turn``.
    Long branches are split into rows of up to ``part_messages`` messages, numbered by ``part``.
    Each element of ``messages`` has ``turn``, ``role``, ``content``, ``reply_to`` (the parent's
    turn) and ``quote_level``.

    Null text is treated as empty, a null role becomes "unknown", null turns sort first, and rows
    with a null ``conv_id`` form one conversation. Long texts are not truncated. Duplicate rows are
    removed, while distinct messages with the same turn are all kept, in a deterministic order.
    Empty input returns no rows, and other columns are ignored.
    """
    parsed = stored(_parse_messages(messages), "messages")
    parents = stored(_resolve_parents(parsed), "replies")
    entry = struct(
        "id.turn",
        "role",
        "content",
        col("parent.turn").alias("reply_to"),
        "quote_level",
    )
    sorted_entries = sort_array(collect_list(struct("place", entry.alias("entry"))))[
        "entry"
    ]
    formatted = transform(
        "messages", lambda m: format_string(template, m["role"], m["content"])
    )
    return (
        _deduplicate_messages(parsed)
        .join(parents.join(_compute_branch_positions(parents), "id"), "id")
        .groupBy("head", floor(col("place") / part_messages).alias("part"))
        .agg(
            count("*").alias("n_messages"),
            count("quote_level").alias("n_linked"),
            F.sum("n_quoted_lines").alias("n_quoted_lines"),
            sorted_entries.alias("messages"),
        )
        .select(
            "head.conv_id",
            col("head.turn").alias("first_turn"),
            "part",
            "n_messages",
            "n_linked",
            "n_quoted_lines",
            "messages",
            array_join(formatted, "").alias("text"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``id``, ``role``, ``content``, ``n_quoted_lines`` and ``quotes``."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    message_id = struct("conv_id", "turn", xxhash64(role, text).alias("tie"))
    keyed = messages.select(
        message_id.alias("id"), role.alias("role"), text.alias("text")
    )

    def parse_segment(segment: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            n_markers = regexp_count(regexp_extract(line, _QUOTE_PREFIX, 0), lit(">"))
            level = when(index % 2 == 0, n_markers).otherwise(0)
            return struct(level.alias("level"), line.alias("text"))

        return transform(split(segment, "\n"), parse_line)

    def extract_quotes(level: Column) -> Column:
        def mask_other_levels(line: Column) -> Column:
            return when(line["level"] == level, line["text"]).otherwise("")

        passages = _hash_passages(
            array_join(transform("lines", mask_other_levels), "\n")
        )
        return transform(passages, lambda passage: passage.withField("level", level))

    cleaned = regexp_replace(regexp_replace("text", r"\r\n?", "\n"), _ATTRIBUTION, "")
    segments = split(concat(lit("\n"), cleaned), "\n(?=```)")
    lines = flatten(transform(segments, parse_segment))
    unquoted_lines = F.filter("lines", lambda line: line["level"] == 0)["text"]
    levels = array_remove(array_distinct(col("lines")["level"]), 0)
    return with_column_evaluated_once(keyed, "lines", lines).select(
        "id",
        "role",
        btrim(array_join(unquoted_lines, "\n"), lit("\n")).alias("content"),
        (size("lines") - size(unquoted_lines)).alias("n_quoted_lines"),
        flatten(transform(levels, extract_quotes)).alias("quotes"),
    )


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate by ``id``. Duplicates collapse before the shuffle, which an ID join reuses."""
    return parsed.drop("quotes").dropDuplicates(["id"])


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``parent`` of each distinct ``id``, with ``quote_level`` if matched by a quote."""
    return (
        _find_previous_messages(parsed.select("id").distinct())
        .join(_match_quoted_parents(parsed), "id", "left")
        .select("id", coalesce("original", "previous").alias("parent"), "quote_level")
    )


def _match_quoted_parents(parsed: DataFrame) -> DataFrame:
    """Return ``id``, ``original`` and ``quote_level`` for messages that quote an earlier one."""
    quotes = parsed.select("id", inline("quotes"))
    first_occurrences = (
        parsed.select("id", inline(_hash_passages(col("content"))))
        .groupBy("passage", "id.conv_id")
        .agg(F.min("id").alias("original"))
    )
    rank_key = struct((-col("level")).alias("height"), "n_chars", "original")
    return (
        skew_join(quotes, first_occurrences.hint("merge"), "passage")
        .where("conv_id <=> id.conv_id AND original < id")
        .groupBy("id", "level", "original")
        .agg(F.sum("n_chars").alias("n_chars"))
        .groupBy("id")
        .agg(F.max(rank_key).alias("best"))
        .select("id", "best.original", (-col("best.height")).alias("quote_level"))
    )


def _hash_passages(text: Column) -> Column:
    """Hash the letters and digits of each sentence and line, and count them as ``n_chars``."""
    normalized = regexp_replace(
        lower_case(text), rf"[^\p{{L}}\p{{M}}\p{{N}}{_SENTENCE_ENDS}\n]+", ""
    )

    def split_passages(normalized: Column) -> Column:
        unwrapped = replace(replace(normalized, lit("\n\n"), lit(".")), lit("\n"))
        lines = split(regexp_replace(normalized, f"[{_SENTENCE_ENDS}]", ""), "\n")
        return array_remove(
            array_union(split(unwrapped, f"[{_SENTENCE_ENDS}]"), lines), ""
        )

    def hash_passage(passage: Column) -> Column:
        passage_hash = xxhash64("id.conv_id", passage).alias("passage")
        return struct(passage_hash, length(passage).alias("n_chars"))

    return transform(let(normalized, split_passages), hash_passage)


def _find_previous_messages(ids: DataFrame) -> DataFrame:
    """Pair each ``id`` with the ``previous`` one in its conversation, using per-block windows."""
    null_turn_bucket = when(col("id.turn").isNull(), shiftright("id.tie", 52))
    block = struct(
        "id.conv_id", expr(f"id.turn DIV {_TURNS_PER_BLOCK}"), null_turn_bucket
    )
    with_block = ids.withColumn("block", block)
    conversation_window = Window.partitionBy("block.conv_id").orderBy("block")
    previous_block_ends = (
        with_block.groupBy("block")
        .agg(F.max("id").alias("last"))
        .select("block", lag("last").over(conversation_window).alias("carried"))
    )
    previous_in_block = lag("id").over(Window.partitionBy("block").orderBy("id"))
    return with_block.join(previous_block_ends, "block").select(
        "id", coalesce(previous_in_block, "carried").alias("previous")
    )


def _compute_branch_positions(parents: DataFrame) -> DataFrame:
    """Find the branch ``head`` and position (``place``) of each ``id`` by pointer doubling.

    Each iteration doubles how far back a message points, so the number of iterations is
    logarithmic in the length of the longest branch, and no two unresolved messages point to the
    same one. A resolved message that nothing points to is not needed again, so short branches
    drop out early.
    """
    first_replies = (
        parents.dropna(subset="parent").groupBy("parent").agg(F.min("id").alias("id"))
    )
    pointers = stored(
        parents.select("id")
        .join(first_replies, "id", "left")
        .selectExpr(
            "id",
            "coalesce(parent, id) AS head",
            "bigint(parent IS NOT NULL) AS place",
            "parent IS NULL AS is_settled",
        ),
        "branches",
    )
    resolved = pointers.where("is_settled")
    while not (pending := pointers.where("NOT is_settled")).isEmpty():
        next_hops = pointers.toDF("head", "next_head", "distance", "arrives")
        endpoints = pending.join(next_hops, "head").selectExpr(
            "stack(2, id, next_head, place + distance, arrives, true, "
            "head, next_head, distance, arrives, false) AS (id, head, place, is_settled, has_moved)"
        )
        updated = stored(endpoints.where("has_moved OR is_settled"), "branches")
        pointers = updated.drop("has_moved")
        resolved = resolved.union(
            updated.where("has_moved AND is_settled").drop("has_moved")
        )
    return resolved.drop("is_settled")
