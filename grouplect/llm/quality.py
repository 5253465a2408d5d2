"""Line-level and then document-level quality filtering, using only native Spark expressions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from grouplect.llm.runtime import let, with_struct_fields

# Java regex whitespace is ASCII-only: the space and the characters from tab to carriage return.
_WORD = r"\S++"
_SYMBOL = r"[#*$%&|<>]"

# Sentence-ending punctuation or a colon, followed by any closing quotes or brackets.
_SENTENCE_END = r"""[.!?:…؟۔।]["'”’»)\]]*+(?!\S)|[。！？]"""
# A symbol, "!!" or "??". One leading character class rejects non-matches faster than three
# alternatives would.
_PUNCTUATION_NOISE = r"[#*$%&<>{}^~=!?](?:(?<![!?])|(?<=!)!|(?<=\?)\?)"
_MENU_SEPARATOR = r"[|»›>•·](?= )"

PUNCTUATION = "punctuation"
NAVIGATION = "navigation"
BOILERPLATE = "boilerplate"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules. Phrases must be lowercase."""

    # Punctuation: a line needs a sentence ending and must not have too many symbols, "!!" or "??".
    max_noise_per_word: float = 0.5
    # Navigation: a line is a menu if it has enough separators and its entries are short on average.
    min_menu_separators: int = 2
    max_menu_entry_words: int = 3
    navigation_phrases: tuple[str, ...] = (
        "back to top",
        "click here",
        "next page",
        "previous page",
        "read more",
        "skip to content",
        "skip to main content",
    )
    # Boilerplate: site-wide notices that are not part of the content.
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    # Longer lines are exempt from the phrase rules, since they only mention the phrase in passing.
    max_notice_words: int = 20

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned ``text``, quality statistics and a ``kept`` flag to each document.

    Columns describing the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` (words covered by a
    repeated trigram) and ``base_failed`` (the text is too short or too repetitive).

    Columns describing line filtering: ``clean_text``, the number of lines removed by each rule,
    and ``lost_chars`` (word characters in the removed lines). If a line violates several rules,
    navigation takes precedence, then boilerplate. Blank lines are preserved. A document is kept
    unless it fails the base rules or loses more than ``max_lost_percent`` of its ``word_chars``.
    A value exactly at a threshold passes.

    A null or empty text has no words, is not kept, and gets an empty ``clean_text``. Long texts
    are not truncated. Each row is evaluated independently, including duplicates, so empty input
    returns no rows. Other columns pass through, including nulls, unless an output column of the
    same name replaces them.
    """
    text = coalesce(col("text"), lit(""))
    stats_df = with_struct_fields(
        docs,
        let(_extract_words(text), lambda words: _compute_text_statistics(text, words)),
    )
    classified_lines = transform(
        split(text, "\n"), lambda line: _classify_line(line, rules)
    )
    cleaned_df = with_struct_fields(
        stats_df, let(classified_lines, _summarize_line_filtering)
    )

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    exceeds_max_loss = 100 * col("lost_chars") > rules.max_lost_percent * col(
        "word_chars"
    )
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | exceeds_max_loss)}
    )


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the ``line`` and its ``fault``: the first rule it violates, or null."""

    def find_violation(n_words: Column) -> Column:
        def is_notice(phrases: tuple[str, ...]) -> Column:
            def contains_phrase(lower_line: Column) -> Column:
                return reduce(
                    lambda a, b: a | b, map(lower_line.contains, phrases), lit(False)
                )

            return (n_words <= rules.max_notice_words) & let(
                lower(line), contains_phrase
            )

        def is_menu(n_separators: Column) -> Column:
            is_dense = n_words - n_separators <= rules.max_menu_entry_words * (
                n_separators + 1
            )
            return (n_separators >= rules.min_menu_separators) & is_dense

        is_noisy = (
            _count_matches(line, _PUNCTUATION_NOISE)
            > rules.max_noise_per_word * n_words
        )
        return (
            when(n_words == 0, None)
            .when(let(_count_matches(line, _MENU_SEPARATOR), is_menu), NAVIGATION)
            .when(is_notice(rules.navigation_phrases), NAVIGATION)
            .when(is_notice(rules.boilerplate_phrases), BOILERPLATE)
            .when(~line.rlike(_SENTENCE_END) | is_noisy, PUNCTUATION)
        )

    return struct(
        line.alias("line"),
        let(_count_matches(line, _WORD), find_violation).alias("fault"),
    )


def _summarize_line_filtering(judged: Column) -> Column:
    def filter_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(judged, lambda entry: predicate(entry["fault"]))["line"]

    def count_violations(rule: str) -> Column:
        return size(filter_lines(lambda violation: violation == rule)).cast("bigint")

    removed_text = array_join(filter_lines(isnotnull), "\n")
    return struct(
        array_join(filter_lines(isnull), "\n").alias("clean_text"),
        *[
            count_violations(r).alias(f"n_{r}_lines")
            for r in (PUNCTUATION, NAVIGATION, BOILERPLATE)
        ],
        length(array_join(_extract_words(removed_text), ""))
        .cast("bigint")
        .alias("lost_chars"),
    )


def _compute_text_statistics(text: Column, words: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    stats = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_matches(text, _SYMBOL),
        "n_dup_lines": let(
            nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return struct(*[value.cast("bigint").alias(name) for name, value in stats.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent, which avoids quadratic comparisons. Integers sort much
    faster than strings, so only trigrams that share a hash are materialized as strings.
    """

    def build_sort_key(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return shiftleft(trigram_hash, 32).bitwiseOR(start)

    def find_candidate_starts(keys: Column) -> Column:
        indices = sequence(lit(1), size(keys) - 1)
        matches = F.filter(
            indices, lambda i: shiftright(keys[i].bitwiseXOR(keys[i - 1]), 32) == 0
        )
        matched_keys = flatten(
            transform(matches, lambda i: array(keys[i - 1], keys[i]))
        )
        return transform(
            array_distinct(matched_keys), lambda key: key.bitwiseAND(0xFFFFFFFF)
        )

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def get_positions(i: Column) -> Column:
            return sequence(trigrams[i]["start"], trigrams[i]["start"] + 2)

        indices = F.slice(transform(trigrams, lambda _, i: i), 2, size(trigrams))
        duplicates = F.filter(
            indices, lambda i: trigrams[i]["run"] == trigrams[i - 1]["run"]
        )
        covered = transform(
            duplicates, lambda i: concat(get_positions(i - 1), get_positions(i))
        )
        return size(array_distinct(flatten(covered)))

    keys = transform(sequence(lit(0), size(words) - 3), build_sort_key)
    starts = let(sort_array(keys), find_candidate_starts).cast("array<int>")
    return let(sort_array(transform(starts, build_trigram)), count_covered_words)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
