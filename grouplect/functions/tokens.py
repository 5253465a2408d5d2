"""Tokenization, token classification and case folding for social media text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    try_element_at,
    when,
)

# Regex character classes for word characters, digits, whitespace and emoticon parts.
_WORD = r"\p{L}\p{N}_"
_DIGIT = r"\p{Nd}"
_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
_EYES = r"[:;=8]"
_NOSE = r"[-oO*']"
_MOUTH = r"[()\[\]{}dDpP/:@|\\]"

# Token classes in order of precedence: at each position the first class that matches wins.
# Repetition is limited to character classes, so tokens of any length match without recursion.
TOKEN_CLASSES = {
    "phone": (
        rf"(?:\+?[01][-.{_SPACE}]*)?(?:\(?{_DIGIT}{{3}}[-.){_SPACE}]*)?"
        rf"{_DIGIT}{{3}}[-.{_SPACE}]*{_DIGIT}{{4}}"
    ),
    "url": r"[hH][tT][tT][pP][sS]?://[!$-_a-z]+",
    "emoticon": rf"[<>]?{_EYES}{_NOSE}?{_MOUTH}|{_MOUTH}{_NOSE}?{_EYES}[<>]?",
    "tag": r"<[^>]+>",
    "mention": rf"@[{_WORD}]+",
    "hashtag": rf"#+[{_WORD}][{_WORD}'-]*[{_WORD}]",
    "word": r"[A-Za-z][A-Za-z'_-]+[A-Za-z]",
    "number": rf"[+-]?{_DIGIT}+[,/.:-]{_DIGIT}+[+-]?",
    "run": rf"[{_WORD}]+",
    "ellipsis": rf"\.[.{_SPACE}]*\.",
    "other": rf"[^{_SPACE}]",
}

# Fast path: spaces and plain words make up most text, so handle them before trying each class.
# This is safe because no class can split a run of ASCII letters followed by one of these characters.
_PLAIN_WORD = r"\p{Alpha}+(?=[ .,!?])"

# Inside a run of #, the hashtag pattern has already failed and would fail again. Retrying it at
# every character would take quadratic time.
_INSIDE_HASH_RUN = "(?<=#)#"

_TOKEN = (
    f"(?! )(?:{'|'.join([_PLAIN_WORD, _INSIDE_HASH_RUN, *TOKEN_CLASSES.values()])})"
)

# Retrying the tag pattern at every < with no later > is also quadratic. Instead, the first unclosed
# tag consumes the rest of the text, which is then tokenized without the tag class.
_TOKEN_OR_UNCLOSED_TAG = "|".join(
    [_INSIDE_HASH_RUN, *(TOKEN_CLASSES | {"tag": "<[^>]+>?"}).values()]
)
_NON_TAG_TOKEN = "|".join(
    [_INSIDE_HASH_RUN, *(TOKEN_CLASSES | {"tag": "(?!)"}).values()]
)


def split_text(text: Column) -> Column:
    """Split text into an ordered array of tokens, preserving case."""

    def extract_all(source: Column, pattern: str) -> Column:
        return regexp_extract_all(source, lit(pattern), 0)

    # Rerunning the regex in this rare case is cheaper than a lambda, which would disable codegen.
    first_pass_tokens = extract_all(text, _TOKEN_OR_UNCLOSED_TAG)
    leading_tokens = F.slice(first_pass_tokens, 1, size(first_pass_tokens) - 1)
    last_token = try_element_at(first_pass_tokens, lit(-1))
    has_unclosed_tag = text.contains("<") & substring_index(text, ">", -1).contains("<")
    needs_second_pass = when(
        has_unclosed_tag, last_token.startswith("<") & ~last_token.contains(">")
    )
    two_pass_tokens = concat(leading_tokens, extract_all(last_token, _NON_TAG_TOKEN))
    return when(needs_second_pass, two_pass_tokens).otherwise(extract_all(text, _TOKEN))


def token_class(token: Column) -> Column:
    """Classify a token from ``split_text`` by the first class that fully matches it."""

    def matches_class(name: str) -> Column:
        return token.rlike(rf"\A(?:{TOKEN_CLASSES[name]})\z")

    # Check single characters and words first: they are the most common and match no earlier class.
    result = when(
        length(token) == 1, when(matches_class("run"), "run").otherwise("other")
    )
    for name in dict.fromkeys(["word", *TOKEN_CLASSES]):
        result = result.when(matches_class(name), name)
    return result


def lower_case(text: Column) -> Column:
    """Lowercase each code point independently, regardless of context or JVM locale.

    Full Unicode case mapping would turn İ into two code points and a word-final Σ into ς.
    Without a collation, Spark would apply locale-specific rules to non-ASCII text.
    """
    normalized = replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ"))
    unicode_lower = lower(collate(normalized, "UNICODE")).cast("string")
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        unicode_lower
    )


def fold_case(token: Column) -> Column:
    """Lowercase a token unless it contains a URL, since URL paths are case-sensitive."""
    contains_url = token.contains("://") & token.rlike(TOKEN_CLASSES["url"])
    return when(contains_url, token).otherwise(lower_case(token))


def can_lowercase_before_split(text: Column) -> Column:
    """Check whether lowercasing before tokenizing is equivalent to ``fold_case`` on each token.

    The token patterns are case-insensitive for ASCII, so this holds for ASCII text with no URL.
    """
    return (octet_length(text) == length(text)) & ~text.contains("://")
