"""Test HTML entity decoding and tokenization. Handles, URLs and phone numbers are fictitious."""

import random
from html.entities import name2codepoint

from grouplect.operators import text
from tests import brute_force
from tests.helpers import make_posts_df, rows

TOKENIZATION_CASES = {
    "RT @Bob: Vote #Debate!": ["rt", "@bob", ":", "vote", "#debate", "!"],
    "call +1 (800) 555-0199 now": ["call", "+1 (800) 555-0199", "now"],
    "1234567890123": ["12345678901", "23"],
    "See https://A.example/AbC, ok": ["see", "https://A.example/AbC,", "ok"],
    "http://a.example/c#Frag": ["http://a.example/c", "#frag"],
    "https://…": ["https", ":/", "/", "…"],
    ":D ;-) (:": [":d", ";-)", "(:"],
    "8:30 9:30": ["8:", "30", "9:30"],
    "<B>Hi</B>": ["<b>", "hi", "</b>"],
    "<A href=http://X.example>": ["<A href=http://X.example>"],
    "a < b and c > e": ["a", "< b and c >", "e"],
    "me@x.example": ["me", "@x", ".", "example"],
    "#a #ab ##it's": ["#", "a", "#ab", "##it's"],
    "Don't re-elect": ["don't", "re-elect"],
    "CAFÉ für abc123 ab123": ["caf", "é", "für", "abc", "123", "ab123"],
    "-3.14 1/2 1,000,000": ["-3.14", "1/2", "1,000", ",", "000"],
    "so... no . . . ok…": ["so", "...", "no", ". . .", "ok", "…"],
    "x &amp; y": ["x", "&", "amp", ";", "y"],
    "x &amp; y &gt; z": ["x", "and", "y", ">", "z"],
    "x &amp; &bogus;": ["x", "and", "&", "bogus", ";"],
    "&#65; &#8230; &#x41;": ["a", "…", "&", "#x41", ";"],
    "&#38;lt;": ["<"],
    "&#9999999;": ["&", "#9999999", ";"],
    "go😀😀": ["go", "😀", "😀"],
    "İZ ΛΟΓΟΣ ς": ["iz", "λογοσ", "ς"],
    "e\u0301 ½\xa0a\u3000b\u200b": ["e", "\u0301", "½", "a", "b", "\u200b"],
    " \n\t": [],
    "": [],
}

ENTITY_CASES = {
    "x&amp;y&gt;": "x and y>",
    "&amp;lt; &lt;": " and lt; <",
    "&apos; &GT;": "&apos; &GT;",
    "&#38;#60; &#60;": "< <",
    "&#60; &#38;#60;": "< &#60;",
    "&#0;&#00000000000000000065;&#65279;&#1114111;": "\0A\ufeff\U0010ffff",
    "&#55296;&#57343;&#1114112;&#99999999999999999999;": (
        "&#55296;&#57343;&#1114112;&#99999999999999999999;"
    ),
    "&#٣٨;": "&#٣٨;",
}


def make_posts_keyed_by_text(spark, texts):
    return make_posts_df(spark, [(raw_text, raw_text) for raw_text in texts])


def random_texts(fragments, count):
    rng = random.Random(3)
    return {"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)}


def test_tokenize_posts_returns_expected_tokens(spark):
    tokenized = text.tokenize_posts(make_posts_keyed_by_text(spark, TOKENIZATION_CASES))
    assert dict(rows(tokenized, "user_id", "tokens")) == TOKENIZATION_CASES


def test_case_can_be_preserved(spark):
    tokenized = text.tokenize_posts(
        make_posts_keyed_by_text(spark, ["Vote :D"]), preserve_case=True
    )
    assert rows(tokenized, "tokens") == [(["Vote", ":D"],)]


def test_case_folding_is_locale_independent(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        folded = rows(
            text.tokenize_posts(make_posts_keyed_by_text(spark, ["ÉI HI"])), "tokens"
        )
    finally:
        locale.setDefault(original_locale)
    assert folded == [(["éi", "hi"],)]


def test_long_tokens_are_not_split(spark):
    long_tokens = [
        "http://" + "a%2F" * 25000,
        "." * 100000,
        "ab-" * 30000 + "c",
        "<" + " " * 99999 + ">",
    ]
    tokenized = text.tokenize_posts(make_posts_keyed_by_text(spark, long_tokens))
    assert all(
        tokens == [raw_text]
        for raw_text, tokens in rows(tokenized, "user_id", "tokens")
    )


def test_long_runs_of_repeated_punctuation_do_not_stall_tokenizer(spark):
    tokenized = text.tokenize_posts(
        make_posts_keyed_by_text(spark, ["#" * 300000, "<" * 300000])
    )
    assert rows(tokenized.selectExpr("size(tokens)")) == [(300000,)] * 2


def test_tokens_and_classes_match_brute_force_on_random_text(spark):
    characters = "aDpoé_1580٣ .,!?:;=-+'*()<>@#/|\n\N{NO-BREAK SPACE}😀"
    texts = random_texts(
        [*characters, "  ", "word", "555", "0199", "http://", "&lt;"], 20000
    )
    texts |= random_texts(
        ["#", "##", "<", "<<", ">", ":", "(", "a", " ", "http://"], 10000
    )
    expected = [
        (raw_text, position, *token)
        for raw_text in texts
        for position, token in enumerate(brute_force.tokenize_with_classes(raw_text), 1)
    ]
    assert rows(
        text.split_tokens(make_posts_keyed_by_text(spark, texts)).drop("line_id")
    ) == sorted(expected)


def test_full_text_case_folding_matches_per_token_folding(spark):
    fragments = [
        *"aADdPpOoXÉ_18 .,:;=-'()<>@#/",
        "\N{KELVIN SIGN}",
        "İ",
        "Word",
        "HTTP://",
        "&#68;",
    ]
    posts = make_posts_keyed_by_text(spark, random_texts(fragments, 20000))
    folded_per_token = text.fold_token_case(
        text.tokenize_posts(posts, preserve_case=True)
    )
    assert rows(text.tokenize_posts(posts)) == rows(folded_per_token)


def test_many_unclosed_tags_are_tokenized_in_linear_time(spark):
    (tokens,) = text.tokenize_posts(
        make_posts_keyed_by_text(spark, ["<b>" + "< a" * 300_000])
    ).first()[2:]
    assert tokens == ["<b>", *["<", "a"] * 300_000]


def test_normalize_posts_decodes_html_entities(spark):
    named_entities = {
        f"&{name};": chr(codepoint)
        for name, codepoint in name2codepoint.items()
        if name != "amp"
    }
    expected = ENTITY_CASES | named_entities
    normalized = text.normalize_posts(make_posts_keyed_by_text(spark, expected))
    assert dict(rows(normalized, "user_id", "text")) == expected


def test_nested_entity_decoding_matches_brute_force(spark):
    fragments = [
        "&",
        "#",
        ";",
        "38",
        "amp",
        "lt",
        "&amp;",
        "&lt;",
        "&x;",
        "&#38;",
        "&#35;",
        "&#59;",
    ]
    texts = random_texts(fragments, 10000)
    normalized = text.normalize_posts(make_posts_keyed_by_text(spark, texts))
    expected = {raw_text: brute_force.decode_entities(raw_text) for raw_text in texts}
    assert dict(rows(normalized, "user_id", "text")) == expected


def test_token_rows_emits_one_null_marker_per_post(spark):
    posts = make_posts_df(spark, [("a", "Hi hi"), ("b", "")]).drop("line_id")
    assert rows(text.token_rows(posts, with_marker=True)) == [
        ("a", None),
        ("a", "hi"),
        ("a", "hi"),
        ("b", None),
    ]


def test_bigrams_do_not_span_posts(spark):
    posts = make_posts_df(spark, [("a", "one two!"), ("a", "three"), ("a", "")])
    assert rows(text.extract_bigrams(posts), "first_token", "second_token") == [
        ("one", "two"),
        ("two", "!"),
    ]
