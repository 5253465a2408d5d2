"""Test validation and parsing of raw lines. All lines, including corrupted ones, are synthetic."""

import random

from grouplect.operators import ingest
from tests import brute_force
from tests.helpers import at, make_lines_df, make_post_line, rows

LINE_KIND_CASES = {
    '{"text":"","user":{"id_str":"u"}}': "post",
    ' \t{"text":"a","user":{"id_str":"u"}} \t': "post",
    '{"text":"a","entities":5,"user":{"id_str":"u"}}': "post",
    '{"text":5,"user":{"id_str":7}}': "post",
    '{"text":"a","user":{"id_str":"u"},"_flawed":"x","_end":"x"}': "post",
    '{"text":"a","user":{"id_str":"u"}} x': "malformed",
    '{"text":"a","user":{"id_str":"u"}},': "malformed",
    '{"text":"a","user":{"id_str":"u"}}}': "malformed",
    '{"text":"a","user":{"id_str":"u"}},0]': "malformed",
    '{"text":"a","user":{"id_str":"u"}},"lang":"en"}': "malformed",
    '{"text":"a","user":{"id_str":"u"}}{"limit":{"track":1}}': "malformed",
    '{"text":"a","user":{"id_str":"u"}': "malformed",
    '{"text":"a","user":{"id_str":"u"},}': "malformed",
    '{"text":"a","x":NaN,"user":{"id_str":"u"}}': "malformed",
    '{"text":"a\tb","user":{"id_str":"u"}}': "malformed",
    '{"text":"a","user":{"id_str":"u"},"entities":{"urls":[\'a\']}}': "malformed",
    "{'text':'a','user':{'id_str':'u'}}": "malformed",
    "1,2": "malformed",
    " ": "malformed",
    None: "malformed",
    '[{"text":"a","user":{"id_str":"u"}}]': "message",
    '{"warning":{"text":"a"}}': "message",
    '{"Text":"a","user":{"id_str":"u"}}': "message",
    "{}": "message",
    "42": "message",
    "null": "message",
    '"text"': "message",
    '{"text":"a"}': "incomplete",
    '{"id_str":null}': "incomplete",
    '{"text":"a","user":"u"}': "incomplete",
    '{"text":"a","user":[{"id_str":"u"}]}': "incomplete",
    '{"text":"a","text":null,"user":{"id_str":"u"}}': "incomplete",
    '{"text":"a","user":{"id_str":"u"},"user":{}}': "incomplete",
    '{"text":"a","user":{"id_str":"u"},"user":5}': "incomplete",
    '{"text":"a","user":5,"user":{"id_str":"u"}}': "post",
    r'{"text":"a","user":"{\"id_str\":\"u\"}"}': "incomplete",
}


def classify_texts(spark, texts, fields=()):
    classified_df = ingest.classify_lines(make_lines_df(spark, texts), fields)
    return dict(rows(classified_df, "line_text", "kind"))


def test_classification_does_not_depend_on_selected_fields(spark):
    assert classify_texts(spark, LINE_KIND_CASES) == LINE_KIND_CASES
    assert (
        classify_texts(spark, LINE_KIND_CASES, list(ingest.POST_FIELDS))
        == LINE_KIND_CASES
    )


def test_classification_of_corrupted_lines_matches_strict_parser(spark):
    rng = random.Random(1)
    entities = {"hashtags": ["a", None], "n": [1.5]}
    valid_lines = [
        make_post_line("u", 'a "b"\n', "1", 0, ("2", "v"), entities=entities),
        '{"entities":{"hashtags":5,"urls":[[]]},"user":{"n":[true],"id_str":12},"text":"q"}',
        '{"retweeted_status":[{"a":1}],"text":"z","user":{"id_str":"u"}}',
    ]
    corrupted_lines = set()
    while len(corrupted_lines) < 20000:
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(line) + 1)
            end = start + rng.choice([0, 1, 1, rng.randrange(40)])
            line = line[:start] + rng.choice(["", *"{}[],:\"\\ x1'\t"]) + line[end:]
        corrupted_lines.add(line)
    expected = {line: brute_force.classify_line(line) for line in corrupted_lines}
    assert classify_texts(spark, corrupted_lines) == expected
    assert classify_texts(spark, corrupted_lines, list(ingest.POST_FIELDS)) == expected


def test_strings_are_decoded_and_otherwise_unchanged(spark):
    lines = [
        r'{"text":"a\/b \u00e9\ud83d\ude00\n&amp; ","user":{"id_str":"007"}}',
        '{"text":"first","text":"last","user":{"id_str":"a","id_str":"b"}}',
        '{"text":-5,"user":{"id_str":99999999999999999999}}',
    ]
    assert rows(
        ingest.parse_posts(make_lines_df(spark, lines)), "line_id", "user_id", "text"
    ) == [
        (0, "007", "a/b é😀\n&amp; "),
        (1, "b", "last"),
        (2, "99999999999999999999", "-5"),
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    entities = {"hashtags": "x", "urls": ["a", None, "a"]}
    lines = [
        make_post_line("u", "", "1", 0, ("s", "v"), entities=entities),
        make_post_line(
            "u", "", "2", retweeted_status={"user": 5, "id_str": "s"}, entities=[]
        ),
        '{"retweeted_status":"","entities":{"urls":["a"],"urls":{},"hashtags":["h"]},'
        + make_post_line("u")[1:],
    ]
    fields = [
        "post_id",
        "created_at",
        "source_post_id",
        "source_user_id",
        "hashtags",
        "urls",
    ]
    assert rows(
        ingest.parse_posts(make_lines_df(spark, lines), fields), "line_id", *fields
    ) == [
        (0, "1", at(0), "s", "v", [], ["a", "a"]),
        (1, "2", None, "s", None, [], []),
        (2, None, None, None, None, ["h"], []),
    ]


def test_parses_only_feed_timestamp_format(spark):
    timestamp_cases = {
        "Mon Mar 03 00:00:05 +0000 2025": at(5),
        "Fri Mar 02 19:00:00 -0500 2025": at(0),
        "Mon Mar 03 05:30:00 +0530 2025": at(0),
        "Mon Mar 03 00:00:00 -0000 2025": at(0),
        "Sat Feb 29 00:00:00 +0000 2025": None,
        "Mon Mar 03 24:00:00 +0000 2025": None,
        "Mon Mar 3 00:00:00 +0000 2025": None,
        "Mon MAR 03 00:00:00 +0000 2025": None,
        "Mon Mar 03 00:00:00 +0000 2025\n": None,
        "Mon Mar 03 00:00:00 +0000 0000": None,
        "2025-03-03T00:00:00Z": None,
        "": None,
    }
    lines_df = make_lines_df(
        spark, [make_post_line("u", text, created_at=text) for text in timestamp_cases]
    )
    posts_df = ingest.parse_posts(lines_df, ["text", "created_at"])
    assert dict(rows(posts_df, "text", "created_at")) == timestamp_cases


def test_deduplicate_posts_keeps_all_null_id_posts(spark):
    lines_df = make_lines_df(
        spark, [make_post_line("u", "", i) for i in ["1", None, "01", "1", None]]
    )
    posts_df = ingest.deduplicate_posts(ingest.parse_posts(lines_df, ["post_id"]))
    assert rows(posts_df, "line_id") == [(0,), (1,), (2,), (4,)]


def test_parses_only_well_formed_delete_notices(spark):
    lines = [
        '{"delete":{"status":{"id_str":"1"}}}',
        '{"delete":{"status":{"id_str":"1"}}}',
        '{"delete":{"status":{"id_str":2}}}',
        '{"delete":{"status":{"id_str":"3"}}} x',
        '{"delete":{"status":{"id_str":"4"}},"text":null}',
        '[{"delete":{"status":{"id_str":"5"}}}]',
        '{"delete":{"status":{}}}',
    ]
    assert rows(ingest.parse_delete_notices(make_lines_df(spark, lines))) == [
        ("1",),
        ("2",),
    ]


def test_recovers_missing_source_post_from_first_complete_copy(spark):
    def make_repost_line(user, post_id, text):
        source_post = {"id_str": post_id, "text": text, "user": {"id_str": "o"}}
        return make_post_line(user, retweeted_status=source_post)

    lines = [
        make_repost_line("a", "1", None),
        make_repost_line("b", "1", ""),
        make_repost_line("b", "1", "later"),
    ]
    lines += [
        make_repost_line("a", "2", "captured"),
        make_post_line("o", post_id="2"),
        make_repost_line("a", "3", None),
    ]
    posts_df = ingest.parse_posts(make_lines_df(spark, lines), list(ingest.POST_FIELDS))
    assert rows(ingest.recover_missing_source_posts(posts_df)) == [
        ("1", 1, "o", None, "", 2)
    ]
