"""Capture dataset builders for the tests. All posts, users and malformed lines are synthetic."""

import random
from datetime import timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from grouplect.plans import sql
from tests.helpers import arrow_rows, at, make_post_line

_TEXT = pa.string()
SCHEMAS = {
    "raw_lines": {"line_id": pa.int64(), "file_path": _TEXT, "line_text": _TEXT},
    "membership": {"user_id": _TEXT, "group_id": pa.int32()},
    "membership_changes": {
        "user_id": _TEXT,
        "group_id": pa.int32(),
        "changed_at": pa.timestamp("us", "UTC"),
    },
    "manifest": {"listed_path": _TEXT},
    "targets": {"target_name": _TEXT, "keyword": _TEXT},
}

_FILE_PATHS = [
    "a b/ü.jsonl",
    "A b/ü.jsonl",
    "../up",
    "/abs/*.gz",
    "_hidden,{x}",
    "unlisted",
]
_COMMON_TOKENS = "the Vote ADA @TeamBob canada ! … :) :( &amp; İΣ 😀 ﬁ".split()
_RARE_TOKENS = (
    "&lt;b&gt;|&#8230;|https://X.example/Ada|(800) 555-0199|. . .|8:30|<|\n".split("|")
)
_LINKS = [
    "HTTP://A.example/x",
    "https://a.example:80",
    "https://Ü.example?",
    "http:///",
    "ftp://b",
]
_NON_POST_LINES = [
    None,
    "",
    " \t",
    '{"text":"cut of',
    '{"text":"a","user":{"id_str":"1"}} x',
    '{"limit":{"track":1}}',
    '{"id_str":"7"}',
    '{"text":null,"user":{"id_str":"1"}}',
    '{"id_str":"3","delete":{"status":{"id_str":"3"}}}',
    '{"delete":{"status":{"id_str":"4"}}} x',
    "42",
    "null",
]
_WEEK_SECONDS = 7 * 86400


def run_sql(query_name, capture_dir):
    """Run a query's reference SQL on a capture in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{capture_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def sql_rows(query_name, capture_dir):
    return arrow_rows(run_sql(query_name, capture_dir))


def write_table(path, table_name, records):
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in records], schema),
        path,
    )


def write_capture(capture_dir, **tables):
    """Write all capture tables, leaving unspecified ones empty, and return the directory path."""
    for name in SCHEMAS:
        write_table(capture_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(capture_dir)


def write_edge_case_capture(capture_dir):
    """Write a capture with ties, duplicates, nulls and skew (one user has a third of the posts)."""
    rng = random.Random(7)
    users = ["", "007", "ü", "99999999999999999999", *map(str, range(400))]
    line_ids = sorted(rng.sample(range(-5000, 5000), 2999)) + [2**62]
    changed_users = ["7", "new", *users[:60]]
    new_groups = [None, 0, 1, 5]
    timestamps = [
        None,
        at(-1),
        at(0),
        at(1800.5),
        at(1801),
        at(86400),
        at(_WEEK_SECONDS),
    ]
    changes = [
        (rng.choice(changed_users), rng.choice(new_groups), rng.choice(timestamps))
        for _ in range(200)
    ]
    return write_capture(
        capture_dir,
        raw_lines=[
            (i, rng.choice(_FILE_PATHS), _random_edge_case_line(rng, users))
            for i in line_ids
        ],
        membership=[("silent", 6), *[(u, i % 4) for i, u in enumerate(users) if i % 3]],
        membership_changes=changes,
        manifest=[
            (p,)
            for p in ["", " ", "no lines", f"\t{_FILE_PATHS[0]} \r", *_FILE_PATHS[:-1]]
        ],
        targets=[
            ("Ada", "ada"),
            ("Ada", "ada"),
            ("Bob", "bob"),
            ("Both", "ada"),
            ("Both", "@teambob"),
            ("Capitals", "Ada"),
            ("Nobody", "v.te"),
            ("Spanning", "the vote"),
            ("Émoji", "😀"),
        ],
    )


def _random_edge_case_line(rng, users):
    if rng.random() < 0.05:
        return rng.choice(_NON_POST_LINES)
    if rng.random() < 0.03:
        return f'{{"delete":{{"status":{{"id_str":"{rng.randrange(4000)}"}}}}}}'
    user_id = "7" if rng.random() < 1 / 3 else rng.choice(users)
    words = rng.choices(_COMMON_TOKENS, k=rng.choice([0, 1, 6, 12])) + rng.sample(
        _RARE_TOKENS, rng.randrange(2)
    )
    base_seconds = rng.choice(
        [-8 * 86400, 0, 0, 86400, _WEEK_SECONDS - 1800, _WEEK_SECONDS]
    )
    timestamp = at(
        base_seconds + rng.choice([0, 1800, 1801, 3600, 3601, rng.randrange(86400)])
    )
    tz = timezone(timedelta(minutes=rng.choice([0, -300, 330])))
    timestamp_str = timestamp.astimezone(tz).strftime("%a %b %d %H:%M:%S %z %Y")
    source = (
        rng.choice([None, "1", "1", str(rng.randrange(99))]),
        rng.choice([None, *users[:30]]),
    )
    entities = {
        "hashtags": rng.choices(
            ["Vote", "vote", "İΣ", "", None, f"t{rng.randrange(900)}"], k=3
        ),
        "urls": rng.choices([None, *_LINKS], k=2),
    }
    return make_post_line(
        user_id,
        " ".join(words),
        post_id=rng.choice([None, "1", *[str(rng.randrange(4000))] * 18]),
        source=source if rng.random() < 0.3 else None,
        created_at=rng.choice(
            [None, "soon", "Sun Feb 30 10:15:00 +0000 2025", *[timestamp_str] * 20]
        ),
        user={"id_str": user_id, "screen_name": rng.choice([None, "Ann", "teamBOB"])},
        entities=rng.choice([None, 5, entities, entities]),
    )
