"""Ingestion of raw lines into posts: validation, parsing and basic counts.

Line operators take a DataFrame with a ``line_text`` column and pass its other columns through.
The parsing expressions are large, so they are cached and reused across plans and micro-batches.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from grouplect.functions.records import (
    has_any_key,
    is_valid_json,
    is_valid_record,
    get_json_integer,
    parse_record,
    get_record_field,
)
from grouplect.functions.times import parse_feed_time
from grouplect.operators.relational import with_column_evaluated_once

POST = "post"
INCOMPLETE = "incomplete"
MESSAGE = "message"
MALFORMED = "malformed"


def _struct_type(**fields) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()

RECORD_SCHEMA = _struct_type(
    created_at=_STRING,
    id_str=_STRING,
    text=_STRING,
    user=_struct_type(id_str=_STRING, name=_STRING, screen_name=_STRING),
    retweeted_status=_struct_type(
        created_at=_STRING,
        id_str=_STRING,
        text=_STRING,
        user=_struct_type(id_str=_STRING),
    ),
    entities=_struct_type(hashtags=ArrayType(_STRING), urls=ArrayType(_STRING)),
)
DELETE_NOTICE_SCHEMA = _struct_type(
    delete=_struct_type(status=_struct_type(id_str=_STRING))
)

# Maps each post column to its field path in the JSON record.
POST_FIELDS = {
    "post_id": "id_str",
    "created_at": "created_at",
    "user_id": "user.id_str",
    "user_name": "user.name",
    "screen_name": "user.screen_name",
    "text": "text",
    "source_post_id": "retweeted_status.id_str",
    "source_user_id": "retweeted_status.user.id_str",
    "source_created_at": "retweeted_status.created_at",
    "source_text": "retweeted_status.text",
    "hashtags": "entities.hashtags",
    "urls": "entities.urls",
}
REQUIRED_FIELDS = ("user_id", "text")


def parse_posts(lines: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Filter to valid posts and replace ``line_text`` with the selected ``POST_FIELDS``.

    A post is a single JSON object with text and an author id. Any other field that is missing or
    has the wrong type becomes null (or an empty array) without affecting the rest of the record.
    Reposts and duplicate deliveries are kept as separate posts.
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    posts = _with_parsed_record(lines, fields).where(_is_post())
    return posts.select(
        *passthrough_cols, *[_extract_field(name).alias(name) for name in fields]
    )


def classify_lines(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add each line's ``kind`` and the selected ``POST_FIELDS``, which are null for non-posts.

    A line that is not exactly one JSON value is ``MALFORMED``. A value without a top-level text
    or id is a server ``MESSAGE``. Any other line is a ``POST``, or ``INCOMPLETE`` if it lacks the
    text or the author.
    """
    field_exprs = [
        when(col("kind") == POST, _extract_field(name)).alias(name) for name in fields
    ]
    classified = with_column_evaluated_once(
        _with_parsed_record(lines, fields), "kind", _classify_line()
    )
    return classified.select(*lines.columns, "kind", *field_exprs)


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Drop lines that are not exactly one JSON value."""
    return lines.where(is_valid_json(col("line_text")))


def drop_control_messages(lines: DataFrame) -> DataFrame:
    """Drop server control messages. The input lines must be well-formed JSON."""
    return lines.where(_has_post_keys())


def parse_delete_notices(lines: DataFrame) -> DataFrame:
    """Return the distinct ``post_id`` values from the server's delete notices."""
    line = col("line_text")
    messages = drop_malformed(lines.where(~_has_post_keys()))
    notices = with_column_evaluated_once(
        messages, "notice", parse_record(line, DELETE_NOTICE_SCHEMA)
    )
    post_id = get_record_field(line, col("notice"), "delete.status.id_str")
    return notices.select(post_id.alias("post_id")).dropna().distinct()


def parse_withheld_count(message: Column) -> Column:
    """Return the running total of withheld posts in a limit notice, or null for other messages."""
    total = get_json_integer(message, "limit.track")
    return when(total >= 0, total)


def recover_missing_source_posts(posts: DataFrame) -> DataFrame:
    """Recover source posts missing from the feed, using the first complete copy in a repost.

    Returns ``post_id``, the copy's ``line_id``, ``user_id``, ``created_at`` and ``text``, and
    ``n_reposters``, the number of distinct users who reposted it.
    """
    is_complete = col("source_text").isNotNull() & col("source_user_id").isNotNull()
    source_fields = [
        col(f"source_{name}").alias(name) for name in ("user_id", "created_at", "text")
    ]
    embedded_copy = when(is_complete, struct("line_id", *source_fields))
    post_references = posts.withColumn("copy", embedded_copy).selectExpr(
        "stack(2, source_post_id, user_id, copy, post_id, NULL, NULL) AS (post_id, reposter, copy)"
    )
    return (
        post_references.dropna(subset="post_id")
        .groupBy("post_id", "reposter")
        .agg(F.min("copy").alias("copy"))
        .groupBy("post_id")
        .agg(
            F.min("copy").alias("copy"),
            count("reposter").alias("n_reposters"),
            bool_or(col("reposter").isNull()).alias("is_captured"),
        )
        .where("copy IS NOT NULL AND NOT is_captured")
        .select("post_id", "copy.*", "n_reposters")
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the lowest ``line_id`` and all posts with a null id."""
    fallback_key = when(col("post_id").isNull(), col("line_id")).alias("own_line")
    first_record = min_by(struct(*posts.columns), "line_id").alias("first")
    return posts.groupBy("post_id", fallback_key).agg(first_record).select("first.*")


def filter_original_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts with ``deduplicate_posts``, then drop reposts."""
    is_original = col("source_post_id").isNull()
    # A repost may be the first record for its id, so keep it but null its text before the shuffle.
    pruned_posts = posts.withColumn("text", when(is_original, col("text")))
    return deduplicate_posts(pruned_posts).where(is_original)


def count_lines(lines: DataFrame) -> DataFrame:
    """Return a single row with ``n_lines``, including blank and malformed lines."""
    return lines.agg(count("*").alias("n_lines"))


def count_users(posts: DataFrame) -> DataFrame:
    """Return a single row with ``n_users``, the exact number of distinct authors."""
    return posts.agg(count_distinct("user_id").alias("n_users"))


def corpus_counts(lines: DataFrame) -> DataFrame:
    """Return a single row with ``n_lines``, ``n_posts`` and ``n_users``, computed in one pass."""
    return classify_lines(lines, ["user_id"]).agg(
        count("*").alias("n_lines"),
        count("user_id").alias("n_posts"),
        count_distinct("user_id").alias("n_users"),
    )


def _with_parsed_record(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    return with_column_evaluated_once(lines, "record", _parse_record_fields(*fields))


@cache
def _parse_record_fields(*fields: str) -> Column:
    paths = {POST_FIELDS[name] for name in (*REQUIRED_FIELDS, *fields)}
    return parse_record(col("line_text"), _prune_schema(RECORD_SCHEMA, paths))


def _prune_schema(schema: StructType, paths: set[str]) -> StructType:
    """Prune the schema to the given dotted paths, so that the parser skips all other fields."""
    pruned_schema = StructType()
    for field in schema:
        prefix = f"{field.name}."
        if field.name in paths:
            pruned_schema.add(field)
        elif nested_paths := {
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        }:
            pruned_schema.add(field.name, _prune_schema(field.dataType, nested_paths))
    return pruned_schema


@cache
def _extract_field(name: str) -> Column:
    is_array = name in ("hashtags", "urls")
    value = get_record_field(
        col("line_text"), col("record"), POST_FIELDS[name], is_array
    )
    if is_array:
        return coalesce(array_compact(value), array())
    return parse_feed_time(value) if name.endswith("created_at") else value


@cache
def _classify_line() -> Column:
    return (
        when(_is_post(), POST)
        .when(~is_valid_json(col("line_text")), MALFORMED)
        .when(_has_post_keys(), INCOMPLETE)
        .otherwise(MESSAGE)
    )


@cache
def _is_post() -> Column:
    is_complete = (
        _extract_field("user_id").isNotNull() & _extract_field("text").isNotNull()
    )
    return is_complete & is_valid_record(col("line_text"), col("record"))


def _has_post_keys() -> Column:
    return has_any_key(col("line_text"), "text", "id_str")
