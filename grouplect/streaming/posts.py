"""Append-only streaming jobs for post ingestion, deduplication and repost matching."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    pmod,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from grouplect.defaults import DEFAULT_GROUP
from grouplect.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_bucket
from grouplect.operators.activity import match_reposts
from grouplect.operators.groups import assign_groups
from grouplect.operators.ingest import POST, classify_lines, parse_posts
from grouplect.storage.scratch import materialize, release
from grouplect.storage.store import Store, Table
from grouplect.streaming.feed import Feed

POSTS = Table("posts", "line_id BIGINT, user_id STRING, group_id INT, text STRING")
QUARANTINE = Table(
    "quarantine", "line_id BIGINT, file_path STRING, line_text STRING, kind STRING"
)

DISTINCT_POSTS = Table(
    "distinct_posts", "post_id STRING, line_id BIGINT, user_id STRING, text STRING"
)

REPOST_MATCHES = Table(
    "repost_matches",
    "line_id BIGINT, source_line_id BIGINT, source_post_id STRING, delay_seconds BIGINT",
)
_SEEN_POSTS = Table(
    "seen_posts",
    "line_id BIGINT, post_id STRING, source_post_id STRING, created_second BIGINT, day BIGINT",
    partition_by="day",
)

_DEDUPLICATION_SALTS = 256


def ingest_posts(
    feed: Feed, store: Store, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> StreamingQuery:
    """Append posts with their group to ``POSTS``, and all other lines to ``QUARANTINE``."""
    is_post = col("kind") == POST
    lines = classify_lines(feed.lines, ["user_id", "text"]).withColumn(
        "line_text", when(~is_post, col("line_text"))
    )

    def process_batch(batch: DataFrame) -> None:
        batch.persist()
        try:
            store.append(
                POSTS, assign_groups(batch.where(is_post), membership, default_group)
            )
            store.append(QUARANTINE, batch.where(~is_post))
        finally:
            batch.unpersist()

    return feed.start_updating(store, lines, process_batch)


def distinct_posts(feed: Feed, store: Store) -> StreamingQuery:
    """Append one row per ``post_id`` to ``DISTINCT_POSTS``, however late duplicates arrive.

    Rows are first deduplicated on a salted key to limit skew, so a heavily duplicated post sends
    a bounded number of rows to its final task.
    """
    posts = (
        parse_posts(feed.lines, ["post_id", "user_id", "text"])
        .dropna(subset="post_id")
        .withColumn("salt", pmod(xxhash64("line_id"), _DEDUPLICATION_SALTS))
        .dropDuplicates(["post_id", "salt"])
        .dropDuplicates(["post_id"])
    )
    return feed.start_updating(store, posts, partial(store.append, DISTINCT_POSTS))


def repost_matches(
    feed: Feed, store: Store, within_seconds: int = SECONDS_PER_HOUR
) -> StreamingQuery:
    """Append each repost-original pair to ``REPOST_MATCHES`` once both posts have arrived.

    A stream-stream join would send all reposts of a viral post to one state partition. Instead,
    each batch is joined to stored posts, pruned to the day partitions that could contain a match.
    As this is a batch join, Spark can split skewed partitions.
    """
    posts = (
        parse_posts(feed.lines, ["post_id", "source_post_id", "created_at"])
        .withColumn("created_second", unix_seconds("created_at"))
        .withColumn("day", time_bucket(col("created_at"), SECONDS_PER_DAY))
        .dropna(subset="created_second")
    )

    def process_batch(batch: DataFrame) -> None:
        new_posts = materialize(batch, "new-posts")
        original_days, repost_days = _get_candidate_days(new_posts, within_seconds)
        originals = store.read_partitions(_SEEN_POSTS, original_days)
        reposts = store.read_partitions(_SEEN_POSTS, repost_days)
        originals = originals.unionByName(store.append(_SEEN_POSTS, new_posts))
        new_repost_matches = match_reposts(new_posts, originals, within_seconds)
        late_original_matches = match_reposts(reposts, new_posts, within_seconds)
        store.append(
            REPOST_MATCHES, new_repost_matches.unionByName(late_original_matches)
        )
        release(new_posts)

    return feed.start_updating(store, posts, process_batch)


def _get_candidate_days(
    posts: DataFrame, within_seconds: int
) -> tuple[list[int], list[int]]:
    """Return the day partitions to scan for matching originals and for matching reposts."""
    is_repost = col("source_post_id").isNotNull()
    window_bound = col("created_second") + when(is_repost, -within_seconds).otherwise(
        within_seconds
    )
    days = posts.withColumn(
        "day", explode(sequence("day", floor(window_bound / SECONDS_PER_DAY)))
    )
    day_sets = [
        collect_set(when(condition, col("day")))
        for condition in (is_repost, ~is_repost)
    ]
    return days.agg(*day_sets).first()
