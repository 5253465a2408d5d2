"""Maintain a deduplicated, date-partitioned post table so downstream jobs need not parse the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from grouplect.defaults import DEFAULT_GROUP
from grouplect.functions.times import utc_date
from grouplect.operators.groups import assign_groups
from grouplect.operators.ingest import (
    MESSAGE,
    POST,
    classify_lines,
    parse_delete_notices,
    deduplicate_posts,
)
from grouplect.operators.relational import with_column_evaluated_once
from grouplect.storage.scratch import materialize
from grouplect.storage.store import Store, Table

POSTS = Table(
    "posts",
    "post_id STRING, line_id BIGINT, user_id STRING, group_id INT, created_at TIMESTAMP, "
    "post_date DATE, text STRING, source_post_id STRING",
    partition_by="post_date",
)
QUARANTINE = Table(
    "quarantine", "line_id BIGINT, file_path STRING, line_text STRING, reason STRING"
)

_FIELDS = ["post_id", "user_id", "created_at", "text", "source_post_id"]


def build_post_table(
    store: Store,
    lines: DataFrame,
    membership: DataFrame,
    default_group: int = DEFAULT_GROUP,
) -> None:
    """Run a full load of the post table, keeping the first occurrence of each post.

    Non-post lines and posts missing an id or timestamp go to ``QUARANTINE`` with a rejection
    reason. Both tables are overwritten in one transaction, so the load is idempotent.
    """
    reject_reason = (
        when(col("kind") != POST, col("kind"))
        .when(col("post_id").isNull(), "no_id")
        .when(col("created_at").isNull(), "no_time")
    )
    is_rejected = col("reason").isNotNull()
    parsed = materialize(
        with_column_evaluated_once(
            classify_lines(lines, _FIELDS), "reason", reject_reason
        ).withColumn("line_text", when(is_rejected, col("line_text"))),
        "parsed",
    )
    posts = deduplicate_posts(parsed.where(~is_rejected).select("line_id", *_FIELDS))
    dated_posts = posts.withColumn("post_date", utc_date(col("created_at")))
    with store.transaction():
        store.replace(POSTS, assign_groups(dated_posts, membership, default_group))
        store.replace(QUARANTINE, parsed.where(is_rejected))


def apply_delete_notices(store: Store, lines: DataFrame | None = None) -> None:
    """Remove the posts referenced by delete notices, rewriting only the affected date partitions.

    Notices are read from ``lines`` if given, otherwise from the quarantined messages.
    The old partition files stay on disk until the store's ``superseded_folders`` are purged.
    """
    if lines is None:
        lines = store.read(QUARANTINE).where(col("reason") == MESSAGE)
    delete_notices = materialize(parse_delete_notices(lines), "withdrawn")
    posts = store.read(POSTS)
    affected_partitions = (
        posts.join(delete_notices, "post_id", "left_semi")
        .select("post_date")
        .distinct()
    )
    dates = [post_date for (post_date,) in affected_partitions.collect()]
    if dates:
        remaining = posts.where(col("post_date").isin(dates)).join(
            delete_notices, "post_id", "anti"
        )
        with store.transaction():
            store.replace_partitions(POSTS, dates, remaining)
