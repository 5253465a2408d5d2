"""Posting activity over time: sessionization, sliding-window counts and repost delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    unix_seconds,
    window,
)

from grouplect.functions.times import SECONDS_PER_HOUR, time_bucket
from grouplect.operators.targets import explode_targets

SESSION_GAP_SECONDS = 1800


def posts_to_sessions(posts: DataFrame) -> DataFrame:
    """Convert each timestamped post to a single-post session, as input for ``merge_sessions``."""
    return posts.dropna(subset="created_at").selectExpr(
        "user_id", "created_at AS first_at", "created_at AS last_at", "1L AS n_posts"
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each author's sessions that overlap or are at most ``gap_seconds`` apart.

    Sessions that start in the same ``gap_seconds`` bucket always merge, so they are pre-aggregated.
    The window functions then see one row per author and bucket, however often the author posts.
    """
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_posts").alias("n_posts"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_seconds("first_at") - unix_seconds(previous_end) > gap_seconds
    return (
        sessions.groupBy(
            "user_id", time_bucket(col("first_at"), gap_seconds).alias("slot")
        )
        .agg(*session_aggs)
        .withColumn("after_gap", is_new_session)
        .withColumn("session", count_if("after_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


def count_target_posts_by_window(
    tagged_posts: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count the posts (``n_posts``) mentioning each target per sliding window (``window_start``)."""
    return (
        tagged_posts.select("created_at", explode_targets())
        .groupBy(window("created_at", length, slide), "target_name")
        .agg(count("*").alias("n_posts"))
        .select(col("window.start").alias("window_start"), "target_name", "n_posts")
    )


def match_reposts(
    repost_side: DataFrame,
    original_side: DataFrame,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Join reposts to their originals, keeping pairs with a delay of at most ``within_seconds``.

    Post times come from ``created_second``, in epoch seconds. The join key is the post id plus a
    time bucket, so rows that are far apart in time are never compared.
    """
    bucket = floor(col("created_second") / within_seconds)
    reposts = repost_side.select(
        "line_id", "source_post_id", "created_second", bucket.alias("slot")
    )
    originals = original_side.where(col("source_post_id").isNull()).select(
        col("line_id").alias("source_line_id"),
        col("post_id").alias("source_post_id"),
        col("created_second").alias("source_second"),
        explode(array(bucket, bucket + 1)).alias("slot"),
    )
    delay = col("created_second") - col("source_second")
    return (
        reposts.join(originals, ["source_post_id", "slot"])
        .select(
            "line_id", "source_line_id", "source_post_id", delay.alias("delay_seconds")
        )
        .where(col("delay_seconds").between(0, within_seconds))
    )
