"""The graph of @mentions between users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    struct,
    transform,
    when,
)

from grouplect.functions.times import utc_date
from grouplect.functions.tokens import lower_case, token_class
from grouplect.operators.relational import skew_join, with_running_max
from grouplect.operators.text import tokenize_posts
from grouplect.storage.scratch import materialize


def build_mention_graph(posts: DataFrame) -> DataFrame:
    """Return ``n_posts`` and the first and last mention time per author and ``mentioned_user_id``.

    Handles can change owners, so each resolves to the user who last posted under it as of the
    mention, falling back to its earliest known owner. Ties go to the smallest user ID, and matching
    is case-insensitive. Reposts are used to resolve ownership but contribute no mentions. Posts
    without a timestamp, unknown handles and self-mentions are excluded.
    """
    may_have_mentions = col("source_post_id").isNull() & col("text").rlike("[@&]")
    dated_posts = posts.dropna(subset="created_at").withColumn(
        "text", when(may_have_mentions, col("text"))
    )
    mention_tokens = F.filter(
        "tokens", lambda t: t.startswith("@") & (token_class(t) == "mention")
    )
    handles = materialize(
        tokenize_posts(dated_posts, preserve_case=True).select(
            "line_id",
            "user_id",
            "created_at",
            lower_case(concat(lit("@"), "screen_name")).alias("handle"),
            array_distinct(transform(mention_tokens, lower_case)).alias("mentioned"),
        ),
        "handles",
    )
    mentions = handles.withColumn("handle", explode("mentioned"))
    return (
        mentions.join(
            _resolve_handle_owners(handles.dropna(subset="handle"), mentions),
            ["handle", "created_at"],
        )
        .where("user_id != mentioned_user_id")
        .groupBy("user_id", "mentioned_user_id")
        .agg(
            count_distinct("line_id").alias("n_posts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def _resolve_handle_owners(
    ownership_history: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Resolve each handle's owner as of each mention, using one row per handle and second."""
    ownership = struct("created_at", "user_id").alias("sighting")
    events = ownership_history.select("handle", "created_at", ownership).unionByName(
        mentions.selectExpr("handle", "created_at", "true AS is_used"),
        allowMissingColumns=True,
    )
    timeline = materialize(
        events.groupBy("handle", "created_at")
        .agg(F.min("sighting").alias("sighting"), F.max("is_used").alias("is_used"))
        .withColumn("day", utc_date(col("created_at"))),
        "timeline",
    )
    earliest_owners = timeline.groupBy("handle").agg(
        F.min("sighting").alias("earliest")
    )
    latest_owners = with_running_max(
        timeline, "latest", "sighting", "created_at", "day", by=["handle"]
    )
    owner_id = coalesce("latest", "earliest")["user_id"].alias("mentioned_user_id")
    mentioned_handles = skew_join(
        latest_owners.where("is_used"), earliest_owners, "handle"
    )
    return mentioned_handles.select("handle", "created_at", owner_id)
