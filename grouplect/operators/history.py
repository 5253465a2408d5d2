"""Membership history: applying change records and resolving point-in-time membership."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_trunc,
    expr,
    lit,
    struct,
    when,
)

from grouplect.defaults import DEFAULT_GROUP
from grouplect.functions.times import utc_date
from grouplect.operators.groups import assign_groups
from grouplect.operators.relational import with_running_max
from grouplect.storage.scratch import materialize


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest change. Removals are kept as tombstones (null ``group_id``)."""
    return (
        changes.groupBy("user_id")
        .agg(F.max(_change_precedence()).alias("decision"))
        .select("user_id", "decision.group_id", "decision.changed_at")
    )


def membership_to_changes(membership: DataFrame) -> DataFrame:
    """Convert membership rows to changes with a null timestamp, so dated changes override them."""
    return membership.select("user_id", "group_id").withColumn(
        "changed_at", lit(None).cast("timestamp")
    )


def apply_changes(membership: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and removals to the membership, ignoring changes without a timestamp."""
    all_changes = membership_to_changes(membership).unionByName(
        changes.dropna(subset="changed_at")
    )
    return get_latest_changes(all_changes).dropna(subset="group_id")


def posts_per_group_as_of(
    posts: DataFrame,
    membership: DataFrame,
    changes: DataFrame,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Count ``n_posts`` and ``n_users`` per day and group, using membership as of posting time.

    Posts and changes are unioned into one timeline per user, and the latest change is
    forward-filled day by day. Each user and day has at most one row per second, so bursts of posts
    or changes cannot overload a task, and there is no join fan-out between the two.
    """
    # Post timestamps have second precision, so round each change up to a whole second.
    effective_at = date_trunc(
        "second", expr("changed_at + INTERVAL 999999 MICROSECONDS")
    )
    events = posts.select("user_id", col("created_at").alias("at")).unionByName(
        changes.select(
            "user_id", effective_at.alias("at"), _change_precedence().alias("decision")
        ),
        allowMissingColumns=True,
    )
    timeline = materialize(
        events.dropna(subset="at")
        .groupBy("user_id", "at")
        .agg(
            count_if(col("decision").isNull()).alias("n_posts"),
            F.max("decision").alias("decision"),
        )
        .withColumn("post_date", utc_date(col("at"))),
        "timeline",
    )
    group_override = when(
        col("in_force").isNotNull(), coalesce("in_force.group_id", lit(default_group))
    )
    per_author = (
        with_running_max(
            timeline, "in_force", "decision", "at", "post_date", by=["user_id"]
        )
        .where(col("n_posts") > 0)
        .groupBy("user_id", "post_date", group_override.alias("decided_group"))
        .agg(F.sum("n_posts").alias("n_posts"))
    )
    return (
        assign_groups(per_author, membership, default_group)
        .groupBy("post_date", coalesce("decided_group", "group_id").alias("group_id"))
        .agg(
            F.sum("n_posts").alias("n_posts"),
            count_distinct("user_id").alias("n_users"),
        )
    )


def _change_precedence() -> Column:
    """Return a sort key whose max is the latest change. Ties favor removal, then lowest group."""
    return struct(
        "changed_at",
        col("group_id").isNull().alias("is_removal"),
        bitwise_not("group_id").alias("lowest_group"),
        "group_id",
    )
