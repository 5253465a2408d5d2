"""Approximate counts based on sketches.

The exact jobs shuffle every distinct (author, token) pair. These operators instead shuffle one
bounded-size sketch per key and task. The per-group operators first join posts to the membership
table, which shuffles the post text unless that table is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_PER_GROUP
from grouplect.functions.times import utc_date
from grouplect.operators.groups import assign_groups
from grouplect.operators.popularity import relative_popularity, top_tokens_per_group
from grouplect.operators.relational import sum_by
from grouplect.operators.targets import explode_targets
from grouplect.operators.text import token_rows
from grouplect.operators.vocabulary import distinct_author_tokens
from grouplect.storage.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a relative standard error of 0.8%. They start in
# sparse mode, so the many rare tokens use little memory and are counted almost exactly.
SKETCH_BITS = 14

_N_SHARDS = 1000


def approx_corpus_counts(
    posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Compute exact ``n_posts``, plus ``approx_users`` and ``approx_tokens``, per ``scope``.

    ``scope`` is a group id, or "all" for the whole corpus.
    """
    labelled = assign_groups(posts.select("user_id", "text"), membership, default_group)
    marker_user_id = when(col("token").isNull(), col("user_id"))
    partial_aggs = (
        token_rows(labelled, with_marker=True)
        .withColumn("shard", _task_shard())
        .groupBy("group_id", "shard")
        .agg(
            count(marker_user_id).alias("n_posts"),
            _hll_sketch_agg(marker_user_id).alias("users"),
            _hll_sketch_agg(col("token")).alias("tokens"),
        )
    )
    agg_exprs = [
        coalesce(F.sum("n_posts"), lit(0)).alias("n_posts"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("tokens")).alias("approx_tokens"),
    ]
    per_group = partial_aggs.groupBy(col("group_id").cast("string").alias("scope")).agg(
        *agg_exprs
    )
    return per_group.union(partial_aggs.agg(lit("all"), *agg_exprs))


def approx_frequent_tokens(posts: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Return tokens whose estimated author count, ``approx_users``, is at least ``min_users``."""
    return (
        token_rows(posts.select("user_id", "text"))
        .groupBy("token")
        .agg(hll_sketch_estimate(_hll_sketch_agg(col("user_id"))).alias("approx_users"))
        .where(col("approx_users") >= min_users)
    )


def approx_top_tokens_per_group(
    posts: DataFrame,
    membership: DataFrame,
    min_users: int = MIN_USERS,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return each group's ``k`` most distinctive tokens by ``approx_popularity``."""
    labelled = assign_groups(posts.select("user_id", "text"), membership, default_group)
    counts = (
        token_rows(labelled)
        .groupBy("group_id", "token")
        .agg(hll_sketch_estimate(_hll_sketch_agg(col("user_id"))).alias("group_users"))
    )
    return top_tokens_per_group(relative_popularity(counts, min_users), k).selectExpr(
        "group_id", "rank", "token", "log2(group_users / n_users) AS approx_popularity"
    )


def approx_heavy_tokens(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all tokens above ``min_share`` of occurrences, and none below half of it.

    Uses one frequent-items sketch per task instead of counting the whole vocabulary. The combined
    error is at most 4 / capacity of all occurrences, which is a quarter of ``min_share``.
    """
    capacity = round(16 / min_share)
    top_tokens = expr(f"approx_top_k(token, {capacity}, {capacity})")
    summaries = materialize(
        token_rows(posts.select("text"))
        .withColumn("shard", _task_shard())
        .groupBy("shard")
        .agg(top_tokens.alias("leaders"), count("*").alias("n_occurrences")),
        "token-summaries",
    )
    threshold = 0.75 * min_share * summaries.agg(F.sum("n_occurrences")).scalar()
    counts = summaries.select(inline("leaders").alias("token", "approx_occurrences"))
    return sum_by(counts, ["token"]).where(col("approx_occurrences") >= threshold)


def approx_vocabulary_quantiles(
    posts: DataFrame,
    membership: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Estimate percentiles of distinct tokens per author, with one row per group and ``pct``."""
    vocabulary_sizes = (
        distinct_author_tokens(posts, with_marker=True)
        .groupBy("user_id")
        .agg(count("token").alias("n_tokens"))
    )
    quantiles = percentile_approx("n_tokens", [pct / 100 for pct in percentiles])
    return (
        assign_groups(vocabulary_sizes, membership, default_group)
        .groupBy("group_id")
        .agg(lit(list(percentiles)).alias("pct"), quantiles.alias("approx_tokens"))
        .select("group_id", inline(arrays_zip("pct", "approx_tokens")))
    )


def build_daily_audience_sketches(tagged_posts: DataFrame) -> DataFrame:
    """Build ``users``, an HLL sketch of the authors who mentioned a target, per target and day."""
    post_date = utc_date(col("created_at")).alias("post_date")
    return (
        tagged_posts.dropna(subset="created_at")
        .select("user_id", post_date, explode_targets())
        .groupBy("target_name", "post_date")
        .agg(_hll_sketch_agg(col("user_id")).alias("users"))
    )


def merge_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by target and day. An author present in several sketches is counted once."""
    return sketches.groupBy("target_name", "post_date").agg(
        hll_union_agg("users").alias("users")
    )


def approx_target_reach(sketches: DataFrame) -> DataFrame:
    """Estimate rolling seven-day and cumulative distinct authors per target and day."""
    date_window = Window.partitionBy("target_name").orderBy(unix_date("post_date"))

    def estimate_reach(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("users").over(date_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        "target_name",
        "post_date",
        estimate_reach(-6).alias("approx_week_users"),
        estimate_reach(Window.unboundedPreceding).alias("approx_total_users"),
    )


def _task_shard() -> Column:
    """Return a salt key for two-stage aggregation, so that no single task merges every sketch."""
    return spark_partition_id() % _N_SHARDS


def _hll_sketch_agg(value: Column) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
