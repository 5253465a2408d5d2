"""Assign each target to the group that most favours it, and measure the result's robustness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_PER_GROUP
from grouplect.functions.scores import author_fold
from grouplect.functions.times import utc_week
from grouplect.operators.dealing import materialize_with_scaled_partitions
from grouplect.operators.keywords import with_keyword_matches
from grouplect.operators.popularity import (
    group_share,
    relative_popularity,
    top_tokens_per_group,
    users_per_group_token,
)
from grouplect.operators.relational import cross_join_dimension
from grouplect.operators.vocabulary import user_mentions


def match_keywords(
    top_tokens: DataFrame,
    targets: DataFrame,
    default_group: int = DEFAULT_GROUP,
    exact: bool = False,
) -> DataFrame:
    """Match the top tokens of non-default groups to targets, adding ``target_name`` and ``keyword``.

    A token matches if it contains the keyword or, with ``exact``, equals it.
    """
    candidates = top_tokens.where(col("group_id") != default_group)
    if exact:
        return candidates.join(targets.distinct(), col("token") == col("keyword"))
    return with_keyword_matches(candidates, targets)


def target_support(
    top_tokens: DataFrame,
    targets: DataFrame,
    default_group: int = DEFAULT_GROUP,
    exact: bool = False,
) -> DataFrame:
    """Return the ``group_id`` of the highest-scoring keyword match for each target.

    Ties go to the lowest group ID, and unmatched targets get the default group.
    """
    matches = match_keywords(top_tokens, targets, default_group, exact)
    return _assign_best_match(target_names(targets), matches, default_group).drop(
        "popularity"
    )


def weekly_target_support(
    posts: DataFrame,
    membership: DataFrame,
    targets: DataFrame,
    min_users: int = MIN_USERS,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Compute target support separately for each week, with the best match's ``popularity``."""
    week_key = ["week_start"]
    dated_posts = posts.withColumn("week_start", utc_week(col("created_at"))).dropna(
        subset=week_key
    )
    mentions = user_mentions(
        dated_posts, membership, default_group, by=week_key, with_marker=True
    )
    counts = materialize_with_scaled_partitions(
        users_per_group_token(mentions, by=week_key), "weekly-counts"
    )
    scored = relative_popularity(counts.dropna(subset="token"), min_users, by=week_key)
    matches = match_keywords(
        top_tokens_per_group(scored, k, by=week_key), targets, default_group
    )
    weeks = counts.where(col("token").isNull()).select(week_key).distinct()
    target_keys = cross_join_dimension(target_names(targets), weeks).select(
        "week_start", "target_name"
    )
    return _assign_best_match(target_keys, matches, default_group)


def support_sensitivity(
    mentions: DataFrame,
    targets: DataFrame,
    thresholds: Sequence[int] = (10, 100, 1000),
    top_k_values: Sequence[int] = (3, 10, 50),
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Compute target support over a ``min_users`` by ``top_k`` grid, counting mentions once."""
    exploded_min_users = explode(lit(sorted(set(thresholds))))
    exploded_top_k = explode(lit(sorted(set(top_k_values))))
    scored = (
        relative_popularity(users_per_group_token(mentions), min(thresholds))
        .withColumn("min_users", exploded_min_users)
        .where(col("n_users") >= col("min_users"))
    )
    top_tokens = (
        top_tokens_per_group(scored, max(top_k_values), by=["min_users"])
        .withColumn("top_k", exploded_top_k)
        .where(col("rank") <= col("top_k"))
    )
    target_keys = (
        target_names(targets)
        .withColumn("min_users", exploded_min_users)
        .select("min_users", exploded_top_k.alias("top_k"), "target_name")
    )
    matches = match_keywords(top_tokens, targets, default_group)
    return _assign_best_match(target_keys, matches, default_group).drop("popularity")


def support_stability(
    mentions: DataFrame,
    targets: DataFrame,
    n_folds: int = 10,
    min_users: int = MIN_USERS,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Count the leave-one-fold-out runs (``n_runs``) that assign each target to each group.

    Author folds are disjoint, so a run's counts are the full counts minus those of its held-out
    fold, and the mentions are aggregated only once.
    """
    mentions_with_fold = mentions.withColumn(
        "fold", author_fold(col("user_id"), n_folds)
    )
    counts_per_run = array(*[count_if(col("fold") != fold) for fold in range(n_folds)])
    counts = (
        mentions_with_fold.groupBy("group_id", "token")
        .agg(count("*").alias("all_folds"), counts_per_run.alias("runs"))
        .withColumn("all_groups", F.sum("all_folds").over(Window.partitionBy("token")))
        .where(col("all_groups") >= min_users)
        .select("group_id", "token", posexplode("runs").alias("run", "group_users"))
        .where(col("group_users") > 0)
    )
    scored = relative_popularity(counts, min_users, by=["run"])
    matches = match_keywords(
        top_tokens_per_group(scored, k, by=["run"]), targets, default_group
    )
    target_keys = target_names(targets).withColumn(
        "run", explode(lit(list(range(n_folds))))
    )
    return (
        _assign_best_match(target_keys, matches, default_group)
        .groupBy("target_name", "group_id")
        .agg(count("*").alias("n_runs"))
    )


def target_names(targets: DataFrame) -> DataFrame:
    """Return the distinct values of ``target_name``."""
    return targets.select("target_name").distinct()


def _assign_best_match(
    target_keys: DataFrame, matches: DataFrame, default_group: int
) -> DataFrame:
    """Left join each key to the ``group_id`` and ``popularity`` of its best match."""
    best_match = F.min(struct(-group_share(), "group_id", "popularity")).alias("best")
    return target_keys.join(
        matches.groupBy(target_keys.columns).agg(best_match),
        target_keys.columns,
        "left",
    ).select(
        *target_keys.columns,
        coalesce("best.group_id", lit(default_group)).alias("group_id"),
        "best.popularity",
    )
