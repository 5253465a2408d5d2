"""Statistical comparisons of vocabulary and writing style between groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    log,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_PER_GROUP
from grouplect.operators.groups import assign_groups
from grouplect.operators.popularity import attach_token_totals, users_per_group_token
from grouplect.operators.relational import cross_join_dimension, top_k, with_totals
from grouplect.operators.text import split_tokens
from grouplect.operators.vocabulary import distinct_author_tokens, user_mentions
from grouplect.storage.scratch import materialize


def log_odds_top_tokens(
    posts: DataFrame,
    membership: DataFrame,
    min_users: int = MIN_USERS,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return each group's top ``k`` frequent tokens by log-odds z-score.

    ``z_score`` is the log odds ratio of token use inside versus outside the group, divided by
    its standard error. Each cell of the 2x2 contingency table is smoothed by adding 0.5.
    """
    mentions = user_mentions(posts, membership, default_group, with_marker=True)
    counts_with_sizes = _with_group_sizes(
        *_compute_counts_and_group_sizes(mentions, min_users)
    )

    outside_users = col("n_users") - col("group_users")
    a = col("group_users") + 0.5
    b = col("group_authors") - col("group_users") + 0.5
    c = outside_users + 0.5
    d = col("all_authors") - col("group_authors") - outside_users + 0.5
    z_score = log(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d)

    scored = counts_with_sizes.withColumn("z_score", z_score)
    ranked = top_k(scored, ["group_id"], [desc("z_score"), "token"], k)
    return ranked.select("group_id", "rank", "token", "z_score")


def token_group_chi_square(
    posts: DataFrame, membership: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Compute Pearson's ``chi_square`` of token use by group for each frequent token.

    ``n_members`` is the number of members who used the token. The test only includes members
    who posted, but all authors count towards the frequency threshold.
    """
    labelled = posts.select("user_id", "text").join(membership, "user_id", "left")
    mentions = distinct_author_tokens(labelled, ["group_id"], with_marker=True)
    counts, group_sizes = _compute_counts_and_group_sizes(mentions, min_users)
    observed = when(col("group_id").isNotNull(), col("group_users")).otherwise(0)
    counts = counts.withColumn(
        "n_members", F.sum(observed).over(Window.partitionBy("token"))
    )
    cells = _with_group_sizes(counts, group_sizes.dropna(subset="group_id"))

    usage_rate = try_divide("n_members", "all_authors")
    expected = col("group_authors") * usage_rate
    present_groups_term = F.sum(
        try_divide((observed - expected) ** 2, expected * (1 - usage_rate))
    )
    # Groups that never used the token have no row; their contribution depends only on their size.
    absent_group_authors = col("all_authors") - F.sum("group_authors")
    absent_groups_term = try_divide(absent_group_authors * usage_rate, 1 - usage_rate)
    return (
        cells.groupBy("token", "n_members", "all_authors")
        .agg(
            coalesce(present_groups_term + absent_groups_term, lit(0.0)).alias(
                "chi_square"
            )
        )
        .drop("all_authors")
    )


def group_vocabulary_similarity(
    mentions: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Compute the ``cosine`` similarity of per-token author counts for each pair of groups.

    Only frequent tokens are compared; ``n_shared`` counts those used by both groups. The output
    is quadratic in the number of groups, so this does not scale to thousands of groups.
    """
    frequent_counts = attach_token_totals(users_per_group_token(mentions), min_users)
    counts = materialize(frequent_counts, "group-counts").withColumn(
        "users", col("group_users").cast("double")
    )
    norms = counts.groupBy("group_id").agg(
        sqrt(F.sum(col("users") ** 2)).alias("length")
    )

    def select_with_suffix(
        df: DataFrame, value_col: str, suffix: str, *keys: str
    ) -> DataFrame:
        group = col("group_id").alias(f"group_{suffix}")
        return df.select(*keys, group, col(value_col).alias(f"{value_col}_{suffix}"))

    is_ordered_pair = col("group_a") < col("group_b")
    dot_products = (
        select_with_suffix(counts, "users", "a", "token")
        .join(select_with_suffix(counts, "users", "b", "token"), "token")
        .where(is_ordered_pair)
        .groupBy("group_a", "group_b")
        .agg(
            count("*").alias("n_shared"), F.sum(expr("users_a * users_b")).alias("dot")
        )
    )
    cosine = least(expr("dot / (length_a * length_b)"), lit(1.0))
    return (
        cross_join_dimension(
            select_with_suffix(norms, "length", "a"),
            select_with_suffix(norms, "length", "b"),
        )
        .where(is_ordered_pair)
        .join(dot_products, ["group_a", "group_b"], "left")
        .fillna(0, ["n_shared", "dot"])
        .select("group_a", "group_b", "n_shared", cosine.alias("cosine"))
    )


def token_class_profile(
    posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Compute ``n_occurrences``, ``n_users`` and occurrence ``share`` per group and token class."""
    per_author = (
        split_tokens(posts.select("user_id", "text"))
        .groupBy("user_id", "token_class")
        .agg(count("*").alias("n_occurrences"))
    )
    group_total = F.sum("n_occurrences").over(Window.partitionBy("group_id"))
    return (
        assign_groups(per_author, membership, default_group)
        .groupBy("group_id", "token_class")
        .agg(F.sum("n_occurrences").alias("n_occurrences"), count("*").alias("n_users"))
        .withColumn("share", col("n_occurrences") / group_total)
    )


def _compute_counts_and_group_sizes(
    mentions: DataFrame, min_users: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent token counts and ``group_authors`` per group.

    ``mentions`` must include a marker row with a null ``token`` for each author.
    """
    is_marker = col("token").isNull()
    totals = attach_token_totals(users_per_group_token(mentions), min_users=1)
    counts = materialize(
        totals.where(is_marker | (col("n_users") >= min_users)), "group-counts"
    )
    group_sizes = counts.where(is_marker).select(
        "group_id", col("group_users").alias("group_authors")
    )
    return counts.where(~is_marker), group_sizes


def _with_group_sizes(counts: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Add ``group_authors`` and ``all_authors``.

    Uses a map lookup because joining on the few ``group_id`` values would cause a skewed shuffle.
    """
    totals = group_sizes.agg(
        map_from_entries(collect_list(struct("group_id", "group_authors"))).alias(
            "sizes"
        ),
        F.sum("group_authors").alias("all_authors"),
    )
    counts_with_sizes = with_totals(counts, totals)
    return counts_with_sizes.withColumn(
        "group_authors", try_element_at("sizes", "group_id")
    ).drop("sizes")
