"""Per-target metrics: audience, share over time, co-occurring tokens and tone.

Unlike target support, which uses only the top tokens, these operators use every post. They take
the output of ``tag_posts``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_PER_GROUP
from grouplect.functions.scores import HAPPY, SAD, log_popularity, tone_label
from grouplect.functions.times import utc_date
from grouplect.operators.authors import (
    AUTHOR_PARTITION_COLUMNS,
    count_authors,
    partition_by_author,
)
from grouplect.operators.groups import assign_groups
from grouplect.operators.keywords import with_keyword_matches, with_matched_targets
from grouplect.operators.relational import cross_join_dimension, top_k
from grouplect.operators.support import target_names
from grouplect.operators.text import tokenize_posts
from grouplect.operators.vocabulary import frequent_tokens
from grouplect.storage.scratch import materialize, release


def tag_posts(posts: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens`` and ``target_names``, the targets that the post matches."""
    return with_matched_targets(tokenize_posts(posts), targets)


def target_posts(
    tagged_posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Return one row per post and matched ``target_name``, with the author and their group."""
    post_targets = tagged_posts.select("line_id", explode_targets(), "user_id")
    return assign_groups(post_targets, membership, default_group)


def target_share_by_group(
    tagged_posts: DataFrame,
    membership: DataFrame,
    targets: DataFrame,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Compute the ``share`` of each group's authors who mention each target, and its ``lift``."""
    author_targets = tagged_posts.select(
        "user_id", _explode_targets_with_total()
    ).distinct()
    counts = assign_groups(author_targets, membership, default_group).groupBy(
        "group_id", "target_name"
    )
    dense_counts = _densify_target_counts(
        counts.count(), targets, "group_id", total="n_authors", part="n_naming"
    )

    target_window = Window.partitionBy("target_name")
    share = col("n_naming") / col("n_authors")
    overall_share = F.sum("n_naming").over(target_window) / F.sum("n_authors").over(
        target_window
    )
    return dense_counts.withColumns(
        {"share": share, "lift": try_divide(share, overall_share)}
    )


def daily_target_share(tagged_posts: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each target's daily ``n_posts``, ``share`` of all posts and rolling ``share_7d``."""
    post_date = utc_date(col("created_at")).alias("post_date")
    dated_targets = tagged_posts.dropna(subset="created_at").select(
        post_date, _explode_targets_with_total()
    )
    counts = dated_targets.groupBy("post_date", "target_name").count()
    dense_counts = _densify_target_counts(
        counts, targets, "post_date", total="all_posts", part="n_posts"
    )

    window_7d = (
        Window.partitionBy("target_name")
        .orderBy(unix_date("post_date"))
        .rangeBetween(-6, 0)
    )
    return dense_counts.select(
        "post_date",
        "target_name",
        "n_posts",
        (col("n_posts") / col("all_posts")).alias("share"),
        (F.sum("n_posts").over(window_7d) / F.sum("all_posts").over(window_7d)).alias(
            "share_7d"
        ),
    )


def target_context_tokens(
    tagged_posts: DataFrame,
    targets: DataFrame,
    min_users: int = MIN_USERS,
    k: int = TOP_PER_GROUP,
) -> DataFrame:
    """Return the top ``k`` frequent tokens that co-occur with each target.

    Tokens are ranked by the share of their authors who used them in a post that mentions the
    target. Tokens that match one of the target's own keywords are excluded.
    """
    posts = materialize(
        tagged_posts.select("user_id", "tokens", "target_names"), "tagged"
    )
    occurrences = (
        partition_by_author(posts, is_stored=True)
        .select(
            *AUTHOR_PARTITION_COLUMNS,
            "user_id",
            "tokens",
            _explode_targets_with_total()
        )
        .withColumn("token", explode("tokens"))
    )
    counts = count_authors(occurrences, ["token"], "target_name", "target_users")
    counts = counts.withColumn(
        "n_users", F.max("target_users").over(Window.partitionBy("token"))
    )
    counts = frequent_tokens(counts, min_users).dropna(subset="target_name")
    counts = materialize(counts, "target-counts")
    release(posts)
    keyword_matches = with_keyword_matches(counts.select("token"), targets)
    candidates = counts.join(keyword_matches, ["target_name", "token"], "left_anti")

    share = col("target_users") / col("n_users")
    return (
        top_k(candidates, ["target_name"], [share.desc(), "token"], k)
        .select("target_name", "rank", "token", "target_users", "n_users")
        .withColumn("popularity", log_popularity(share))
    )


def target_audience_overlap(tagged_posts: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the shared and exclusive authors of each target pair, with their Jaccard ``overlap``.

    Authors are pre-aggregated to one count per set of targets, so pairs are generated once per
    set rather than once per author. The result has a row for every pair of targets.
    """
    target_set_counts = materialize(
        tagged_posts.select("user_id", explode_targets())
        .groupBy("user_id")
        .agg(sort_array(collect_set("target_name")).alias("target_names"))
        .groupBy("target_names")
        .count(),
        "audiences",
    )
    audience_sizes = materialize(
        target_set_counts.select(explode_targets(), "count")
        .unionByName(targets.select("target_name", lit(0).alias("count")))
        .groupBy("target_name")
        .agg(F.sum("count").alias("n_users")),
        "audience-sizes",
    )
    is_canonical_pair = col("target_a") < col("target_b")
    pair_counts = (
        target_set_counts.withColumn("target_a", explode("target_names"))
        .withColumn("target_b", explode("target_names"))
        .where(is_canonical_pair)
        .groupBy("target_a", "target_b")
        .agg(F.sum("count").alias("n_both"))
    )
    return (
        cross_join_dimension(
            audience_sizes.toDF("target_a", "n_a"),
            audience_sizes.toDF("target_b", "n_b"),
        )
        .where(is_canonical_pair)
        .join(pair_counts, ["target_a", "target_b"], "left")
        .fillna(0, "n_both")
        .selectExpr(
            "target_a",
            "target_b",
            "n_both",
            "n_a - n_both AS n_only_a",
            "n_b - n_both AS n_only_b",
            "try_divide(n_both, n_a + n_b - n_both) AS overlap",
        )
    )


def target_tone_by_group(
    tagged_posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Count total, happy and sad posts per target and group, with net sentiment as ``tone``."""
    per_author = (
        tagged_posts.withColumn("label", tone_label(col("tokens")))
        .select("user_id", "label", explode_targets())
        .groupBy("target_name", "user_id")
        .agg(
            count("*").alias("n_posts"),
            count_if(col("label") == HAPPY).alias("n_happy"),
            count_if(col("label") == SAD).alias("n_sad"),
        )
    )
    return (
        assign_groups(per_author, membership, default_group)
        .groupBy("target_name", "group_id")
        .agg(*[F.sum(name).alias(name) for name in ("n_posts", "n_happy", "n_sad")])
        .withColumn("tone", expr("try_divide(n_happy - n_sad, n_happy + n_sad)"))
    )


def user_top_target(
    tagged_posts: DataFrame, membership: DataFrame, default_group: int = DEFAULT_GROUP
) -> DataFrame:
    """Return each author's top target by post count, and its ``margin`` over the runner-up.

    Authors who mention no target are omitted.
    """
    sort_key = struct(-col("n_posts"), "target_name", "n_posts")
    per_author = (
        tagged_posts.select("user_id", explode_targets())
        .groupBy("user_id", "target_name")
        .agg(count("*").alias("n_posts"))
        .groupBy("user_id")
        .agg(sort_array(collect_list(sort_key)).alias("standings"))
    )
    top_target = get("standings", 0)
    runner_up = get("standings", 1)
    return assign_groups(per_author, membership, default_group).select(
        "user_id",
        "group_id",
        top_target["target_name"].alias("target_name"),
        top_target["n_posts"].alias("n_posts"),
        size("standings").cast("bigint").alias("n_targets"),
        (top_target["n_posts"] - coalesce(runner_up["n_posts"], lit(0))).alias(
            "margin"
        ),
    )


def explode_targets() -> Column:
    """Explode a tagged post's ``target_names`` into one row per ``target_name``."""
    return explode("target_names").alias("target_name")


def _explode_targets_with_total() -> Column:
    """Like ``explode_targets``, with an extra null-target row per post for computing totals."""
    names = array_append("target_names", lit(None).cast("string"))
    return explode(names).alias("target_name")


def _densify_target_counts(
    counts: DataFrame, targets: DataFrame, dimension_col: str, total: str, part: str
) -> DataFrame:
    """Return a zero-filled count and the total for every target and dimension value.

    ``counts`` must include the null-target totals from ``_explode_targets_with_total``.
    ``total`` and ``part`` name the output columns for the total and the per-target count.
    """
    counts = materialize(counts, "target-counts")
    totals = counts.where(col("target_name").isNull()).select(
        dimension_col, col("count").alias(total)
    )
    return (
        cross_join_dimension(target_names(targets), totals)
        .join(
            counts.withColumnRenamed("count", part),
            ["target_name", dimension_col],
            "left",
        )
        .fillna(0, part)
    )
