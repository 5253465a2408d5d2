"""Rankings of phrases, hashtags, link hosts and reposts per group, and daily trending tokens."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    regexp_extract,
    transform,
    translate,
    unix_date,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_PER_GROUP
from grouplect.functions.times import utc_date
from grouplect.functions.tokens import lower_case
from grouplect.operators.authors import count_authors, partition_by_author
from grouplect.operators.groups import assign_groups
from grouplect.operators.popularity import (
    attach_token_totals,
    group_share,
    relative_popularity,
    top_tokens_per_group,
    users_per_group_token,
)
from grouplect.operators.relational import top_k, with_column_evaluated_once
from grouplect.operators.text import extract_bigrams, token_rows
from grouplect.operators.vocabulary import frequent_tokens_by

_LINK_HOST_PATTERN = r"\A[hH][tT][tT][pP][sS]?://([^/:?#]*)"


def top_phrases_per_group(
    posts: DataFrame,
    membership: DataFrame,
    min_users: int = 20,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return each group's top ``k`` bigrams by relative popularity."""
    bigram_cols = ["first_token", "second_token"]
    labelled = assign_groups(posts.select("user_id", "text"), membership, default_group)
    counts = count_authors(
        extract_bigrams(partition_by_author(labelled)),
        bigram_cols,
        "group_id",
        "group_users",
    )
    return top_tokens_per_group(
        relative_popularity(counts, min_users, bigram_cols), k, bigram_cols
    )


def top_hashtags_per_group(
    posts: DataFrame,
    membership: DataFrame,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return each group's top ``k`` hashtags by author count, with its ``share`` of the authors."""
    mentions = posts.select(
        "user_id", explode(extract_hashtags()).alias("hashtag")
    ).distinct()
    counts = users_per_group_token(
        assign_groups(mentions, membership, default_group), ["hashtag"]
    )
    ranked = _top_terms_by_users(
        attach_token_totals(counts, 1, ["hashtag"]), "hashtag", k
    )
    return ranked.select(
        "group_id", "rank", "hashtag", "group_users", group_share().alias("share")
    )


def top_link_hosts_per_group(
    posts: DataFrame,
    membership: DataFrame,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return each group's top ``k`` link hosts by author count, with their ``n_links``."""
    host = translate(
        regexp_extract("url", _LINK_HOST_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    per_author = (
        with_column_evaluated_once(
            posts.select("user_id", explode("urls").alias("url")), "host", host
        )
        .where(col("host") != "")
        .groupBy("user_id", "host")
        .agg(count("*").alias("n_links"))
    )
    counts = (
        assign_groups(per_author, membership, default_group)
        .groupBy("group_id", "host")
        .agg(count("*").alias("group_users"), F.sum("n_links").alias("n_links"))
    )
    ranked = _top_terms_by_users(counts, "host", k)
    return ranked.select("group_id", "rank", "host", "group_users", "n_links")


def most_reposted_posts(
    posts: DataFrame,
    membership: DataFrame,
    k: int = TOP_PER_GROUP,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return each group's top ``k`` posts by distinct reposters, with its earliest repost time."""
    per_author = (
        posts.dropna(subset="source_post_id")
        .groupBy("user_id", "source_post_id")
        .agg(F.min("created_at").alias("first_at"))
    )
    counts = (
        assign_groups(per_author, membership, default_group)
        .groupBy("group_id", "source_post_id")
        .agg(count("*").alias("group_users"), F.min("first_at").alias("first_at"))
    )
    ranked = _top_terms_by_users(
        attach_token_totals(counts, 1, ["source_post_id"]), "source_post_id", k
    )
    return ranked.select(
        "group_id", "rank", "source_post_id", "group_users", "n_users", "first_at"
    )


def trending_tokens(
    posts: DataFrame, min_users: int = MIN_USERS, k: int = TOP_PER_GROUP
) -> DataFrame:
    """Return each day's top ``k`` frequent tokens by day-over-day growth in author count.

    Posts without a timestamp only count towards the frequency threshold.
    """
    dated_posts = posts.select(
        "user_id", "text", utc_date(col("created_at")).alias("post_date")
    )
    previous_day_window = (
        Window.partitionBy("token").orderBy(unix_date("post_date")).rangeBetween(-1, -1)
    )
    daily_counts = (
        frequent_tokens_by(token_rows(dated_posts), "post_date", min_users)
        .withColumnRenamed("facet_users", "day_users")
        .withColumn(
            "previous_users",
            coalesce(F.max("day_users").over(previous_day_window), lit(0)),
        )
        .withColumn("growth", (col("day_users") + 1) / (col("previous_users") + 1))
    )
    ranked = top_k(daily_counts, ["post_date"], [desc("growth"), "token"], k)
    return ranked.select(
        "post_date", "rank", "token", "day_users", "previous_users", "growth"
    )


def extract_hashtags() -> Column:
    """Return a post's ``hashtags``, lower-cased and deduplicated."""
    return array_distinct(transform("hashtags", lower_case))


def _top_terms_by_users(counts: DataFrame, term_col: str, k: int) -> DataFrame:
    return top_k(counts, ["group_id"], [desc("group_users"), term_col], k)
