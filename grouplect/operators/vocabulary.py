"""Token usage by author: vocabularies, frequencies and inverted indexes.

The core table holds *mentions*: one row per distinct author and token. Counting mentions therefore
counts distinct authors, so a bot that floods the feed still counts once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS, TOP_OVERALL
from grouplect.operators.authors import partition_by_author, split_by_author_skew
from grouplect.operators.dealing import repartition_by_input_size, is_large
from grouplect.operators.groups import assign_groups_for_aggregation
from grouplect.operators.relational import skew_join, collect_sorted_lists, with_totals
from grouplect.operators.text import token_rows, tokenize_posts
from grouplect.storage.scratch import materialize


def distinct_author_tokens(
    posts: DataFrame,
    by: Sequence[str] = (),
    with_marker: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Return the distinct ``user_id`` and ``token`` pairs for each ``by`` key.

    The shuffle is keyed on the whole pair, so neither a high-volume author nor a common token
    causes skew. ``with_marker`` adds a pair with a null token for every author.

    A large input is eagerly materialized and split by author into partitions of bounded size.
    Each partition is deduplicated locally, and only the pairs of high-volume authors are shuffled.

    ``stored`` eagerly materializes the pairs, for callers that read them several times. Only those
    of high-volume authors are then shuffled. The rest stay sorted by author, which compresses far
    better.
    """
    texts = posts.select(*by, "user_id", "text")
    if not stored:
        subsets = split_by_author_skew(texts) if is_large(texts) else [texts]
        return reduce(
            DataFrame.union,
            [token_rows(subset, with_marker).distinct() for subset in subsets],
        )
    pairs = token_rows(partition_by_author(texts), with_marker).distinct().drop("task")
    pairs = materialize(pairs.sortWithinPartitions("user_id"), "mentions")
    is_skewed_author = col("busy_author").isNotNull()
    return (
        pairs.where(~is_skewed_author)
        .union(pairs.where(is_skewed_author).distinct())
        .drop("busy_author")
    )


def user_mentions(
    posts: DataFrame,
    membership: DataFrame,
    default_group: int = DEFAULT_GROUP,
    by: Sequence[str] = (),
    with_marker: bool = False,
) -> DataFrame:
    """Return ``distinct_author_tokens`` with each author's ``group_id``.

    The group is joined before tokenizing, as there are far fewer posts than tokens. The mentions
    are then shuffled only once, and a filter on the group skips tokenizing all other posts.
    """
    posts_with_group = assign_groups_for_aggregation(posts, membership, default_group)
    mentions = distinct_author_tokens(posts_with_group, [*by, "group_id"], with_marker)
    return mentions.select(*by, "user_id", "token", "group_id")


def user_vocabulary(posts: DataFrame) -> DataFrame:
    """Return each author's sorted distinct ``tokens`` and ``n_tokens``, even if there are none."""
    mentions = distinct_author_tokens(posts, with_marker=True)
    vocabularies = collect_sorted_lists(mentions, "user_id", "token", stored=True)
    return vocabularies.toDF("user_id", "tokens", "n_tokens")


def users_per_token(mentions: DataFrame) -> DataFrame:
    """Count the distinct authors of each token as ``n_users``."""
    return mentions.groupBy("token").agg(count("*").alias("n_users"))


def frequent_tokens(
    token_user_counts: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Filter to rows whose token has at least ``min_users`` authors."""
    return token_user_counts.where(col("n_users") >= min_users)


def frequent_mentions(mentions: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Filter to mentions of frequent tokens."""
    frequent_lookup = _build_frequent_token_lookup(mentions, min_users)
    # Spark would push a semi join below the shuffle that both sides share, and scan the input twice.
    return skew_join(mentions, frequent_lookup, "token").select(*mentions.columns)


def frequent_tokens_by(
    occurrences: DataFrame, facet_col: str, min_users: int = MIN_USERS
) -> DataFrame:
    """Count each frequent token's authors per facet (``facet_users``) and overall (``n_users``).

    An author may appear under several facet values, so the counts are not additive. Both come from
    one shuffle that collects the values of each mention, so ``facet_col`` must have low
    cardinality, like dates or targets. Null facet values count towards ``n_users`` only.
    """
    values_and_total = array_append(collect_set(facet_col), lit(None))
    total_users = F.max("facet_users").over(Window.partitionBy("token"))
    counts = (
        occurrences.groupBy("user_id", "token")
        .agg(values_and_total.alias("values"))
        .select("token", explode("values").alias(facet_col))
        .groupBy("token", facet_col)
        .agg(count("*").alias("facet_users"))
        .withColumn("n_users", total_users)
    )
    return frequent_tokens(counts, min_users).dropna(subset=facet_col)


def vocabulary_size(tokens: DataFrame) -> DataFrame:
    """Return a single row with ``n_tokens``, the distinct count of ``token``."""
    return tokens.agg(count_distinct("token").alias("n_tokens"))


def vocabulary_totals(
    token_user_counts: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Return a single row counting all tokens (``n_tokens``) and frequent ones (``n_frequent``)."""
    return token_user_counts.agg(
        count("*").alias("n_tokens"),
        count_if(col("n_users") >= min_users).alias("n_frequent"),
    )


def top_tokens_overall(
    token_user_counts: DataFrame, min_users: int = MIN_USERS, k: int = TOP_OVERALL
) -> DataFrame:
    """Return the top ``k`` frequent tokens by author count: ``rank``, ``token``, ``n_users``."""
    top_tokens = (
        frequent_tokens(token_user_counts, min_users)
        .orderBy(desc("n_users"), "token")
        .limit(k)
    )
    sorted_tokens = sort_array(
        collect_list(struct(-col("n_users"), "token", "n_users"))
    )
    return (
        top_tokens.agg(sorted_tokens.alias("leaders"))
        .select(posexplode("leaders").alias("place", "leader"))
        .select((col("place") + 1).alias("rank"), "leader.token", "leader.n_users")
    )


def vocabulary_report(
    token_user_counts: DataFrame, min_users: int = MIN_USERS, k: int = TOP_OVERALL
) -> DataFrame:
    """Return ``top_tokens_overall`` with the ``vocabulary_totals`` added to every row."""
    top_tokens = top_tokens_overall(token_user_counts, min_users, k)
    return with_totals(top_tokens, vocabulary_totals(token_user_counts, min_users))


def token_occurrences(posts: DataFrame) -> DataFrame:
    """Count each token's occurrences (``n_occurrences``) and the posts containing it (``n_posts``).

    Sorting a post's tokens makes duplicates adjacent, so distinct posts are counted while
    shuffling only the partial aggregates.
    """
    tokenized = tokenize_posts(posts).select(sort_array("tokens").alias("tokens"))
    is_duplicate = col("token").eqNullSafe(get("tokens", col("position") - 1))
    return (
        tokenized.select("tokens", posexplode("tokens").alias("position", "token"))
        .select("token", (~is_duplicate).alias("is_first"))
        .groupBy("token")
        .agg(count("*").alias("n_occurrences"), count_if("is_first").alias("n_posts"))
    )


def token_user_index(mentions: DataFrame) -> DataFrame:
    """Build an inverted index from each token to its sorted ``user_ids`` and ``n_users``.

    Each posting list must fit in one row. If a stop word's list is too large, use
    ``token_user_pages``.
    """
    index = collect_sorted_lists(mentions, "token", "user_id", stored=True)
    return index.toDF("token", "user_ids", "n_users")


def token_user_pages(mentions: DataFrame, page_size: int = 1000) -> DataFrame:
    """Build a paginated inverted index with about ``page_size`` authors per ``page``.

    Authors are hashed to a token's pages, so a stop word is distributed across the cluster.
    """
    multi_page_tokens = _build_frequent_token_lookup(mentions, page_size + 1)
    n_pages = coalesce(ceil(col("n_users") / page_size), lit(1))
    paged = skew_join(mentions, multi_page_tokens, "token", "left").withColumn(
        "page", pmod(xxhash64("user_id"), n_pages).cast("int")
    )
    paged = repartition_by_input_size(paged, "token", "page")
    return paged.groupBy("token", "page").agg(
        sort_array(collect_list("user_id")).alias("user_ids"),
        count("*").alias("n_users"),
    )


def _build_frequent_token_lookup(mentions: DataFrame, min_users: int) -> DataFrame:
    """Build a lookup table of frequent tokens to join with the mentions.

    For a large input the lookup is materialized. Spark then knows at planning time whether it can
    be broadcast, instead of shuffling all mentions before finding out.
    """
    frequent_lookup = frequent_tokens(users_per_token(mentions), min_users)
    return (
        materialize(frequent_lookup, "frequent-tokens")
        if is_large(mentions)
        else frequent_lookup
    )
