"""Relative popularity: the share of a token's authors who belong to each group.

Several functions share two parameters. ``term_cols`` lists the columns that identify the counted
term, a token by default. ``by`` lists additional grouping columns, such as the week, so that
independent analyses can run in a single plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from grouplect.defaults import MIN_USERS, TOP_PER_GROUP
from grouplect.functions.scores import log_popularity
from grouplect.operators.relational import sum_by, top_k
from grouplect.operators.vocabulary import frequent_tokens

TOKEN_COLUMNS = ("token",)


def group_share() -> Column:
    """Return the unrounded share of a term's authors who are in the row's group."""
    return col("group_users") / col("n_users")


def users_per_group_token(
    mentions: DataFrame,
    term_cols: Sequence[str] = TOKEN_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count authors per group and term as ``group_users``."""
    return mentions.groupBy(*by, "group_id", *term_cols).agg(
        count("*").alias("group_users")
    )


def sum_group_counts(group_counts: DataFrame) -> DataFrame:
    """Sum partial counts and corrections per group and token, dropping rows that total zero."""
    return sum_by(group_counts, ["group_id", "token"]).where(col("group_users") != 0)


def attach_token_totals(
    group_counts: DataFrame,
    min_users: int = MIN_USERS,
    term_cols: Sequence[str] = TOKEN_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``n_users``, the term's author count across all groups, and filter to frequent terms.

    Groups are disjoint, so the total is a sum over at most one row per group.
    """
    total = F.sum("group_users").over(Window.partitionBy(*by, *term_cols))
    return frequent_tokens(group_counts.withColumn("n_users", total), min_users)


def relative_popularity(
    group_counts: DataFrame,
    min_users: int = MIN_USERS,
    term_cols: Sequence[str] = TOKEN_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the frequent terms with ``n_users`` and ``popularity``, log2(group_users / n_users).

    Scores are not smoothed or normalized by group size, so larger groups score higher overall.
    """
    totals = attach_token_totals(group_counts, min_users, term_cols, by)
    return totals.withColumn("popularity", log_popularity(group_share()))


def top_tokens_per_group(
    scored: DataFrame,
    k: int = TOP_PER_GROUP,
    term_cols: Sequence[str] = TOKEN_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` ``relative_popularity`` rows, breaking ties by code point."""
    ranked = top_k(scored, [*by, "group_id"], [group_share().desc(), *term_cols], k)
    return ranked.select(
        *by, "group_id", "rank", *term_cols, "group_users", "n_users", "popularity"
    )


def rank_distinctive_terms(
    mentions: DataFrame,
    min_users: int = MIN_USERS,
    k: int = TOP_PER_GROUP,
    term_cols: Sequence[str] = TOKEN_COLUMNS,
) -> DataFrame:
    """Count and score ``mentions``, then return each group's ``k`` most distinctive terms."""
    scored = relative_popularity(
        users_per_group_token(mentions, term_cols), min_users, term_cols
    )
    return top_tokens_per_group(scored, k, term_cols)
