"""Count distinct authors without shuffling a row for every (author, term) pair.

There are far fewer posts than term occurrences. Once an author's posts are in one partition, that
author's terms can be deduplicated locally. Only hot authors, whose posts are spread across all
partitions to avoid skew, still need to be deduplicated in the following shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, when, xxhash64

from grouplect.operators.dealing import (
    materialize_with_scaled_partitions,
    estimate_partition_count,
)

# Authors with more posts than this are hot keys. A billion posts have at most 500,000 of them.
BUSY_POSTS = 2000

AUTHOR_PARTITION_COLUMNS = ("task", "busy_author")


def partition_by_author(posts: DataFrame, is_stored: bool = False) -> DataFrame:
    """Partition posts by a new ``task`` column. ``busy_author`` is null except for hot authors.

    The input is read twice. Unless it is materialized, both reads reuse one deduplicating shuffle.
    """
    source_df = posts if is_stored else posts.distinct()
    n_partitions = estimate_partition_count(posts)
    flagged_df = _join_hot_authors(source_df, "left")
    author_hash = when(col("busy_author").isNull(), xxhash64("user_id"))
    partition_id = pmod(
        author_hash.otherwise(xxhash64(*posts.columns)), n_partitions
    ).cast("int")
    return flagged_df.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )


def split_by_author_skew(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return regular authors' rows range-partitioned by ``user_id``, and hot authors' round-robin.

    The input is materialized first, so it is computed once, in partitions of bounded size.
    """
    n_partitions = estimate_partition_count(posts)
    materialized_df = materialize_with_scaled_partitions(posts, "posts")
    regular_df = _join_hot_authors(materialized_df, "left_anti").repartitionByRange(
        n_partitions, "user_id"
    )
    return regular_df, _join_hot_authors(materialized_df, "left_semi").repartition(
        n_partitions
    )


def count_authors(
    occurrences: DataFrame, term_cols: Sequence[str], facet_col: str, name: str
) -> DataFrame:
    """Count distinct authors per term and ``facet_col`` value. The result is partitioned by term.

    ``occurrences`` must be derived from ``partition_by_author`` and keep the columns it adds.
    """
    keys = [*term_cols, facet_col]
    n_authors = when(col("busy_author").isNull(), F.sum("count")).otherwise(1)
    return (
        occurrences.select(*AUTHOR_PARTITION_COLUMNS, "user_id", *keys)
        .distinct()
        .groupBy(*AUTHOR_PARTITION_COLUMNS, *keys)
        .count()
        .repartition(estimate_partition_count(occurrences), *term_cols)
        .groupBy("busy_author", *keys)
        .agg(n_authors.alias(name))
        .groupBy(*keys)
        .agg(F.sum(name).alias(name))
    )


def _join_hot_authors(df: DataFrame, how: str) -> DataFrame:
    hot_authors = df.groupBy("user_id").count().where(col("count") > BUSY_POSTS)
    hot_authors = broadcast(hot_authors.selectExpr("user_id AS busy_author"))
    # Plain equality would push a not-null filter into one branch, so the feed would be read twice.
    return df.join(hot_authors, col("user_id").eqNullSafe(col("busy_author")), how)
