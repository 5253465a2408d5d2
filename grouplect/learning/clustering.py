"""Unsupervised clustering of users by token usage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from grouplect.defaults import MIN_USERS
from grouplect.learning.blocks import AuthorBlocks
from grouplect.learning.k_means import fit_centres, nearest_centres
from grouplect.operators.vocabulary import distinct_author_tokens, frequent_mentions
from grouplect.storage.scratch import materialize


def cluster_users(
    posts: DataFrame,
    n_groups: int = 7,
    min_users: int = MIN_USERS,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Cluster the authors who used a frequent token, returning ``user_id`` and ``group_id``.

    Runs k-means on binary vectors of each author's frequent tokens, L2-normalized so that
    authors are comparable however much they write. Training converges when neither reassigning
    authors nor splitting and merging clusters reduces the sum of squared distances by more than
    the relative ``tolerance``.
    """
    mentions = frequent_mentions(distinct_author_tokens(posts, stored=True), min_users)
    with AuthorBlocks.of(mentions.withColumn("weight", lit(1))) as blocks:
        if blocks.uses.isEmpty():
            return posts.sparkSession.createDataFrame(
                [], "user_id STRING, group_id INT"
            )
        centres = fit_centres(blocks, n_groups, tolerance, seed)
        return materialize(
            nearest_centres(blocks, centres).toDF("user_id", "group_id"), "groups"
        )
