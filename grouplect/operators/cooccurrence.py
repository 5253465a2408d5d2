"""Co-occurrence of terms within a post.

Pairs are generated per post, after pruning infrequent terms and merging posts with identical
term sets. Each task pre-aggregates its pairs before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from grouplect.defaults import MIN_USERS
from grouplect.operators.content import extract_hashtags
from grouplect.operators.dealing import (
    repartition_by_input_size,
    estimate_partition_count,
)
from grouplect.operators.relational import get_shuffle_partitions, top_k
from grouplect.operators.text import tokenize_posts
from grouplect.storage.scratch import materialize

# Maximum number of a post's terms that a single task pairs with the subsequent terms.
_TERMS_PER_CHUNK = 64

# Posts have several times as many pairs as tokens, so counting pairs needs more tasks.
_PAIRING_TASK_MULTIPLIER = 4


def hashtag_pairs(posts: DataFrame, min_users: int = 2) -> DataFrame:
    """Return hashtag pairs that at least ``min_users`` authors used together in a post.

    ``strength`` is ``n_users`` divided by the geometric mean of ``users_a`` and ``users_b``.
    """
    tagged_posts = posts.where(size("hashtags") > 0).withColumn(
        "terms", extract_hashtags()
    )
    occurrences, term_dictionary = _build_term_dictionary(tagged_posts, min_users)
    pairs = (
        _explode_pairs(_build_term_sets(occurrences, term_dictionary).distinct())
        .groupBy("id_a", "id_b")
        .agg(count_distinct("user_id").alias("n_users"))
        .where(col("n_users") >= min_users)
    )
    return (
        _symmetrize_pairs(pairs, term_dictionary)
        .where("a.term < b.term")
        .selectExpr(
            "a.term AS hashtag_a",
            "b.term AS hashtag_b",
            "n_users",
            "a.term_users AS users_a",
            "b.term_users AS users_b",
            "n_users / sqrt(double(a.term_users) * b.term_users) AS strength",
        )
    )


def token_associations(
    posts: DataFrame, min_users: int = MIN_USERS, min_posts: int = 10, k: int = 5
) -> DataFrame:
    """Return the top ``k`` co-occurring tokens for each frequent token, by Jaccard similarity.

    ``n_posts`` counts the posts containing both tokens, and ``overlap`` divides it by the number
    of posts containing either.

    Pairs are partitioned by their less frequent token, with each post's more frequent tokens
    shuffled as one array. Nearly all pairs fall below ``min_posts`` and need no further shuffle.
    """
    tokenized = tokenize_posts(posts).withColumn("terms", array_distinct("tokens"))
    occurrences, term_dictionary = _build_term_dictionary(tokenized, min_users)
    term_sets = _build_term_sets(occurrences, term_dictionary).groupBy("ids").count()
    pairs = _find_frequent_pairs(
        term_sets, min_posts, _PAIRING_TASK_MULTIPLIER * estimate_partition_count(posts)
    )
    scored = _symmetrize_pairs(pairs, term_dictionary).selectExpr(
        "a.term AS token",
        "b.term AS other_token",
        "n_posts",
        "n_posts / (a.term_posts + b.term_posts - n_posts) AS overlap",
    )
    ranked = top_k(scored, ["token"], [desc("overlap"), "other_token"], k)
    return ranked.select("token", "rank", "other_token", "n_posts", "overlap")


def _find_frequent_pairs(
    term_sets: DataFrame, min_posts: int, n_partitions: int
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``n_posts`` for pairs in at least ``min_posts`` posts.

    Frequent terms are salted (the ``lane`` column) to avoid skew. The n-th most frequent term has
    at most 1/n of all occurrences, so it is spread over 1/n of the partitions. Only salted terms
    have partial counts after the first aggregation, so all others can be filtered early.
    """
    n_salt_buckets = ceil(n_partitions / (col("id_b") + 1))
    return (
        term_sets.select("*", posexplode("ids").alias("position", "id_b"))
        .where(col("position") > 0)
        .withColumn(
            "lane",
            when(n_salt_buckets > 1, pmod(xxhash64("ids"), n_salt_buckets)).otherwise(
                0
            ),
        )
        .select(
            "id_b",
            "lane",
            "count",
            F.slice("ids", 1, col("position")).alias("commoner"),
        )
        .repartition(n_partitions, "id_b", "lane")
        .withColumn("id_a", explode_outer("commoner"))
        .groupBy("id_b", "lane", "id_a")
        .agg(F.sum("count").alias("n_posts"))
        .where((n_salt_buckets > 1) | (col("n_posts") >= min_posts))
        .groupBy("id_a", "id_b")
        .agg(F.sum("n_posts").alias("n_posts"))
        .where(col("n_posts") >= min_posts)
    )


def _build_term_dictionary(
    posts: DataFrame, min_users: int
) -> tuple[DataFrame, DataFrame]:
    """Return all term occurrences and a dictionary of terms with at least ``min_users`` authors.

    Dictionary ids are assigned in descending order of post count.
    """
    post_terms = materialize(posts.select("line_id", "user_id", "terms"), "post-terms")
    occurrences = repartition_by_input_size(post_terms).select(
        "line_id", "user_id", explode("terms").alias("term")
    )
    term_dictionary = materialize(
        occurrences.groupBy("term")
        .agg(
            count_distinct("user_id").alias("term_users"),
            count("*").alias("term_posts"),
        )
        .where(col("term_users") >= min_users)
        .orderBy(desc("term_posts"), "term")
        .withColumn("id", monotonically_increasing_id()),
        "terms",
    )
    return occurrences, term_dictionary


def _build_term_sets(occurrences: DataFrame, term_dictionary: DataFrame) -> DataFrame:
    """Return ``user_id`` and sorted term ``ids`` for each post with multiple dictionary terms."""
    return (
        occurrences.join(term_dictionary, "term")
        .groupBy("line_id", "user_id")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .where(size("ids") > 1)
        .drop("line_id")
    )


def _explode_pairs(term_sets: DataFrame) -> DataFrame:
    """Explode ``ids`` into one row per pair, with ``id_a`` less than ``id_b``.

    Large sets are split into chunks and spread across partitions to avoid straggler tasks.
    """
    chunk_starts = sequence(lit(1), size("ids"), lit(_TERMS_PER_CHUNK))
    return (
        term_sets.withColumn("start", explode(chunk_starts))
        .withColumn("ids", F.slice("ids", col("start"), size("ids")))
        .repartition(get_shuffle_partitions(term_sets), *term_sets.columns)
        .select(
            "*",
            posexplode(F.slice("ids", 1, _TERMS_PER_CHUNK)).alias("position", "id_a"),
        )
        .withColumn("id_b", explode(F.slice("ids", col("position") + 2, size("ids"))))
        .drop("ids", "start", "position")
    )


def _symmetrize_pairs(pairs: DataFrame, term_dictionary: DataFrame) -> DataFrame:
    """Emit each pair in both orders, joined to its dictionary entries as ``a`` and ``b``."""
    value_cols = pairs.drop("id_a", "id_b").columns
    entries = term_dictionary.select("id", struct("term", "term_users", "term_posts"))
    return (
        pairs.selectExpr(
            "stack(2, id_a, id_b, id_b, id_a) AS (id_a, id_b)", *value_cols
        )
        .join(entries.toDF("id_a", "a"), "id_a")
        .join(entries.toDF("id_b", "b"), "id_b")
    )
