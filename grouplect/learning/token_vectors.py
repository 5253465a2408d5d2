"""Build token vectors from co-occurrences to discover aliases and slogans for the targets.

Each vector holds a token's positive pointwise mutual information (PPMI) with its context tokens,
the matrix that word2vec implicitly factorizes (Levy and Goldberg 2014). Stored as a sparse table,
it is deterministic and does not require the vocabulary to fit on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    log,
    posexplode,
    sqrt,
)

from grouplect.defaults import TOP_PER_GROUP
from grouplect.operators.relational import skew_join, sum_by, top_k
from grouplect.operators.text import tokenize_posts
from grouplect.storage.scratch import materialize


def build_token_vectors(
    posts: DataFrame, window_size: int = 2, min_count: int = 40
) -> DataFrame:
    """Return L2-normalized sparse vectors as ``token``, ``context`` and ``weight`` rows.

    A context is a token at most ``window_size`` positions away. Tokens with fewer than
    ``min_count`` co-occurrences are dropped, both as tokens and as contexts. Texts are
    deduplicated so that a heavily reposted text does not dominate its tokens' vectors.
    """
    cooccurrences = _count_cooccurrences(posts.select("text").distinct(), window_size)
    totals = sum_by(cooccurrences.drop("context"), ["token"]).where(
        col("n") >= min_count
    )
    totals = materialize(totals, "context-totals")

    # Add one to the expected count, or chance co-occurrences of rare tokens would score highest.
    expected_count = (
        col("token_total") / totals.agg(F.sum("n")).scalar() * col("context_total")
    )
    ppmi = materialize(
        cooccurrences.join(totals.toDF("token", "token_total"), "token")
        .join(totals.toDF("context", "context_total"), "context")
        .select(
            "token", "context", log(col("n") / (expected_count + 1)).alias("weight")
        )
        .where(col("weight") > 0),
        "information",
    )
    norms = ppmi.groupBy("token").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    return skew_join(ppmi, norms, "token").selectExpr(
        "token", "context", "weight / length AS weight"
    )


def find_keyword_neighbours(
    vectors: DataFrame, targets: DataFrame, k: int = TOP_PER_GROUP
) -> DataFrame:
    """Return the ``k`` nearest other tokens by ``cosine`` for each target keyword with a vector."""
    keywords = targets.select("target_name", "keyword").distinct()
    keyword_vectors = vectors.toDF("keyword", "context", "keyword_weight").join(
        keywords, "keyword", "semi"
    )
    similarities = (
        vectors.join(keyword_vectors, "context")
        .where(col("token") != col("keyword"))
        .groupBy("keyword", "token")
        .agg(F.round(F.sum(col("weight") * col("keyword_weight")), 6).alias("cosine"))
    )
    neighbours = top_k(similarities, ["keyword"], [desc("cosine"), "token"], k)
    return keywords.join(neighbours, "keyword").select(
        "target_name", "keyword", "rank", "token", "cosine"
    )


def _count_cooccurrences(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the co-occurrence count ``n`` for each ``token`` and ``context``.

    The matrix is symmetric, so only the upper triangle is counted and then mirrored.
    """
    right_context = F.slice("tokens", col("position") + 2, window_size)
    pair_counts = materialize(
        tokenize_posts(texts)
        .select("tokens", posexplode("tokens").alias("position", "token"))
        .select("token", explode(right_context).alias("context"))
        .groupBy(
            least("token", "context").alias("a"),
            greatest("token", "context").alias("b"),
        )
        .agg(count("*").alias("n")),
        "contexts",
    )
    upper_triangle = pair_counts.selectExpr(
        "a AS token", "b AS context", "if(a = b, 2 * n, n) AS n"
    )
    return upper_triangle.union(pair_counts.where("a != b").select("b", "a", "n"))
