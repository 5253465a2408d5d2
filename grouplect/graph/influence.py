"""User influence, computed as weighted PageRank over the repost graph.

A user's score is a uniform *base* score plus contributions from the users who reposted them. Most
users are never reposted and have only the base score. The iterations therefore track one ``amount``
per reposted user and one for the base (null ``user_id``), so most edges are aggregated only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from grouplect.operators.relational import skew_join, sum_by, with_totals
from grouplect.storage.scratch import materialize, release

_CHECKPOINT_INTERVAL = 5


def compute_repost_influence(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``influence`` of each user with an edge. Scores sum to 1.

    In each iteration, users distribute their score to the users they reposted, in proportion to
    edge weight. Dangling nodes (users who reposted nobody) distribute it uniformly to all users.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.select(
        explode(array("user_id", "source_user_id")).alias("user_id")
    )
    users = endpoints.distinct()
    uniform_weight = 1 / max(users.count(), 1)

    transitions = materialize(_build_transition_weights(edges, damping), "shares")
    partial_scores = edges.sparkSession.range(1).select(
        lit(None).cast("string").alias("user_id"), lit(uniform_weight).alias("amount")
    )
    last_checkpoint = partial_scores = materialize(partial_scores, "amounts")
    for iteration in range(1, iterations + 1):
        partial_scores = _propagate_scores(partial_scores, transitions, uniform_weight)
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            partial_scores = materialize(partial_scores, "amounts")
            release(last_checkpoint)
            last_checkpoint = partial_scores
    release(transitions)

    base_score = partial_scores.where(col("user_id").isNull()).agg(
        F.sum("amount").alias("base")
    )
    scores = with_totals(users.join(partial_scores, "user_id", "left"), base_score)
    return scores.selectExpr("user_id", "base + coalesce(amount, 0) AS influence")


def _build_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped weight (``share``) from ``giver`` to ``receiver``. A null giver is the base."""
    out_weights = edges.groupBy("user_id").agg(F.sum("weight").alias("out_weight"))
    transitions = skew_join(edges, out_weights, "user_id").select(
        col("user_id").alias("giver"),
        col("source_user_id").alias("receiver"),
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    reposted_users = edges.selectExpr("source_user_id AS giver").distinct()
    base_transitions = sum_by(transitions.drop("giver"), ["receiver"])
    return skew_join(transitions, reposted_users, "giver").unionByName(
        base_transitions, allowMissingColumns=True
    )


def _propagate_scores(
    partial_scores: DataFrame, transitions: DataFrame, uniform_weight: float
) -> DataFrame:
    """Run one PageRank iteration. Undistributed score is split uniformly to form the new base."""
    contributions = transitions.join(
        partial_scores, col("giver").eqNullSafe(col("user_id"))
    ).select(
        explode(array("receiver", lit(None))).alias("user_id"),
        (col("share") * col("amount")).alias("flow"),
    )
    base_score = (1 - F.sum("flow")) * uniform_weight
    return contributions.groupBy("user_id").agg(
        when(col("user_id").isNull(), base_score)
        .otherwise(F.sum("flow"))
        .alias("amount")
    )
