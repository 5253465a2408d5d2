"""Predict an author's group from the frequent tokens they used, with multinomial naive Bayes.

The model is a table of ``group_id``, ``token`` and ``log_weight`` joined on ``token``, so unlike
a broadcast matrix it scales with the vocabulary. Class priors are stored as the weights of the
sentinel token ``PRIOR``, which every author has, so scoring reduces to a sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    when,
)

from grouplect.defaults import DEFAULT_GROUP, MIN_USERS
from grouplect.functions.scores import author_fold
from grouplect.operators.popularity import attach_token_totals, users_per_group_token
from grouplect.operators.relational import (
    cross_join_dimension,
    sum_by,
    with_column_evaluated_once,
    with_totals,
)
from grouplect.operators.vocabulary import distinct_author_tokens
from grouplect.storage.scratch import materialize

MODEL_SCHEMA = "group_id INT, token STRING, log_weight DOUBLE"

# Safe as a sentinel because real tokens are never empty.
PRIOR = ""

# Log scores within this tolerance are tied, so summation order cannot change the prediction.
_TIE_TOLERANCE = 1e-9


def build_author_features(posts: DataFrame, membership: DataFrame) -> DataFrame:
    """Materialize each author's tokens plus ``PRIOR``. ``group_id`` is null for non-members."""
    labelled = posts.select("user_id", "text").join(membership, "user_id", "left")
    mentions = distinct_author_tokens(labelled, ["group_id"], with_marker=True).fillna(
        PRIOR, "token"
    )
    return materialize(mentions.select("user_id", "token", "group_id"), "features")


def train_group_model(features: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Train on the labelled rows from ``build_author_features``, with add-one smoothing."""
    counts = _filter_frequent_counts(users_per_group_token(features), min_users)
    return _fit(
        counts.dropna(subset="group_id"), vocabulary=counts.select("token").distinct()
    )


def save_group_model(model: DataFrame, path: str) -> None:
    model.write.parquet(path)


def load_group_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def classify_unmapped_users(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted_group`` and ``probability`` per non-member; no rows for an empty model."""
    return _predict(features.where(col("group_id").isNull()).drop("group_id"), model)


def cross_validate_groups(
    features: DataFrame,
    n_folds: int = 5,
    min_users: int = MIN_USERS,
    default_group: int = DEFAULT_GROUP,
) -> DataFrame:
    """Return the confusion matrix of out-of-fold predictions for the members.

    Training only needs counts, so the models for all folds are derived from one aggregation.
    """
    fold_features = features.withColumn("fold", author_fold(col("user_id"), n_folds))
    counts = _filter_frequent_counts(
        users_per_group_token(fold_features, by=["fold"]), min_users
    )
    other_folds = explode(array_remove(lit(list(range(n_folds))), col("fold")))
    train_counts = sum_by(
        counts.dropna(subset="group_id").withColumn("fold", other_folds),
        ["fold", "group_id", "token"],
    )
    models = materialize(
        _fit(train_counts, counts.select("token").distinct(), by=["fold"]), "models"
    )

    member_features = fold_features.dropna(subset="group_id")
    predictions = _predict(member_features.drop("group_id"), models, by=["fold"])
    group_size = F.sum("n_users").over(Window.partitionBy("group_id"))
    return (
        member_features.where(col("token") == PRIOR)
        .join(predictions, "user_id", "left")
        .fillna(default_group, "predicted_group")
        .groupBy("group_id", "predicted_group")
        .agg(count("*").alias("n_users"))
        .withColumn("share", col("n_users") / group_size)
    )


def _filter_frequent_counts(counts: DataFrame, min_users: int) -> DataFrame:
    """Keep the counts for ``PRIOR`` and for tokens used by at least ``min_users`` authors overall."""
    is_frequent_or_prior = (col("n_users") >= min_users) | (col("token") == PRIOR)
    return materialize(
        attach_token_totals(counts, 1).where(is_frequent_or_prior).drop("n_users"),
        "counts",
    )


def _fit(counts: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    is_prior = col("token") == PRIOR
    n_mentions = F.sum(when(~is_prior, col("group_users")).otherwise(0)).alias(
        "n_mentions"
    )
    group_totals = with_totals(
        counts.groupBy(*by, "group_id").agg(n_mentions),
        vocabulary.agg(count_if(~is_prior).alias("n_tokens")),
    )
    # The prior stays an unnormalized author count, as its denominator is the same for every group.
    weight = when(is_prior, col("group_users")).otherwise(
        (col("group_users") + 1) / (col("n_mentions") + col("n_tokens"))
    )
    return (
        cross_join_dimension(vocabulary, group_totals)
        .join(counts, [*by, "group_id", "token"], "left")
        .fillna(0, "group_users")
        .select(*by, "group_id", "token", log(weight).alias("log_weight"))
    )


def _predict(
    features: DataFrame, model: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Predict each user's group, pivoting the model to one column per group to avoid join fan-out."""
    group_ids = sorted(
        group_id for (group_id,) in model.select("group_id").distinct().collect()
    )
    weights = (
        model.groupBy(*by, "token")
        .pivot("group_id", group_ids or [0])
        .sum("log_weight")
    )
    score_cols = weights.drop(*by, "token").columns
    scores = sum_by(
        features.join(weights, [*by, "token"]).select("user_id", *score_cols),
        ["user_id"],
    )

    score_diffs = {int(name): col(name) - col("best") for name in score_cols}
    best_group = coalesce(
        *[
            when(diff >= -_TIE_TOLERANCE, group_id)
            for group_id, diff in score_diffs.items()
        ]
    )
    normalizer = sum(coalesce(exp(diff), lit(0.0)) for diff in score_diffs.values())
    return with_column_evaluated_once(
        scores, "best", array_max(array(*score_cols))
    ).select(
        "user_id",
        best_group.alias("predicted_group"),
        (1 / normalizer).alias("probability"),
    )
