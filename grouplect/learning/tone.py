"""Train a tone (sentiment) classifier on emoticon labels to score the many unlabelled posts.

The naive Bayes model is a table of ``token`` and ``log_odds`` joined on ``token``, so it scales
with the vocabulary. The prior log odds are stored under the sentinel token ``PRIOR``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from grouplect.functions.scores import (
    HAPPY,
    HAPPY_TOKENS,
    SAD,
    SAD_TOKENS,
    author_fold,
    tone_label,
)
from grouplect.learning.group_classifier import PRIOR
from grouplect.operators.relational import with_totals
from grouplect.operators.text import tokenize_posts

_TONES = {"happy": HAPPY, "sad": SAD}


def build_tone_examples(posts: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each post's nullable emoticon ``label``, ``held_out`` flag and remaining ``tokens``.

    The labelling emoticons are removed to prevent label leakage. One fold of authors is held out,
    so no author appears in both the training and test sets.
    """
    emoticons = lit(HAPPY_TOKENS + SAD_TOKENS)
    return tokenize_posts(posts).select(
        "line_id",
        tone_label(col("tokens")).alias("label"),
        (author_fold(col("user_id"), n_folds) == 0).alias("held_out"),
        array_except("tokens", emoticons).alias("tokens"),
    )


def train_tone_model(examples: DataFrame) -> DataFrame:
    """Train on the labelled examples that are not held out, with add-one smoothing."""
    counts = (
        _explode_tokens(examples.where("label IS NOT NULL AND NOT held_out"))
        .groupBy("token")
        .agg(
            *[
                (count_if(col("label") == label) + 1).alias(tone)
                for tone, label in _TONES.items()
            ]
        )
    )
    is_word = col("token") != PRIOR
    class_totals = [F.sum(when(is_word, col(tone))) for tone in _TONES]
    odds = col("happy") / col("sad") / when(is_word, col("balance")).otherwise(1)
    counts_with_ratio = with_totals(
        counts, counts.agg(try_divide(*class_totals).alias("balance"))
    )
    # Decimal sums are order-independent, so identical posts get identical scores.
    return counts_with_ratio.select(
        "token", log(odds).cast("decimal(8, 6)").alias("log_odds")
    )


def score_tone(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``score``, the probability of a happy post. Unseen tokens are ignored."""
    log_odds = coalesce(F.sum("log_odds").cast("double"), lit(0.0))
    return (
        _explode_tokens(examples)
        .join(model, "token", "left")
        .groupBy(examples.drop("tokens").columns)
        .agg((1 / (1 + exp(-log_odds))).alias("score"))
    )


def _explode_tokens(examples: DataFrame) -> DataFrame:
    return examples.withColumn("token", explode(array_append("tokens", PRIOR))).drop(
        "tokens"
    )
