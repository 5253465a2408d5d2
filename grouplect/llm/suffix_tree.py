"""A probabilistic suffix tree (Ron, Singer and Tishby 1996), stored as DataFrames.

A context's frequent successors are smoothed towards the prediction of its suffix. All other words
back off to the suffix and split the remaining probability mass, so every distribution sums to 1.

The suffix of a state is also a state. A token's log probability under the longest matching state
is therefore the root's, plus each intermediate state's gain over its suffix. Each gain depends on
a single n-gram, so a text's total gain is a sum over its n-grams.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log10, rint

from grouplect.llm.runtime import stored
from grouplect.operators.relational import skew_join
from grouplect.storage.scratch import release

# Probabilities are summed in fixed point so that row order cannot change a divergence test.
_FIXED_POINT_SCALE = float(1 << 56)


@dataclass(frozen=True)
class SuffixTree:
    """Per-depth tables of each ``context``, its ``is_state`` flag and its frequent successors."""

    contexts: list[DataFrame]
    successors: list[DataFrame]

    @classmethod
    def grow(
        cls,
        root: DataFrame,
        levels: list[DataFrame],
        min_divergence: float,
        prior_weight: float,
    ) -> "SuffixTree":
        """Build the tree from n-gram counts.

        ``levels`` have ``sequence``, ``context``, ``tail`` and ``count``, from bigrams upwards.
        ``root`` has the unigram counts and their unconditional ``probability``.
        A context is a state if its count times its Kullback-Leibler divergence from its suffix
        exceeds ``min_divergence`` per frequent successor, or if it is the suffix of a state.
        The suffix's prediction acts as a prior worth ``prior_weight`` observations.
        """
        lower_order = root.withColumns(
            {"observed": root.probability, "smoothed": root.probability, "tail": lit(0)}
        )
        successors, contexts = [], []
        for level in levels:
            lower_order = stored(
                _compute_probabilities(level, lower_order, prior_weight), "successors"
            )
            successors.append(lower_order)
        for depth in range(len(levels), 0, -1):
            level_contexts = _test_context_divergence(
                successors[depth - 1], min_divergence
            )
            if contexts:
                level_contexts = _mark_suffix_states(
                    level_contexts, contexts[0].where("is_state")
                )
            contexts.insert(0, stored(level_contexts, "contexts"))
        return cls(contexts, successors)

    def gains(self, words: DataFrame) -> DataFrame:
        """Union ``words`` with rows of ``sequence``, ``length``, ``count``, ``gain``, ``depth``.

        A state's row adds 1 to the depth and its backoff weight, the gain of an unlisted word, to
        the gain. The row for a state followed by a listed successor corrects for the difference.
        """
        parts = [words]
        for depth, (contexts, successors) in enumerate(
            zip(self.contexts, self.successors), 1
        ):
            states = contexts.where("is_state")
            backoff_gains = states.selectExpr(
                "context AS sequence", "count", "rest AS gain", "1 AS depth"
            )
            successor_gains = skew_join(
                successors, states.select("context", "rest"), "context"
            ).selectExpr("sequence", "count", "log10(smoothed / prior) - rest AS gain")
            parts.append(backoff_gains.withColumn("length", lit(depth)))
            parts.append(successor_gains.withColumn("length", lit(depth + 1)))
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
        )


def _compute_probabilities(
    level: DataFrame, lower_order: DataFrame, prior_weight: float
) -> DataFrame:
    """Add each sequence's ``observed`` and ``smoothed`` probability given its ``context``.

    ``expected`` and ``prior`` are the same probabilities given the context's ``suffix``.
    """
    context_counts = lower_order.selectExpr(
        "sequence AS context", "count AS n_context", "tail AS suffix"
    )
    tail_probs = lower_order.selectExpr(
        "sequence AS tail", "observed AS expected", "smoothed AS prior"
    )
    with_priors = skew_join(level, tail_probs, "tail")
    count = col("count")
    n_context = col("n_context")
    return skew_join(with_priors, context_counts, "context").withColumns(
        {
            "observed": count / n_context,
            "smoothed": (count + prior_weight * col("prior"))
            / (n_context + prior_weight),
        }
    )


def _test_context_divergence(successors: DataFrame, min_divergence: float) -> DataFrame:
    """Test each context's KL divergence, pooling its infrequent successors into one outcome.

    ``rest`` is the log10 backoff weight applied to the probabilities of those successors.
    """
    observed = col("observed")
    n_context = F.max("n_context")
    frequent_kl = _fixed_point_sum(observed * log(observed / col("expected")))
    divergence = frequent_kl + _remaining_probability("observed") * log(
        _remaining_probability("observed") / _remaining_probability("expected")
    )
    return successors.groupBy("context").agg(
        n_context.alias("count"),
        F.max("suffix").alias("suffix"),
        (n_context * divergence > min_divergence * F.count("*")).alias("is_state"),
        log10(
            _remaining_probability("smoothed") / _remaining_probability("prior")
        ).alias("rest"),
    )


def _mark_suffix_states(contexts: DataFrame, longer_states: DataFrame) -> DataFrame:
    suffixes = longer_states.selectExpr("suffix AS context").distinct()
    marked = contexts.join(
        suffixes.withColumn("is_suffix", lit(True)), "context", "left"
    )
    is_state = col("is_state") | col("is_suffix").isNotNull()
    return marked.withColumn("is_state", is_state).drop("is_suffix")


def _fixed_point_sum(values: Column) -> Column:
    return F.sum(rint(values * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def _remaining_probability(probability_col: str) -> Column:
    """Return the probability mass left by the frequent successors, clamped above rounding error."""
    return greatest(1 - _fixed_point_sum(col(probability_col)), lit(1e-15))
