"""Approximate queries that trade accuracy for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.jobs import reach
from grouplect.operators import estimates
from grouplect.sources.capture import Capture
from grouplect.storage.scratch import create_scratch_folder
from grouplect.storage.store import Store


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and token counts, overall and per group."""
    capture = Capture(spark, data_dir)
    return estimates.approx_corpus_counts(capture.posts(), capture.membership)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tokens are frequent."""
    return estimates.approx_frequent_tokens(Capture(spark, data_dir).posts())


def approx_top_tokens_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's ten most distinctive tokens."""
    capture = Capture(spark, data_dir)
    return estimates.approx_top_tokens_per_group(capture.posts(), capture.membership)


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: tokens that account for over 0.1% of all occurrences."""
    return estimates.approx_heavy_tokens(Capture(spark, data_dir).posts())


def approx_vocabulary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-author vocabulary size for each group."""
    capture = Capture(spark, data_dir)
    return estimates.approx_vocabulary_quantiles(capture.posts(), capture.membership)


def approx_target_reach(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate each target's 7-day and cumulative distinct authors from stored daily sketches."""
    capture = Capture(spark, data_dir)
    store = Store(spark, location or create_scratch_folder(spark, "reach"))
    reach.update_audience_sketches(store, capture.posts("created_at"), capture.targets)
    return reach.estimate_target_reach(store)
