"""Queries that identify the group most likely to support each target."""

from pyspark.sql import DataFrame, SparkSession

from grouplect.jobs.report import run_report
from grouplect.operators import support
from grouplect.plans.popularity import top_tokens_per_group
from grouplect.plans.vocabulary import user_mentions
from grouplect.sources.capture import Capture
from grouplect.sources.export import export_capture
from grouplect.storage.scratch import create_scratch_folder


def group_support_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the end-to-end report job on the files listed in the manifest."""
    capture = Capture(spark, data_dir)
    location = location or create_scratch_folder(spark, "report")
    return run_report(
        spark,
        export_capture(
            capture.lines, capture.manifest, create_scratch_folder(spark, "export")
        ),
        capture.path("membership"),
        capture.path("targets"),
        f"{location}/report",
    )


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top tokens containing a target's keyword, which drive the support predictions."""
    targets = Capture(spark, data_dir).targets
    matches = support.match_keywords(top_tokens_per_group(spark, data_dir), targets)
    return matches.select(
        "target_name", "keyword", "group_id", "token", "rank", "popularity"
    )


def target_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group most likely to support each target."""
    targets = Capture(spark, data_dir).targets
    return support.target_support(top_tokens_per_group(spark, data_dir), targets)


def target_support_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's supporting group, using exact token matches only."""
    targets = Capture(spark, data_dir).targets
    return support.target_support(
        top_tokens_per_group(spark, data_dir), targets, exact=True
    )


def weekly_target_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's supporting group per week."""
    capture = Capture(spark, data_dir)
    posts = capture.posts("created_at")
    return support.weekly_target_support(posts, capture.membership, capture.targets)


def support_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support predictions for alternative frequency thresholds and top-N sizes."""
    targets = Capture(spark, data_dir).targets
    return support.support_sensitivity(user_mentions(spark, data_dir), targets)


def support_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each prediction is unchanged when 10% of the authors are held out."""
    targets = Capture(spark, data_dir).targets
    return support.support_stability(user_mentions(spark, data_dir), targets)
