"""Estimate each target's reach over time from compact daily sketches, without rescanning posts."""

from pyspark.sql import DataFrame

from grouplect.operators import estimates
from grouplect.operators.targets import tag_posts
from grouplect.storage.store import Store, Table

DAILY_AUDIENCES = Table(
    "daily_audiences",
    "target_name STRING, post_date DATE, users BINARY",
    combine=estimates.merge_audience_sketches,
)


def update_audience_sketches(
    store: Store, posts: DataFrame, targets: DataFrame
) -> None:
    """Merge the posts' authors into the daily sketches. Reprocessing posts is idempotent."""
    with store.transaction():
        store.merge(
            DAILY_AUDIENCES,
            estimates.build_daily_audience_sketches(tag_posts(posts, targets)),
        )


def estimate_target_reach(store: Store) -> DataFrame:
    """Estimate rolling seven-day and cumulative distinct author counts per target and day."""
    return estimates.approx_target_reach(store.read(DAILY_AUDIENCES))
