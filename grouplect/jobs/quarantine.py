"""Quarantine non-post lines for later inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from grouplect.operators.ingest import POST, classify_lines
from grouplect.storage.scratch import materialize


def quarantine_rejects(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write non-post lines to a new folder and return ``line_id`` and ``kind`` for all lines."""
    is_rejected = col("kind") != POST
    # Parse once for both outputs, nulling the raw text of posts to keep the materialized data small.
    classified = materialize(
        classify_lines(lines).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        ),
        "kinds",
    )
    classified.where(is_rejected).write.parquet(quarantine_path)
    return classified.select("line_id", "kind")
