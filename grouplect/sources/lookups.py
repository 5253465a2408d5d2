"""Load and validate the external lookup tables: membership and targets."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from grouplect.sources.capture import MEMBERSHIP_SCHEMA, TARGETS_SCHEMA

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}

_FORMAT_EXTENSION = re.compile(
    r"\.(?:nd)?(orc|csv|json)l?(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?/*$"
)


class MembershipError(ValueError):
    """Raised when the membership table does not map each user to exactly one group."""


def load_membership(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Load the membership table, with one row per member: ``user_id``, ``group_id``.

    The table is validated eagerly, so a job fails before it reads any posts. Exact duplicate
    rows are allowed and are deduplicated.
    """
    membership = _read(spark, path, file_format, MEMBERSHIP_SCHEMA)
    is_invalid = (
        col("user_id").isNull()
        | (count("group_id") < count("*"))
        | (F.min("group_id") != F.max("group_id"))
    )
    flagged_user = (
        membership.groupBy("user_id")
        .agg(count("*").alias("n_rows"), is_invalid.alias("is_invalid"))
        .where("is_invalid OR n_rows > 1")
        .orderBy(desc("is_invalid"), "user_id")
        .first()
    )
    if flagged_user is None:
        return membership
    if flagged_user.is_invalid:
        raise MembershipError(
            f"{path} does not give user {flagged_user.user_id!r} exactly one group"
        )
    return membership.distinct()


def load_targets(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Load the targets table, with one row per target and keyword: ``target_name``, ``keyword``."""
    return _read(spark, path, file_format, TARGETS_SCHEMA).dropna()


def _read(
    spark: SparkSession, path: str, file_format: str | None, schema: str
) -> DataFrame:
    """Read a table, inferring an unspecified format from the file extension.

    Compression suffixes are ignored, and the fallback format is Parquet.
    """
    extension_match = _FORMAT_EXTENSION.search(path.lower())
    file_format = file_format or (extension_match[1] if extension_match else "parquet")
    options = FORMAT_OPTIONS.get(file_format, {})
    return spark.read.load(path, format=file_format, schema=schema, **options)
