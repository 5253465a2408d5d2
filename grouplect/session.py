"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_TUNING_CONF = {
    # Joins can be heavily skewed on one author or token, so splitting the skewed partition is
    # worthwhile even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and tokenizing cost far more than reading, so small inputs should use every core.
    "spark.sql.files.openCostInBytes": "128k",
    # Iterations and micro-batches repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "grouplect", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The tuning settings affect performance only, not results."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_TUNING_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a query picks them up at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def enough_partitions(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily raise shuffle partitions to at least ``n_partitions`` while a query starts."""
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    is_below_minimum = int(original_value) < n_partitions
    if is_below_minimum:
        spark.conf.set(key, n_partitions)
    try:
        yield
    finally:
        if is_below_minimum:
            spark.conf.set(key, original_value)
