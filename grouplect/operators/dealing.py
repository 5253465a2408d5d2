"""Repartitioning by input size to bound the data processed per task.

One split of a compressed feed holds tens of millions of tokens. Aggregating them in a single task
would need gigabytes of memory, so the partition count scales with the input size.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from grouplect.session import enough_partitions
from grouplect.storage.files import Folder
from grouplect.storage.scratch import materialize

# Target input size per task, in bytes.
TASK_BYTES = 4 << 20

# For tables with more files than this, the total size is extrapolated from a sample.
_MAX_SAMPLED_FILES = 100


def estimate_partition_count(df: DataFrame, share: float = 1) -> int:
    """Estimate the partitions needed for a ``share`` of the input, as a multiple of the cores."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    n_bytes = sum(Folder(spark, unquote(uri)).n_bytes() for uri in sampled_files)
    n_bytes *= share * len(files) / max(len(sampled_files), 1)
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_bytes / TASK_BYTES / n_cores), 1)


def is_large(df: DataFrame) -> bool:
    """Return whether the input files need more than one partition per core."""
    return (
        estimate_partition_count(df) > df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to ``estimate_partition_count`` partitions, by ``keys`` or round-robin.

    The DataFrame is returned unchanged if one partition per core is enough.
    """
    return df.repartition(estimate_partition_count(df), *keys) if is_large(df) else df


def materialize_with_scaled_partitions(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` using at least ``estimate_partition_count`` shuffle partitions.

    Adaptive query execution can still coalesce small partitions and split skewed ones.
    """
    with enough_partitions(df.sparkSession, estimate_partition_count(df)):
        return materialize(df, label)
