"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from grouplect.session import default_settings
from grouplect.storage.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"

_scratch_dirs_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    root = Folder(spark, _get_shared_root(spark))
    name = f"grouplect-{label}-{uuid.uuid4().hex}"
    root.make_temporary(name)
    return f"{root.location}/{name}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage. Unlike caching, it allows column pruning in every downstream
    read and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    rows.write.parquet(f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _scratch_dirs_by_table[table] = folder
    return table


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows and eagerly clean up the shuffle files, which the table replaces."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows, label)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards.

    Any other DataFrame is ignored, even one derived from a scratch table.
    """
    for table in tables:
        if folder := _scratch_dirs_by_table.pop(table, None):
            Folder(table.sparkSession, folder).remove("rows")


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, or else the warehouse if every executor can access it."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get(WAREHOUSE_DIR)
    if warehouse_dir.startswith(("file:", "/")) and not re.fullmatch(
        r"local(\[.*\])?", context.master
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return warehouse_dir
