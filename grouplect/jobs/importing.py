"""Import raw text files into the lines table that all other jobs read."""

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    xxhash64,
)

from grouplect.sources.manifest import resolve_entry_path, read_lines, read_manifest
from grouplect.storage.files import Folder, qualify_paths
from grouplect.storage.scratch import materialize, release

IMPORT_SCHEMA = (
    "line_id BIGINT, file_path STRING, copy_no INT, line_no BIGINT, line_text STRING"
)


def import_raw_files(
    spark: SparkSession,
    manifest_path: str,
    output_path: str,
    entry_name_fn: Callable[[str], str] = str,
) -> DataFrame:
    """Write the lines of the manifest's files to a Parquet table and return it.

    ``file_path`` is ``entry_name_fn`` applied to the manifest entry, and ``copy_no`` numbers the
    entry's occurrences in the manifest. ``line_no`` numbers the lines of a file, or of a folder's
    files sorted by name. ``line_id`` increases in the order of these three columns and depends
    only on the paths and their contents.

    The write is atomic and idempotent. An existing table with the same rows is left unchanged;
    one with different rows raises ``FileExistsError``.
    """
    entries, id_stride = _load_manifest_entries(spark, manifest_path, entry_name_fn)
    raw_lines = read_lines(spark, sorted(set(entries["address"].to_pylist())))
    lines = materialize(
        raw_lines.withColumn("row", monotonically_increasing_id()), "lines"
    )
    split_offsets = materialize(
        _compute_split_offsets(lines, spark.createDataFrame(entries)), "splits"
    )

    line_no = col("lines_before") + col("row") - col("first_row") + 1
    line_id = (col("listings_before") + col("copy_no") - 1) * id_stride + line_no
    numbered_lines = (
        lines.join(split_offsets, ["file_path", "split_start"])
        .withColumn("copy_no", explode(sequence(lit(1), "times_listed")))
        .select(line_id, "name", "copy_no", line_no, "line_text")
        .toDF("line_id", "file_path", "copy_no", "line_no", "line_text")
    )
    parent_path, table_name = posixpath.split(Folder(spark, output_path).location)
    parent = Folder(spark, parent_path)
    if not parent.exists(table_name):
        staging_name = f"{table_name}.draft-{uuid.uuid4().hex}"
        numbered_lines.write.parquet(f"{parent_path}/{staging_name}")
        parent.move(staging_name, table_name)
    elif _checksum(numbered_lines) != _checksum(
        spark.read.schema(IMPORT_SCHEMA).parquet(output_path)
    ):
        raise FileExistsError(f"{output_path} exists already and holds other lines")
    release(lines, split_offsets)
    return spark.read.schema(IMPORT_SCHEMA).parquet(output_path)


def _load_manifest_entries(
    spark: SparkSession, manifest_path: str, entry_name_fn: Callable[[str], str]
) -> tuple[pa.Table, int]:
    """Return the sorted distinct entries and the number of line ids reserved per occurrence."""
    entry_counts = Counter(
        sorted(read_manifest(spark, manifest_path), key=entry_name_fn)
    )
    *entry_offsets, n_entries = accumulate(entry_counts.values(), initial=0)
    qualified_paths = qualify_paths(
        spark, [resolve_entry_path(entry, manifest_path) for entry in entry_counts]
    )
    entries = {
        "name": pa.array(map(entry_name_fn, entry_counts), pa.string()),
        "address": pa.array(qualified_paths, pa.string()),
        "times_listed": pa.array(entry_counts.values(), pa.int32()),
        "listings_before": pa.array(entry_offsets, pa.int64()),
    }
    return pa.table(entries), 1 << (62 - n_entries.bit_length())


def _compute_split_offsets(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each file split's manifest entry, ``first_row`` and ``lines_before`` in that entry.

    A single task reads each split, so its row ids are consecutive. Only the per-split aggregates
    are sorted, which avoids sorting the lines themselves.
    """
    depths = sequence(lit(1), size(split("file_path", "/")))
    entry_window = Window.partitionBy("name").orderBy("file_path", "split_start")
    return (
        lines.groupBy("file_path", "split_start")
        .agg(F.min("row").alias("first_row"), count("*").alias("n_lines"))
        .withColumn("depth", explode(depths))
        .withColumn("address", expr("substring_index(file_path, '/', depth)"))
        .join(entries, "address")
        .withColumn(
            "lines_before", F.sum("n_lines").over(entry_window) - col("n_lines")
        )
    )


def _checksum(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first())
