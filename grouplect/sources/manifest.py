"""Readers for manifests: text files that list the files of a capture, one path per line."""

import posixpath
import re
import uuid
from collections import Counter, defaultdict
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    btrim,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    replace,
    unhex,
    url_decode,
)

from grouplect.storage.files import Folder

_ABSOLUTE_PATH = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:)?/")
_WILDCARD = re.compile(r"[*?\[\]{}\\]")

# File names that Spark's file readers silently skip.
_HIDDEN_NAME = re.compile(r"(^|/)[_.][^/]*/*$|\._COPYING_$")


def parse_manifest_entries(manifest: DataFrame) -> DataFrame:
    """Trim each ``listed_path`` into a ``file_path`` column and drop blank entries."""
    stripped = manifest.select(btrim("listed_path", lit(" \t\r\n")).alias("file_path"))
    return stripped.where(col("file_path") != "")


def read_manifest(spark: SparkSession, manifest_path: str) -> list[str]:
    """Return the manifest entries as listed, including duplicates."""
    manifest = read_lines(spark, [manifest_path]).selectExpr("line_text AS listed_path")
    return [entry for (entry,) in parse_manifest_entries(manifest).collect()]


def resolve_entry_path(entry: str, manifest_path: str) -> str:
    """Return an entry's path, resolving a relative path against the manifest's folder."""
    folder = posixpath.dirname(manifest_path.rstrip("/"))
    return entry if _ABSOLUTE_PATH.match(entry) else posixpath.join(folder, entry)


def scan_manifest(
    spark: SparkSession, manifest_path: str, globs: bool = False
) -> DataFrame:
    """Read every line of the listed files as ``file_path`` and ``line_text``.

    Each entry is the literal path of a file (optionally compressed) or a folder. With ``globs``,
    wildcards are expanded instead. A duplicate entry is read only once, but its lines are
    emitted once per occurrence. A missing path raises an error.
    """
    paths_by_count = defaultdict(list, {1: []})
    for entry, count in Counter(read_manifest(spark, manifest_path)).items():
        paths_by_count[count].append(resolve_entry_path(entry, manifest_path))
    scans = [
        read_lines(spark, paths, globs).select(
            "file_path", explode(array_repeat("line_text", count)).alias("line_text")
        )
        for count, paths in paths_by_count.items()
    ]
    return reduce(DataFrame.union, scans)


def read_lines(spark: SparkSession, paths: list[str], globs: bool = False) -> DataFrame:
    """Read text by split as full ``file_path``, ``split_start`` byte offset and ``line_text``.

    Hidden paths (names starting with ``_`` or ``.``) are read by mounting them under a visible
    name. Hidden files *inside* a folder are markers and checksums by convention, and are skipped.
    """
    hidden_paths = {path for path in paths if _HIDDEN_NAME.search(path)}
    visible_paths = [
        p if globs else _WILDCARD.sub(r"\\\g<0>", p)
        for p in paths
        if p not in hidden_paths
    ]
    lines = _scan(spark.read, visible_paths)
    return lines.union(_scan_hidden(spark, hidden_paths)) if hidden_paths else lines


def _scan(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = reader.text(paths, recursiveFileLookup=True)
    return lines.select(decoded_path, "_metadata.file_block_start", "value").toDF(
        "file_path", "split_start", "line_text"
    )


def _scan_hidden(spark: SparkSession, paths: set[str]) -> DataFrame:
    mount_table = uuid.uuid4().hex
    reader, mount_uris = spark.read, []
    for target in (Folder(spark, path) for path in paths):
        if not target.exists():
            raise FileNotFoundError(f"{target.location} does not exist")
        mount_point = _encode_mount_point(target.location)
        reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link.{mount_point}",
            quote(target.location, ":/@"),
        )
        mount_uris.append(f"viewfs://{mount_table}{mount_point}")
    hex_uri, subpath = (
        regexp_extract("file_path", rf"{mount_table}/(\w+)[^/]*(.*)", n) for n in (1, 2)
    )
    real_path = concat(unhex(hex_uri).cast("string"), subpath)
    return _scan(reader, mount_uris).withColumn("file_path", real_path)


def _encode_mount_point(uri: str) -> str:
    """Hex-encode a URI, keeping its extension so the compression codec can be detected."""
    extension = re.search(r"(\.[A-Za-z0-9]+)?$", uri)[0]
    return f"/{uri.encode().hex()}{extension}"
