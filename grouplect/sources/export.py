"""Export a capture's tables as text files with a manifest."""

import re
from collections.abc import Container
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    regexp_replace,
    row_number,
    sha1,
    substr,
    url_decode,
    when,
)

from grouplect.operators.relational import with_quantile_buckets
from grouplect.sources.manifest import resolve_entry_path, parse_manifest_entries
from grouplect.storage.files import Folder

_BYTE_ORDER_MARK = "\ufeff"
_FILES_PREFIX = "files/"
_LINES_PER_PART = 1_000_000
_UNSAFE_CHARACTER = re.compile(r"[%+:\\\x00-\x1f]")


def export_capture(lines: DataFrame, manifest: DataFrame, location: str) -> str:
    """Write the listed files as UTF-8 text along with a manifest, and return the manifest path.

    Each file becomes a folder of the same name with parts ordered by name, so large files can be
    written and read in parallel. Unsafe characters are percent-encoded to prevent path traversal
    and collisions.
    """
    entries = parse_manifest_entries(manifest)
    bucketed_lines = with_quantile_buckets(
        lines, "line_id", lines.count() // _LINES_PER_PART + 1
    )
    _write_lines(
        bucketed_lines.join(entries, "file_path", "left_semi"), f"{location}/parts"
    )
    folder = Folder(lines.sparkSession, location)
    entry_rows = entries.select(
        "file_path", concat(lit("file="), sha1("file_path"))
    ).collect()
    partition_by_path = dict(entry_rows)
    written_partitions = set(folder.names("parts"))
    for path, partition in partition_by_path.items():
        if partition in written_partitions:
            folder.move(
                f"parts/{partition}", _encode_manifest_entry(path, partition_by_path)
            )
        else:
            folder.publish_text(
                f"{_encode_manifest_entry(path, partition_by_path)}/empty.txt", ""
            )
    folder.publish_text(
        "manifest.txt",
        "".join(
            f"{_encode_manifest_entry(path, partition_by_path)}\n"
            for path, _ in entry_rows
        ),
    )
    return f"{folder.location}/manifest.txt"


def decode_manifest_entry(entry: str) -> str:
    """Decode an exported manifest entry to its original ``file_path``."""
    return unquote(entry.removeprefix(_FILES_PREFIX))


def restore_file_paths(exported_lines: DataFrame, manifest_path: str) -> DataFrame:
    """Restore the original ``file_path`` of lines scanned from an export."""
    start = len(resolve_entry_path(_FILES_PREFIX, manifest_path)) + 1
    entry = regexp_replace(substr("file_path", lit(start)), r"/[^/]+/[^/]+\z", "")
    return exported_lines.withColumn("file_path", url_decode(entry))


def _encode_manifest_entry(path: str, all_paths: Container[str]) -> str:
    segments = path.split("/")
    has_listed_ancestor = any(
        "/".join(segments[:depth]) in all_paths for depth in range(1, len(segments))
    )
    escaped = _UNSAFE_CHARACTER.sub(lambda match: quote(match[0], safe=""), path)
    if has_listed_ancestor or {"", ".", ".."} & set(segments):
        escaped = escaped.replace("/", "%2F").replace(".", "%2E")
    return _FILES_PREFIX + escaped


def _write_lines(bucketed_lines: DataFrame, path: str) -> None:
    # Readers strip a byte order mark (BOM) from the start of a part, so write a leading one twice.
    text = coalesce("line_text", lit(""))
    is_first = (
        row_number().over(Window.partitionBy("file", "part").orderBy("line_id")) == 1
    )
    extra_bom = when(
        is_first & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    bucketed_lines.withColumns(
        {"file": sha1("file_path"), "part": lpad(col("stretch").cast("string"), 9, "0")}
    ).select("file", "part", concat(extra_bom, text)).write.partitionBy(
        "file", "part"
    ).text(
        path
    )
