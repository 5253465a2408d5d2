"""Direct binary file I/O from Spark tasks, on HDFS, S3, GCS or a shared mount."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from grouplect.storage.files import Folder


def require_empty_folder(spark: SparkSession, location: str) -> str:
    """Return the folder's full URI. Raise if it is not empty, to avoid overwriting files."""
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.location} is not empty")
    return folder.location


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so a retried task can safely rewrite it."""
    filesystem, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}"
    )
