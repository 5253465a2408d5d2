"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        root = self._new_path(location)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def n_bytes(self, name: str = "") -> int:
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        return self.read(name).decode()

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(
            self._path(name).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self._rename(temp_path, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder written by the caller to ``new_name``, which must not exist."""
        self._fs.mkdirs(self._path(new_name).getParent())
        self._rename(self._path(name), new_name)

    def make_temporary(self, name: str) -> None:
        """Create a folder that is deleted when the application exits."""
        if self.exists(name):
            raise FileExistsError(f"{self.location}/{name} exists already")
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))

    def remove(self, name: str) -> None:
        """Recursively delete a folder created by the caller."""
        self._fs.delete(self._path(name), True)

    def _rename(self, source, name: str) -> None:
        if self.exists(name) or not self._fs.rename(source, self._path(name)):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return fully qualified paths, in the canonical form that Spark reports."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_paths = map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths)
    return [
        path.getFileSystem(hadoop_conf).makeQualified(path).toString()
        for path in hadoop_paths
    ]
