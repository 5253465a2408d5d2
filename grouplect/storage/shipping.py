"""Distribute this library to the Python workers on executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from grouplect.storage.files import Folder
from grouplect.storage.scratch import create_scratch_folder

_contexts_with_library = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext not in _contexts_with_library:
            _add_library_archive(spark)
            _contexts_with_library.add(spark.sparkContext)


def _add_library_archive(spark: SparkSession) -> None:
    """Zip the package and add it with ``addPyFile``, so executors need not install it.

    Does nothing if the package was itself loaded from an archive.
    """
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    folder.publish("grouplect-library.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/grouplect-library.zip")
