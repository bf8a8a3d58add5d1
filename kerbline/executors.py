"""Distribute the library to executors for the few jobs that run Python code in their tasks."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from kerbline.storage.files import Folder
from kerbline.storage.workspace import new_temp_path

_ARCHIVE = "kerbline-source.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to current and future executors, so it does not have to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("kerbline"), "kerbline"):
            archive.writestr(name, source)
    staging_dir = Folder(spark, new_temp_path(spark, "code"))
    staging_dir.write_bytes(_ARCHIVE, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(staging_dir.uri_of(_ARCHIVE))
    _shipped_contexts.add(spark.sparkContext)
