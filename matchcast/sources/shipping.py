"""Distribute this package to the executors for jobs that run Python code in tasks."""

import functools
import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from matchcast.sources.files import HadoopDirectory, generate_unique_name
from matchcast.sources.scratch import new_scratch_path

_PACKAGE = __name__.partition(".")[0]
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    with _SHIPPING_LOCK:
        shipped_archives = _list_archives(spark.sparkContext)
        if not shipped_archives:
            code_dir = HadoopDirectory(spark, new_scratch_path(spark, "code"))
            name = generate_unique_name(_PACKAGE)
            code_dir.create_file(f"{name}.zip", _build_archive())
            spark.sparkContext.addPyFile(f"{code_dir.qualified()}/{name}.zip")
            shipped_archives.append(name)


@functools.cache
def _list_archives(context: SparkContext) -> list[str]:
    return []


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
