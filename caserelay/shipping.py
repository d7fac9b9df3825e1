"""Distribute this library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from caserelay.storage.files import Folder
from caserelay.storage.scratch import get_scratch_root

_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to executors via shared storage, once per application."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, get_scratch_root(spark)).new_subfolder(
            "library", temporary=True
        )
        archive_name = f"{folder.rpartition('/')[2]}.zip"
        Folder(spark, folder).create(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{archive_name}")
    _shipped_to.add(spark.sparkContext)
