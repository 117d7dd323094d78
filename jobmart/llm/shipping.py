"""Bringing this package to the workers of a session whose driver alone can import it."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession


def ship_package(spark: SparkSession) -> None:
    """Serve the package's source to all executors, once for each application."""
    _ship(spark.sparkContext.applicationId)


@lru_cache(None)
def _ship(application: str) -> tempfile.TemporaryDirectory:
    """The folder that holds the archive; it goes with this process."""
    package = Path(__file__).resolve().parent.parent
    folder = tempfile.TemporaryDirectory()
    path = os.path.join(folder.name, f"{package.name}.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(path)
    return folder
