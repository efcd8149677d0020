"""Distribute the package to executors for jobs that use Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import tollbook
from tollbook.sources.files import Folder
from tollbook.sources.scratch import get_application_folder

_ARCHIVE_NAME = "tollbook-package.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on every executor, including those added later."""
    sc = spark.sparkContext
    package_dir = Path(tollbook.__file__).parent
    with _ship_lock:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            folder = Folder(spark, get_application_folder(spark))
            folder.create_file(_ARCHIVE_NAME, _zip_package(package_dir))
            sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
