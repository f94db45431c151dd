"""Distributes this package to the executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from weekboard.scratch import new_scratch_location
from weekboard.storage import write_chunks

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's source files and ship them to the executors, once per application.

    This is a no-op if the package already runs from an archive passed to ``--py-files``.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = new_scratch_location(spark, _PACKAGE_DIR.name) + ".zip"
        write_chunks(zip_path, [zip_buffer.getvalue()])
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
