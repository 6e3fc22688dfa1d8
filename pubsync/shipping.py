"""Distribute this package to a cluster's Python workers."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pubsync.sources.storage import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Skipped if the package was loaded from an archive, since ``--py-files`` already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        create_scratch_folder(spark) / f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)
    _shipped_contexts.add(spark.sparkContext)
